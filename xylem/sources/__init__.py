"""Readers and writers for the archive, catalogue, grid and inventory tables."""
