"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; ``jobs`` holds one end-to-end
job per operator over a folder of tables.
"""
