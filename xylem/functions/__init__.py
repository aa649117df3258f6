"""Column-level helpers: text cleanup, numeric coercion, time stamps, map projection."""
