"""Column-level helpers: time arithmetic, text normalisation, formatting and hashing."""
