"""Column-level helpers: text normalisation, number parsing, tokenising."""
