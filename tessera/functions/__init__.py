"""Column-level functions: text normalization, tokenization, URLs, hashing."""
