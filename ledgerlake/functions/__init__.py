"""Column-level building blocks: parsing, text clean-up, hashing and decimals."""
