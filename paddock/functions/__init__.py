"""Column-level helpers: record encoding, encoded sizes, partition hashing and string formatting."""
