"""Column-level helpers: seeded hashing and ranks, rating parsing, log order and text formats."""
