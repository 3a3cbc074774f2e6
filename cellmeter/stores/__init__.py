"""Output stores: declared tables backed by a relational database or Parquet directories."""
