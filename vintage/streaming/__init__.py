"""Structured Streaming over a landing folder of Parquet batches."""
