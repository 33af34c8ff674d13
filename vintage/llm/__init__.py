"""Operators that turn raw text into training data: filters, deduplication, mixing, packing."""
