"""Operators for preparing text corpora: classification, de-duplication, search, encoding and sharding."""
