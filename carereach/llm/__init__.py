"""Operators for preparing LLM training data: text extraction, classification, deduplication, mixing and sharding."""
