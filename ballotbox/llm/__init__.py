"""Preparation of training data for language models: filtering, deduplication, mixing, tokenising and vector search."""
