"""LLM training data preparation: web crawl formats, filtering, deduplication, mixing and packing."""
