"""Structured Streaming jobs over arriving crawl data."""
