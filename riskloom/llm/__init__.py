"""Operators that turn a raw crawl into training data for language models."""
