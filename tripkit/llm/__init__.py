"""Operators that turn crawled documents, pages and conversations into training data for language models."""
