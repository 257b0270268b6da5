"""Keyword and semantic search over interactions for answering agent questions."""
