"""Prepare text corpora for LLM training: filtering, redaction and formatting."""
