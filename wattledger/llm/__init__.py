"""Corpus preprocessing for LLM training: extraction, filtering, scoring and tokenisation."""
