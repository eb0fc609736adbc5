"""Operators that prepare text, pages, conversations and embeddings for language-model training."""
