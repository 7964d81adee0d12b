"""Lexical document retrieval and hard negative mining over embeddings."""
