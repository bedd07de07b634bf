"""Deduplication of documents, paragraphs and passages, lines, and embeddings."""
