"""Text quality filtering based on tokenisation statistics from public vocabularies."""
