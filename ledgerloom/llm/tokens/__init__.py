"""Tokenization: vocabularies, training sequence packing and an indexed binary token store."""
