"""Shared corpus utilities: ragged arrays, word splitting, materialisation, bucket comparison, connected components."""
