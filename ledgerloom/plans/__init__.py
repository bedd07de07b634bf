"""Query plan helpers for large, skewed tables: lineage truncation, salted joins and distributed global ranking."""
