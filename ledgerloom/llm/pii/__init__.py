"""PII detection and redaction using fixed rules, plus a gradient-boosted classifier for additional candidates."""
