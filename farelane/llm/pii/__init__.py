"""PII detection and redaction using strict patterns, plus boosted trees that classify loosely matched candidates."""
