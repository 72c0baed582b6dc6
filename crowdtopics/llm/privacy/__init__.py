"""Personal data (PII) detection and redaction using fixed patterns and a character-level tagger."""
