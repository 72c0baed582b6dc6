"""Text preparation for language model training: extraction, filtering, deduplication, redaction and tokenisation.

Nothing else in the library depends on this package.
"""
