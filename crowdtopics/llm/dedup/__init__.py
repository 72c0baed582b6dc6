"""Near-duplicate detection using SuperMinHash signatures, with verification on full shingle sets."""
