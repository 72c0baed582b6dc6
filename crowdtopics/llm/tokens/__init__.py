"""Tokenization, a seekable token store, and packing into training sequences."""
