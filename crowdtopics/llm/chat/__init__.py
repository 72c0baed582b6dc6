"""Reconstruct conversations from messages that quote each other, using only DataFrame functions."""
