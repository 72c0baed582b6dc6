"""Main text extraction for web pages, using a minimum cut to separate content from boilerplate."""
