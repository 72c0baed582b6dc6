"""Web archives: converting legacy ARC files to WARC, and reading WARC files."""
