"""Topic modeling over a whole corpus or per group of documents."""
