"""Score documents with a gated recurrent language model trained on the corpus itself."""
