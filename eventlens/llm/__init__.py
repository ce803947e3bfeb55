"""Operators that prepare text, page, vector and chat corpora for training."""
