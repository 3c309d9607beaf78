"""Operators for preparing text, vector and web-page corpora at scale."""
