"""Operators for preparing text corpora: duplicates, boilerplate, archives, languages, toxicity, mixing, tokens."""
