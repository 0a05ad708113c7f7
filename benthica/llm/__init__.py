"""Corpus operators for language-model training data, each a DataFrame function."""
