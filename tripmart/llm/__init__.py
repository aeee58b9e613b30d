"""Operators for building language-model training data: classify, deduplicate, mix and tokenize text."""
