"""Operators that prepare a text corpus for training language models: filter, deduplicate, mix and tokenize."""
