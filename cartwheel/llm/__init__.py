"""Corpus operators for preparing training text: cleaning, deduplication, scoring and tokenizing."""
