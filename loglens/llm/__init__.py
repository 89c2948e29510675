"""Preparation of training text: cleaning, deduplication, licensing, formatting and tokenization at corpus scale."""
