"""Preparation of text for training language models: filtering, deduplication, mixing, scoring, formatting."""
