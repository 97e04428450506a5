"""Preparation of text corpora for training language models: tokenising,
fingerprints, extraction, language, deduplication, privacy and packing."""
