"""Preparing large text corpora for training: extraction, scoring, deduplication, mixing, sharding."""
