"""Preparing text for training language models: filtering, de-duplicating, scoring, packing and sharding documents."""
