"""Staging layer: typed, complete rows, deduplicated by natural key."""
