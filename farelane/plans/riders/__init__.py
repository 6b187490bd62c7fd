"""Rider analytics: journeys, transfers and retention."""
