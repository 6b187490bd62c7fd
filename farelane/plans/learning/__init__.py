"""Models trained on warehouse data. Each is persisted as a table, loaded for scoring, and evaluated."""
