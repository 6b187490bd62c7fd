"""Data-quality checks that report source data issues instead of silently fixing them."""
