"""The ride, payment and movement fact tables, and the quarantine for rows that cannot be loaded."""
