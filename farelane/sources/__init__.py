"""Storage I/O for raw tables, messages, stored tables, the data lake and databases."""
