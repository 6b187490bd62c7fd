"""Event-level position analytics that need a finer grain than five-minute windows."""
