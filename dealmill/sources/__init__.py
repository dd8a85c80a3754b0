"""Feed readers and table storage."""
