"""Source readers and table storage."""
