"""Statistical models over the current catalog."""
