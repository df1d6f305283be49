"""The warehouse star schema and the idempotent loads that maintain it."""
