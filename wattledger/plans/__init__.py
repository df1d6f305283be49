"""End-to-end pipelines: the daily load from feeds to fact tables, and the dashboard refresh."""
