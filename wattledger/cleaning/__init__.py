"""Parse raw feeds into typed rows and enrich them with detail-page variants."""
