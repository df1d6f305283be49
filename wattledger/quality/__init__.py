"""The data quality gate that blocks invalid batches from loading, and its diagnostic reports."""
