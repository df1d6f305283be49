"""A star-schema warehouse and market analytics for electric-vehicle catalogs, built on Spark."""
