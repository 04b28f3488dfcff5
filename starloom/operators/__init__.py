"""General-purpose DataFrame operators. None assumes that all rows for a key fit in one task."""
