"""Transformations from paginated API responses to the bronze, silver and gold layers."""
