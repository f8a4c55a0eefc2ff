"""Data sources and sinks: the paginated API, data lake storage and the SQL catalog."""
