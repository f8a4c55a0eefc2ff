"""Track changes in stations, brands and capacity across snapshots."""
