"""Directory layout of the data lake layers."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """A root directory on any Hadoop file system, with one subdirectory per layer."""

    root: str

    @property
    def bronze(self) -> str:
        """Path to the raw records, stored as JSON Lines partitioned by day."""
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        """Path to the cleaned rows, stored as Parquet partitioned by state and snapshot date."""
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        """Path to the aggregated tables, with one subdirectory per table."""
        return f"{self.root}/gold"

    @property
    def catalog(self) -> str:
        """Path to the SQL database. Its tables are external, so it holds no data."""
        return f"{self.root}/catalog"
