"""Test data builders and assertion helpers. All stations, ids and API responses are synthetic."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from datetime import date, datetime, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from forecourt import crosscheck, schemas
from forecourt.sources.tables import INPUT_TABLES, table_path

JAN, FEB, MAR, APR = (date(2025, month, 6) for month in (1, 2, 3, 4))

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ARROW_TYPES[schemas.RECORD_SCHEMA["produtos"]] = pa.list_(
    pa.struct(
        {name: _ARROW_TYPES[dtype] for name, dtype in schemas.PRODUCT_SCHEMA.items()}
    )
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def parse_utc(text: str) -> datetime:
    """Parse an ISO timestamp without an offset as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_df(
    spark: SparkSession, schema: schemas.Columns, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def make_silver_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the stored silver schema, defaulting to GNV in January."""
    defaults = {"produto_nome": "GNV", "data_obtencao_anp": JAN}
    return make_df(
        spark, schemas.STATION_PRODUCTS_SCHEMA, (defaults | row for row in rows)
    )


def record(cnpj: str | None, capacity: float = 10.0, hour: int = 10, **fields) -> dict:
    """Build a parsed record with one product for the January snapshot, ingested at `hour`."""
    return {
        "cnpj": cnpj,
        "uf": "AL",
        "dataobtencao": "06/01/2025",
        "ingestion_date": date(2025, 12, 1),
        "ingestion_timestamp": f"2025-12-01T{hour:02}:00:00",
        "produtos": [{"produto": "gnv", "tancagem": capacity}],
    } | fields


def write_table(data_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append `rows` to an input table in `data_dir` as a new Parquet file."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(INPUT_TABLES[name], rows),
        table_dir / f"part-{file_index}.parquet",
    )


def list_data_files(directory: Path | str) -> set[str]:
    """List data files under `directory` recursively. Spark names each file it writes uniquely."""
    relative_paths = (
        path.relative_to(directory) for path in Path(directory).rglob("part-*")
    )
    return {
        str(path)
        for path in relative_paths
        if not any(part.startswith("_") for part in path.parts)
    }


def write_corrupt_file(partition_dir: Path | str) -> None:
    """Put a file that is corrupted on purpose into a partition, so that reading it fails."""
    Path(partition_dir).mkdir(parents=True, exist_ok=True)
    Path(partition_dir, "part-unreadable.parquet").write_text("not Parquet")


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timezone-aware timestamps."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert equal rows in any order, allowing only for floating-point rounding."""

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, (int, float)):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    is_table = isinstance(expected, (DataFrame, pa.Table))
    actual_rows = collect_tuples(actual)
    expected_rows = collect_tuples(expected) if is_table else _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(table_path(str(data_dir), name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: Path, name: str) -> pa.Table:
    """Run the library's reference SQL statement `name` against the tables in `data_dir`."""
    return run_sql(data_dir, crosscheck.load_statement(name))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on `df`, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and sum the sizes of shuffle files the local session writes while it runs."""
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(name) for name in block_manager.localDirsString()]

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    initial_sizes, observed_sizes = get_file_sizes(), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        # Poll, because Spark may clean up a finished shuffle before the job ends.
        while wait([future], timeout=0.1).not_done:
            observed_sizes |= get_file_sizes()
        future.result()
    return sum(
        size
        for file, size in (observed_sizes | get_file_sizes()).items()
        if file not in initial_sizes
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping(
    owner: object, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Temporarily patch a function to raise `SimulatedCrash` before or `after` its nth `call`."""
    original: Callable = getattr(owner, name)
    call_counter = count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash(name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_crash)
        yield


def _to_arrow_table(
    schema: schemas.Columns, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    assert all(row.keys() <= schema.keys() for row in row_dicts)
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that rounding errors do not reorder them."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [
            v.timestamp() if isinstance(v, datetime) else v
            for v in row
            if not isinstance(v, float)
        ]
        return repr(exact_values), [
            f"{v + 0.0:.6g}" if isinstance(v, float) else "" for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
