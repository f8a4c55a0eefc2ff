"""Flattening records into silver rows does not shuffle their fields once per product."""

import pytest

from forecourt.layers import silver
from forecourt.sources.tables import read_table
from tests import wide_rows
from tests.support import assert_rows_equal, measure_shuffle_bytes


def test_record_text_is_shuffled_once(spark):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: silver.to_silver(wide_rows.records(spark)).toArrow()
    )
    assert 0 < shuffle_bytes / wide_rows.TOTAL_TEXT_BYTES < 2


@pytest.mark.parametrize("rows_per_task", [1, 3, 1_000_000])
def test_skew_handling_does_not_change_deduplicated_rows(spark, odd, rows_per_task):
    records = read_table(spark, str(odd), "station_records")
    expected = silver.deduplicate_rows(silver.flatten(records))
    assert_rows_equal(silver.flatten_and_deduplicate(records, rows_per_task), expected)
