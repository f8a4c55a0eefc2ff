"""Test the column cleaning functions on edge-case strings, with ANSI mode on and off."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from forecourt.functions import cleaning, dates, tax_id
from forecourt.functions.folding import fold
from tests.support import assert_rows_equal, make_df, settings, parse_utc


def unreadable(*values: str) -> dict:
    return dict.fromkeys([*values, "", None])


CASES = {
    cleaning.clean_text: {
        " maceió ": "MACEIÓ",
        "a\t": "A\t",
        "\u00a0a  b": "\u00a0A  B",
        "sa\u0303o": "SA\u0303O",
        "straße": "STRASSE",
        "  ": "",
        None: None,
    },
    cleaning.parse_date: {
        "01/02/2020": date(2020, 2, 1),
        "29/02/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        **unreadable(
            "31/02/2020", "1/2/2020", "01/02/2020 10:00", " 01/02/2020", "01/02/2020\n"
        ),
        **unreadable("2020-02-01", "01/01/0000", "٠١/٠٢/٢٠٢٠"),
    },
    cleaning.parse_integer: {
        " 7 ": 7,
        "12.7": 12,
        "-3.9": -3,
        "+4": 4,
        ".5": 0,
        "5.": 5,
        "000000000000000000000042": 42,
        "-2147483648.9": -(2**31),
        **unreadable(
            "12,5", "1e2", "2147483648", "99999999999", ".", "-", "1.2.3", "N/D"
        ),
    },
    cleaning.parse_instant: {
        "2025-12-31T10:00:00": parse_utc("2025-12-31T10:00:00"),
        "2025-12-31T10:00:00.5": parse_utc("2025-12-31T10:00:00.500"),
        "2025-12-31T10:00:00.123456": parse_utc("2025-12-31T10:00:00.123456"),
        **unreadable(
            "2025-12-31 10:00:00", "2025-12-31T10:00:00Z", "2025-12-31T24:00:00"
        ),
        **unreadable(
            "2025-02-30T10:00:00", "2025-12-31T10:00:00.1234567", "2025-12-31"
        ),
    },
    cleaning.parse_degrees: {
        "-09:30:00,0": -9.5,
        "34:15:36,0": 34.26,
        "-00:30:00": -0.5,
        " -09:30:00": 9.5,
        "09:-30:00": 9.5,
        "01:30:00:x": 1.5,
        "95:90:00": 96.5,
        "+1e1: 30.\t:,0": 10.5,
        **unreadable(
            "-09:30", "09", "a:b:c", "::", "09:30:", "1,2,3:0:0", "NaN:0:0", "1d:0:0"
        ),
        **unreadable("0x1p3:0:0", "0:0:Infinity", "09:30:00\u00a0"),
    },
    fold: {
        "São  José": "SAO JOSE",
        "\tSA\u0303O\u00a0JOSE\u0301\r\n": "SAO JOSE",
        "m³": "M³",
        "": "",
        None: None,
    },
    tax_id.company: {
        "11.222.333/0001-81": "11222333",
        " 11222333000181": "11222333",
        **unreadable("1122233300018", "112223330001811"),
    },
    tax_id.check_digits_match: {
        "11222333000181": True,
        "00000000000000": True,
        "11222333000182": False,
        "11222333000191": False,
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("rule", CASES)
def test_cleaning_rule_returns_expected_values(spark, rule, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = make_df(spark, {"text": "string"}, zip(CASES[rule])).repartition(2)
        assert_rows_equal(
            input_df.select("text", rule(col("text"))), CASES[rule].items()
        )


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Kiritimati"])
def test_timestamps_round_trip_in_any_session_time_zone(spark, zone):
    # The first timestamp falls in a daylight saving time gap in São Paulo.
    iso_strings = [
        "2018-11-04T00:30:00",
        "2026-01-05T23:59:59.900000",
        "2026-01-06T00:00:00.000001",
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamp_col = cleaning.parse_instant(col("text"))
        result_df = make_df(spark, {"text": "string"}, zip(iso_strings)).select(
            dates.format_utc_iso(timestamp_col), dates.utc_date(timestamp_col)
        )
        assert_rows_equal(
            result_df, [(text, date.fromisoformat(text[:10])) for text in iso_strings]
        )
