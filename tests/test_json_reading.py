"""Test that parsing of bronze lines and API responses matches a strict JSON parser.

The inputs are synthetic, and many are deliberately malformed.
"""

import json
from collections import Counter
from itertools import takewhile

import pytest

from forecourt import schemas
from forecourt.layers import pages
from forecourt.layers.bronze import parse_lines
from forecourt.quality import bronze_audits
from tests.support import JAN, assert_rows_equal, collect_dicts, make_df, parse_utc

JSON_OBJECTS = [
    "{}",
    ' { "cnpj" : "1" } ',
    '{"cnpj": "1", "cnpj": "2"}',
    '{"cnpj": "1", "cnpj": null}',
    '{"CNPJ": "1", "unknown": {"cnpj": "2"}, "observacao": null}',
    '{"cnpj": 12345678901234567890123, "uf": true, "cep": -1.5, "srid": [1,{"a":null}]}',
    r'{"cnpj": "S\u00e3o \ud83d\udea7 \"\\\n", "\u0075f": "AL"}',
    '{"cnpj": "{}", "observacao": "Maceió ⛽"}',
    '{"source_page": 99, "cnpj": "1", "ingestion_timestamp": "old", "gone": null}',
    r'{"source\u005fpage": 99, "cnpj": "S\u00e3o", "produtos": [{"tancagem": 1.5}]}',
    r'{"source_page": 99, "cnpj": "1", "cnpj": "S\u00e3o", "produtos": [{"tancagem": 1.5}]}',
    '{"nested": {"source_page": 7}, "big": 1e+40, "small": 0.000000125}',
    '{"produtos": []}',
    '{"produtos": null, "uf": "AL"}',
    '{"produtos": "", "uf": "AL"}',
    '{"produtos": "[{}]", "uf": "AL"}',
    '{"produtos": {"produto": "GNV"}, "uf": "AL"}',
    '{"produtos": [null, 1, "{}", [], {}], "uf": "AL"}',
    '{"produtos": [{"produto": 7, "tancagem": 15, "qtdeBicos": 2}], "uf": "AL"}',
    '{"produtos": [{"tancagem": "15", "qtdeBicos": "2", "produto": "GNV"}], "uf": "AL"}',
    '{"produtos": [{"tancagem": "NaN", "qtdeBicos": 2.0}, {"tancagem": 1e2}], "uf": "AL"}',
    '{"produtos": [{"tancagem": [1], "qtdeBicos": 2147483648}, {"tancagem": true}], "uf": "AL"}',
    '{"produtos": [{"tancagem": 1, "tancagem": "x", "qtdeBicos": "x", "qtdeBicos": 3}]}',
    '{"produtos": [{}], "produtos": 5}',
]
NON_OBJECT_INPUTS = [
    *("", " \t\r", "null", "7", '"{}"', "[]", '[{"cnpj": "1"}]', "<html>", "\u00a0"),
    *('{"cnpj":', '{"cnpj": "1"', '{"cnpj": "1",}', "{'cnpj': '1'}", '{cnpj: "1"}'),
    *(
        '{"cnpj": NaN}',
        '{"cnpj": 01}',
        '{"cnpj": "a\tb"}',
        r'{"other": "\x"}',
        "{/* note */}",
    ),
    *(
        '{"cnpj": 01.5}',
        '{"cnpj": 1.}',
        '{"cnpj": 1.5.5}',
        '{"cnpj": +1.5}',
        '{"cnpj": .5}',
    ),
    *("{} x", "{}{}", "{},{}", "{}]", "{}]}", "\ufeff{}"),
]


def strict_object(text: str | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def as_text(value: object) -> str | None:
    is_str_or_none = value is None or isinstance(value, str)
    return value if is_str_or_none else json.dumps(value, separators=(",", ":"))


def as_product(item: object) -> dict | None:
    if not isinstance(item, dict):
        return None
    volume = item.get("tancagem")
    nozzles = item.get("qtdeBicos")
    return {
        "produto": as_text(item.get("produto")),
        "tancagem": volume if type(volume) in (int, float) else None,
        "unidmedidatancagem": as_text(item.get("unidMedidaTancagem")),
        "qtdebicos": nozzles if type(nozzles) is int and abs(nozzles) < 2**31 else None,
    }


@pytest.fixture(scope="module")
def lines(spark):
    rows = (
        (line_id, JAN, text)
        for line_id, text in enumerate(JSON_OBJECTS + NON_OBJECT_INPUTS)
    )
    return make_df(spark, schemas.BRONZE_LINES_SCHEMA, rows)


def answers(spark, bodies, status=200):
    metadata = {
        "page_no": 3,
        "fetched_at": parse_utc("2026-01-05T01:02:03.250"),
        "http_status": status,
    }
    rows = (
        metadata | {"response_id": index, "body": body}
        for index, body in enumerate(bodies)
    )
    return pages.parse_responses(make_df(spark, schemas.API_PAGES_SCHEMA, rows))


def test_invalid_value_does_not_affect_other_fields(lines):
    for row in collect_dicts(parse_lines(lines)):
        line = row["raw_line"]
        record = strict_object(line)
        status = (
            "ok"
            if record is not None
            else "corrupt" if line.strip(" \t\r\n") else "blank"
        )
        record = record or {}
        expected = {
            name.lower(): as_text(record.get(name))
            for name in schemas.RECORD_TEXT_FIELDS
        }
        products = record.get("produtos")
        expected["produtos"] = (
            list(map(as_product, products)) if isinstance(products, list) else None
        )
        assert row == row | expected | {"line_status": status}, line


@pytest.mark.parametrize("nozzles", ["2", '"mistyped"'])
def test_numbers_in_string_fields_are_preserved_verbatim(spark, nozzles):
    values = [
        "12.70",
        "1e2",
        "12345678.5",
        "0.0005",
        "-0",
        "11222333000181.0",
        '[1.50,{"a":2E+1}]',
    ]
    remark = r"a \": 1.50, [2.0]"
    raw_lines = (
        f'{{"observacao": "{remark}", "cep" : {value} , "produtos": '
        f'[{{"produto": {value}, "tancagem": 1.50, "qtdeBicos": {nozzles}}}]}}'
        for value in values
    )
    parsed_df = parse_lines(
        make_df(
            spark, schemas.BRONZE_LINES_SCHEMA, ((0, JAN, line) for line in raw_lines)
        )
    )
    assert_rows_equal(
        parsed_df.selectExpr(
            "cep", "produtos[0].produto", "produtos[0].tancagem", "observacao"
        ),
        [(value, value, 1.5, 'a ": 1.50, [2.0]') for value in values],
    )


def test_corrupt_lines_are_quarantined_unchanged(spark, lines, tmp_path):
    for _ in range(2):
        bronze_audits.quarantine_corrupt_lines(lines, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("raw_line"), zip(NON_OBJECT_INPUTS[2:])
    )


def test_schema_drift_counts_last_occurrence_of_duplicate_keys(lines):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    fields = []
    for record in map(strict_object, JSON_OBJECTS):
        fields += record.items()
        for item in (
            record["produtos"] if isinstance(record.get("produtos"), list) else []
        ):
            if isinstance(item, dict):
                fields += [(f"produtos.{name}", value) for name, value in item.items()]
    counts = Counter(
        (name, json_types.get(type(value), "null")) for name, value in fields
    )
    drift_df = bronze_audits.schema_drift(lines).select(
        "field", "json_type", "occurrences"
    )
    assert_rows_equal(drift_df, [(*key, count) for key, count in counts.items()])


def test_record_extraction_stops_at_first_non_object_element(spark):
    data = [
        "[{}, {}]",
        "[{}, null, {}]",
        '[{}, "{}", {}]',
        "[[{}]]",
        "[]",
        "null",
        "{}",
        '"[{}]"',
    ]
    bodies = [f'{{"data": {value}}}' for value in data]
    bodies += [
        '{"data": [{}]} x',
        '{"data": [{}, {',
        '{"data": [], "data": [{"a": 1}]}',
        "{}",
        None,
    ]
    for row in collect_dicts(answers(spark, bodies)):
        body = strict_object(bodies[row["response_id"]])
        elements = body["data"] if body and isinstance(body.get("data"), list) else []
        expected = list(takewhile(lambda element: isinstance(element, dict), elements))
        assert list(map(json.loads, row["records"])) == expected
        assert row["outcome"] == (
            "invalid" if body is None else "ok" if expected else "empty"
        )


@pytest.mark.parametrize(
    ("status", "outcome"), [(None, "timeout"), (204, "http_error")]
)
def test_non_200_response_yields_no_records(spark, status, outcome):
    responses_df = answers(spark, ['{"data": [{}]}'], status)
    assert_rows_equal(responses_df.select("outcome", "records"), [(outcome, [])])


def test_with_lineage_overwrites_lineage_fields_and_preserves_others(spark):
    responses_df = answers(spark, [f'{{"data": [{text}]}}' for text in JSON_OBJECTS])
    bronze_rows = collect_dicts(
        pages.with_lineage(pages.explode_page_records(responses_df))
    )
    lineage = {"ingestion_timestamp": "2026-01-05T01:02:03.250000", "source_page": 3}
    assert len(bronze_rows) == len(JSON_OBJECTS)
    for row in bronze_rows:
        line = row["raw_line"]
        field_names = [name for name, _ in json.loads(line, object_pairs_hook=list)]
        assert (
            json.loads(line) == json.loads(JSON_OBJECTS[row["response_id"]]) | lineage
        )
        assert field_names.count("source_page") == 1, line
        assert "\\u" not in line and "\n" not in line


PAGINATION_CASES = [
    (
        200,
        {"searchPageFilter": {"totalPagina": 3, "totalRegistro": 999}},
        "pages",
        3,
        999,
    ),
    (
        302,
        {"searchPageFilter": {"totalPagina": 600, "totalRegistro": 9}},
        "pages",
        600,
        None,
    ),
    (200, {"searchPageFilter": {"totalPagina": -2}}, "pages", -2, None),
    (
        200,
        {"searchPageFilter": {"totalRegistro": 101, "tamanhoPagina": 50}},
        "records",
        3,
        101,
    ),
    (
        200,
        {"searchPageFilter": {"totalRegistro": 5}, "data": [{}, None]},
        "records",
        3,
        5,
    ),
    (200, {"searchPageFilter": {"totalRegistro": 250}, "data": []}, "records", 3, 250),
    (
        200,
        {"searchPageFilter": {"totalPagina": 0, "totalRegistro": 250}},
        "records",
        3,
        250,
    ),
    (
        200,
        {"searchPageFilter": {"totalRegistro": 250}, "data": None},
        "error",
        100,
        250,
    ),
    (
        200,
        {"searchPageFilter": {"totalPagina": "3", "totalRegistro": 2.0}},
        "default",
        500,
        None,
    ),
    (
        200,
        {"searchPageFilter": {"totalpagina": 3, "totalRegistro": 0}},
        "default",
        500,
        0,
    ),
    (200, {"data": []}, "default", 500, None),
    (200, {"searchPageFilter": None}, "error", 100, None),
    (200, {"searchPageFilter": '{"totalPagina": 3}'}, "error", 100, None),
    (500, {"searchPageFilter": {"totalPagina": 3}}, "error", 100, None),
    (200, '{"searchPageFilter": {"totalRegistro": 7}} x', "error", 100, None),
    (None, None, "error", 100, None),
]


def test_page_count_uses_first_matching_rule(spark):
    started_at = parse_utc("2026-01-06T01:00:00")
    rows = (
        (run_id, "AL", started_at, case[0], as_text(case[1]))
        for run_id, case in enumerate(PAGINATION_CASES)
    )
    runs_df = pages.plan_runs(make_df(spark, schemas.API_PROBES_SCHEMA, rows))
    assert_rows_equal(
        runs_df.select("run_id", "ingestion_date", "basis", "pages", "announced"),
        [
            (run_id, started_at.date(), *case[2:])
            for run_id, case in enumerate(PAGINATION_CASES)
        ],
    )
    assert_rows_equal(
        pages.plan_pages(runs_df).select("run_id", "page_no"),
        [
            (run_id, page)
            for run_id, case in enumerate(PAGINATION_CASES)
            for page in range(1, case[3] + 1)
        ],
    )
