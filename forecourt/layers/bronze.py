"""Parse bronze JSON lines with the declared schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    transform,
    when,
)

from forecourt.functions import json_text
from forecourt.operators.keyed import evaluate_once
from forecourt.schemas import PRODUCT_FIELDS, RECORD_SCHEMA, RECORD_TEXT_FIELDS, to_ddl

_PRODUCTS_SCHEMA = f"array<struct<{to_ddl(PRODUCT_FIELDS)}>>"


def parse_lines(
    lines: DataFrame, fields: Sequence[str] = RECORD_TEXT_FIELDS
) -> DataFrame:
    """Add `line_status` ('ok', 'blank' or 'corrupt'), the parsed string `fields` and `produtos`.

    Unknown fields are ignored, missing ones are null, and all are null unless the line is 'ok'.
    A value of the wrong type becomes null without affecting other fields. A number in a string
    field keeps its original formatting.
    """
    line = col("protected")
    string_schema = dict.fromkeys(fields, "string")
    typed_record = json_text.parse_object(
        line, {**string_schema, "produtos": _PRODUCTS_SCHEMA}
    )
    # Single-pass parsing cannot recover from a type mismatch, so fall back to parsing the string
    # fields and each product separately.
    has_type_mismatch = isnull("typed") & json_text.is_object(line)
    fallback_products = transform(
        json_text.object_elements(line, "produtos"), _parse_product
    )
    parsed = evaluate_once(
        lines, protected=json_text.protect_numbers(col("raw_line"), "tancagem")
    )
    parsed = evaluate_once(
        evaluate_once(parsed, typed=typed_record),
        texts=when(has_type_mismatch, json_text.parse(line, to_ddl(string_schema))),
        products=when(has_type_mismatch, fallback_products),
    )
    values = {
        name.lower(): coalesce(f"typed.{name}", f"texts.{name}") for name in fields
    }
    products = transform(
        coalesce("typed.produtos", "products"), _restore_product_numbers
    )
    return parsed.select(
        *lines.columns,
        _line_status(isnotnull("typed") | isnotnull("texts")).alias("line_status"),
        *(
            json_text.restore_numbers(value).alias(name)
            for name, value in values.items()
        ),
        products.cast(RECORD_SCHEMA["produtos"]).alias("produtos"),
    )


def with_line_status(lines: DataFrame) -> DataFrame:
    """Add `line_status`: 'ok' for a single JSON object, 'blank' for whitespace, else 'corrupt'."""
    return lines.withColumn(
        "line_status", _line_status(json_text.is_object(col("raw_line")))
    )


def _line_status(is_parseable: Column) -> Column:
    is_blank = col("raw_line").rlike(r"^[ \t\r\n]*\z")
    return when(is_parseable, "ok").when(is_blank, "blank").otherwise("corrupt")


def _restore_product_numbers(product: Column) -> Column:
    string_fields = [
        name for name, data_type in PRODUCT_FIELDS.items() if data_type == "string"
    ]
    restored = product
    for name in string_fields:
        restored = restored.withField(name, json_text.restore_numbers(product[name]))
    return restored


def _parse_product(text: Column) -> Column:
    skeleton = json_text.skeleton(json_text.restore_numbers(text))
    product = struct(
        json_text.member(text, "produto").alias("produto"),
        json_text.member(skeleton, "tancagem").try_cast("double").alias("tancagem"),
        json_text.member(text, "unidMedidaTancagem").alias("unidMedidaTancagem"),
        json_text.integer(json_text.member(skeleton, "qtdeBicos"), "int").alias(
            "qtdeBicos"
        ),
    )
    return when(text.isNotNull(), product)
