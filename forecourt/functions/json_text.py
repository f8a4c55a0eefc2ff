"""Strict reading of JSON text with built-in functions.

`from_json` alone is too forgiving for audit work: it ignores whatever follows the first value and
returns the string "{}" and the object {} as the same text. These helpers close those gaps. Where a
name is repeated within an object, the last one counts.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    left,
    length,
    lit,
    map_filter,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    zip_with,
)

from forecourt.schemas import Columns, to_ddl

_CORRUPT_RECORD_COLUMN = "_mismatch"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_END_SENTINEL = "forecourt_end_of_text"
_NUMBER_MARKER = "forecourt_number_as_written:"
# The JSON numbers that a parser would write back differently: all but plain integers.
_LOSSY_NUMBER = (
    r"(?:-?+(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][-+]?+\d++)?+|-0)(?=\s*+[,}\]])"
)
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `use` refers to it."""
    return get(transform(array(value), use), 0)


def _may_contain_quoted_object(text: Column) -> Column:
    """False if no string in the text starts with a brace, so that none can pass for an object."""
    return text.contains('"{') | text.contains('"\\u007')


def parse(text: Column | str, schema: str) -> Column:
    """`from_json` without its extensions to JSON."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_object(text: Column, fields: Columns) -> Column:
    """The `fields` of a text that is exactly one object, if all have their type; else null."""
    # The mark is the second element only if the text is one value with nothing behind it.
    framed = concat(lit('{"items":['), text, lit(f',{{"{_END_SENTINEL}":true}}]}}'))
    schema = f"items array<struct<{to_ddl({**fields, _END_SENTINEL: 'boolean'})}>>, {_CORRUPT_RECORD_COLUMN} string"

    def unframe(frame: Column) -> Column:
        is_single = (size(frame["items"]) == 2) & get(frame["items"], 1)[_END_SENTINEL]
        return when(
            frame[_CORRUPT_RECORD_COLUMN].isNull() & is_single, get(frame["items"], 0)
        )

    return _evaluate_once(parse(framed, schema), unframe)


def protect_numbers(text: Column, except_member: str) -> Column:
    """Turn numbers into marked strings, so that parsing keeps `12.70` and `1e2` as written.

    The values of `except_member` stay numbers. `restore_numbers` takes the marks off again.
    """
    suspect = rf'[:,\[](?<!"{except_member}":)\s*+{_LOSSY_NUMBER}'
    exempt = rf'"{except_member}"\s*+:\s*+[-+.\deE]*+'
    skipped = rf'{exempt}|"{_STRING_BODY}"|[^"\d-]++|(?!{_LOSSY_NUMBER})[-+.\deE]++'
    next_number = rf"\G((?:{skipped})*+)({_LOSSY_NUMBER})"
    marked = regexp_replace(text, next_number, f'$1"{_NUMBER_MARKER}$2"')
    return when(text.rlike(suspect), marked).otherwise(text)


def restore_numbers(value: Column) -> Column:
    """A text that was read from protected JSON, with its numbers as they were written."""
    restored = regexp_replace(value, rf'"?{_NUMBER_MARKER}([-+.\deE]++)"?', "$1")
    return when(value.contains(_NUMBER_MARKER), restored).otherwise(value)


def member(text: Column | str, name: str) -> Column:
    """A member of an object: the content of a string, or the JSON text of any other value."""
    return parse(text, f"`{name}` string")[name]


def is_object(text: Column) -> Column:
    """Whether the whole text is exactly one valid JSON object; false for null."""
    return parse_object(text, {}).isNotNull()


def skeleton(text: Column) -> Column:
    """Valid JSON text with every string value emptied, so that `kind` can tell all types apart."""
    return regexp_replace(
        text, rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")', "$1$2$3"
    )


def member_skeleton(text: Column, name: str) -> Column:
    """`member` of the text's `outline`.

    If the member is plainly an object, only that is outlined.
    """

    def outlined(value: Column) -> Column:
        is_plain_object = value.startswith("{") & ~_may_contain_quoted_object(text)
        return when(is_plain_object, skeleton(value)).otherwise(
            member(skeleton(text), name)
        )

    return _evaluate_once(member(text, name), outlined)


def kind(value: Column) -> Column:
    """The JSON type of a value that was read as a string from an `outline`."""
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def integer(value: Column, sql_type: str = "bigint") -> Column:
    """A value read from an `outline`, if it is a JSON integer that fits `sql_type`."""
    return when(value.rlike(r"^-?\d+\z"), value.try_cast(sql_type))


def object_elements(text: Column, name: str) -> Column:
    """The elements of an object's array member as JSON texts, with null for each non-object.

    The result is null unless the text is a valid object and the member is an array.
    """
    plain = when(
        ~_may_contain_quoted_object(text),
        parse_object(text, {name: "array<string>"})[name],
    )
    shapes, elements = (
        parse(member(source, name), "array<string>")
        for source in (skeleton(text), text)
    )

    def if_object(shape: Column, element: Column) -> Column:
        return when(shape.startswith("{"), element)

    return coalesce(
        transform(plain, lambda element: if_object(element, element)),
        when(is_object(text), zip_with(shapes, elements, if_object)),
    )


def leading_objects(text: Column, name: str) -> Column:
    """The elements of an object's array member before the first non-object, as JSON texts."""

    def cut(elements: Column) -> Column:
        gaps = array_append(transform(elements, lambda element: element.isNull()), True)
        return F.slice(elements, 1, array_position(gaps, True).cast("int") - 1)

    return _evaluate_once(object_elements(text, name), cut)


def with_members(text: Column, members: Mapping[str, Column]) -> Column:
    """A compact JSON object with `members` at its end, in place of any members of those names.

    Most objects are spliced as text. One is rebuilt only if it may hold one of the names, or an
    escaped character that should be written out.
    """
    fields = parse(text, "map<string, variant>")
    rebuilt = to_json(map_filter(fields, lambda name, _: ~name.isin(*members)))
    needs_rebuild = text.contains("\\u")
    for name in members:
        needs_rebuild |= text.contains(f'"{name}"')
    added = to_json(
        struct(*(value.alias(name) for name, value in members.items())),
        {"ignoreNullFields": "false"},
    )

    def splice(kept: Column) -> Column:
        comma = when(kept == "{}", "").otherwise(",")
        return concat(left(kept, length(kept) - 1), comma, substr(added, lit(2)))

    # A variant cannot hold a repeated name. Such an object stays whole, and the last name wins.
    return _evaluate_once(coalesce(when(needs_rebuild, rebuilt), text), splice)
