"""Parse files, CSV lines and JSON objects with Spark's built-in functions.

Spark's CSV reader isn't used: it applies one header to all files in a read, provides no line
numbers and accepts malformed quoting.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"
_CSV_FIELD_TEXT = r'\G,"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_SCALAR = rf"{_JSON_STRING}|[\w.+-]++"
_NEXT_SCALAR_MEMBER = rf"\G\s*+[{{,]\s*+{_JSON_STRING}\s*+:\s*+({_JSON_SCALAR})"
_UP_TO_JSON_PUNCTUATION = rf'\G(?:{_JSON_STRING}|[^"\[\]{{}}:,]++)*+[\[\]{{}}:,]'

# Write UTC timestamps with microsecond precision and keep null fields, so values round-trip.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func``, evaluating ``value`` once. In a lambda, Spark evaluates every reference."""
    return F.transform(F.array(value), func)[0]


def split_lines(content: Column) -> Column:
    """Split file content into lines, removing LF or CRLF terminators.

    Invalid UTF-8 bytes are preserved, so only the line containing them becomes unreadable.
    """
    text = F.replace(content.cast("string"), F.lit("\r\n"), F.lit("\n"))
    raw_lines = F.transform(
        F.split(F.decode(text.cast("binary"), "ISO-8859-1"), "\n"),
        lambda line: F.encode(line, "ISO-8859-1").cast("string"),
    )
    return F.when(F.is_valid_utf8(text), F.split(text, "\n")).otherwise(raw_lines)


def csv_fields(line: Column) -> Column:
    """Split a line into fields per RFC 4180, or return null if its quoting is malformed."""
    escaped = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_TEXT), 1
    )
    # A line contains no line feed, so joining on one lets all fields be unescaped at once.
    unescaped = F.split(
        F.replace(F.array_join(escaped, "\n"), F.lit('""'), F.lit('"')), "\n"
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE), unescaped
    )


def parse_wrapped_json(text: Column, keys: Sequence[str]) -> Column:
    """Parse the given members of a JSON object as strings, for use with ``unwrap_json``.

    ``from_json`` ignores trailing content after the first value. The text is therefore wrapped in
    an array between two sentinels, which the input cannot forge because they contain its hash.
    """
    sentinel = F.concat(F.lit('{"_seal":"'), _seal(text), F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    item_schema = ", ".join(f"`{key}`: string" for key in (*keys, "_seal"))
    return F.from_json(
        wrapped,
        f"items array<struct<{item_schema}>>, _corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def unwrap_json(text: Column, parsed: Column) -> Column:
    """Return the struct of members, or null unless the text is exactly one JSON object.

    For duplicate keys, the last value is used.
    """
    first, members, last = (F.get(parsed["items"], index) for index in range(3))
    sentinels_match = (first["_seal"] == _seal(text)) & (
        last["_seal"] == first["_seal"]
    )
    return F.when(sentinels_match & parsed["_corrupt"].isNull(), members)


def extract_raw_json_member(text: Column, key: Column | str) -> Column:
    """Extract the last raw value for ``key`` in a well-formed JSON object, including any quotes.

    Returns an empty string if the key is missing. The common case, an object without nesting or
    escaped keys, uses a fast path.
    """
    if isinstance(key, Column):
        leading_scalars = F.regexp_extract_all(text, F.lit(_NEXT_SCALAR_MEMBER))
        index = evaluate_once(
            F.json_object_keys(text), lambda keys: last_index_of(keys, key)
        )
        return F.coalesce(
            F.get(leading_scalars, index), _extract_raw_member_with_nesting(text, key)
        )
    target_pattern = rf'"{re.escape(key)}"\s*+:\s*+({_JSON_SCALAR})'
    other_pattern = rf'"[^"\\]*+"\s*+:\s*+(?:{_JSON_SCALAR})'
    flat_matches = F.regexp_extract_all(
        text,
        F.lit(rf"\A(?:\s*+[{{,]\s*+(?:{target_pattern}|{other_pattern}))*+\s*+\}}"),
    )
    return F.coalesce(
        F.get(flat_matches, 0), _extract_raw_member_with_nesting(text, F.lit(key))
    )


def extract_json_member_text(text: Column, parsed: Column, key: Column | str) -> Column:
    """Return a member's ``parsed`` value if it is a string, or its original JSON text otherwise.

    The parser reserializes numbers and nested values, turning ``1.50`` into ``1.5``, so values
    that look like either are extracted from the source text.
    """
    may_differ = parsed.rlike(r'\A(?:[\[{"]|[-\d.E]++\z)')
    non_string_matches = F.regexp_extract_all(
        extract_raw_json_member(text, key), F.lit(r'(?s)\A[^"].*+'), 0
    )
    return F.coalesce(F.when(may_differ, F.get(non_string_matches, 0)), parsed)


def parse_json_members(text: Column) -> Column:
    """Parse a well-formed object into (``name``, ``value``, ``is_object``), in source order."""
    members = F.from_json(text, "map<string,string>")
    # With all strings emptied, only the text of an object can start with a brace.
    masked = F.from_json(
        F.regexp_replace(text, _JSON_STRING, '""'), "map<string,string>"
    )
    return F.arrays_zip(
        F.map_keys(members).alias("name"),
        F.map_values(members).alias("value"),
        F.transform(F.map_values(masked), lambda value: value.startswith("{")).alias(
            "is_object"
        ),
    )


def last_index_of(names: Column, name: Column) -> Column:
    """Return the last zero-based index of ``name`` in ``names``, or the array size if absent."""
    return (F.array_size(names) - F.array_position(F.reverse(names), name)).cast("int")


def to_json_payload(*members: Column | str) -> Column:
    """Serialize the given members as a UTF-8 encoded JSON object."""
    return F.to_json(F.struct(*members), LOSSLESS_JSON_OPTIONS).cast("binary")


def _extract_raw_member_with_nesting(text: Column, key: Column) -> Column:
    """Find the member's index with the JSON parser, then locate its raw value by bracket depth."""

    def build_state(
        depth: Column, delimiters_left: Column, offset: Column, length: Column
    ) -> Column:
        state = {
            "depth": depth,
            "marks_left": delimiters_left,
            "skipped": offset,
            "taken": length,
        }
        return F.struct(*[value.alias(field) for field, value in state.items()])

    def scan_token(acc: Column, token: Column) -> Column:
        delimiter = F.right(token, F.lit(1))
        size = F.length(token)
        is_opening = delimiter.isin("[", "{")
        is_closing = delimiter.isin("]", "}")
        return build_state(
            acc.depth + is_opening.cast("int") - is_closing.cast("int"),
            acc.marks_left - ((acc.depth == 1) & ~is_opening).cast("int"),
            acc.skipped + F.when(acc.marks_left > 0, size).otherwise(0),
            acc.taken + F.when(acc.marks_left == 0, size).otherwise(0),
        )

    # The value is preceded by a colon and a comma per earlier member, plus its own colon.
    delimiter_count = 2 * last_index_of(F.json_object_keys(text), key) + 1
    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_UP_TO_JSON_PUNCTUATION), 0),
        build_state(F.lit(0), delimiter_count, F.lit(0), F.lit(0)),
        scan_token,
        lambda acc: F.btrim(
            text.substr(acc.skipped + 1, acc.taken - 1), F.lit(" \t\r\n")
        ),
    )


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")
