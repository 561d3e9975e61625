"""Parse message payloads and file lines into typed records.

A single pass handles all formats and datasets: each field is extracted as a string, then cast and
validated. Invalid records are kept and tagged with a reject reason.
"""

from collections.abc import Callable, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdflow.functions.forms import decode_utf8
from herdflow.functions.text_formats import (
    extract_json_member_text,
    csv_fields,
    last_index_of,
    parse_wrapped_json,
    unwrap_json,
)
from herdflow.schemas import Dataset, Field


def evaluate_once(columns: dict[str, Column]) -> Column:
    """Wrap expensive ``select`` expressions in a generator so they are evaluated once per row.

    Predicate pushdown inlines projected expressions into the filter, which would re-parse a
    payload for every reference. Spark can't push such a filter below a generator. A generator
    also starts a new method in the generated code, which keeps each method small enough for the
    JVM to compile.
    """
    return F.inline(
        F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
    )


def with_json_object(
    df: DataFrame, text: Column, field_names: Sequence[str] = ()
) -> DataFrame:
    """Add ``text`` as ``json`` and its named fields as ``members`` (null unless it is one object)."""
    json = F.col("json")
    parsed = df.withColumn("json", text).withColumn(
        "members", parse_wrapped_json(json, field_names)
    )
    return parsed.withColumn("members", unwrap_json(json, F.col("members")))


def with_json_keys(df: DataFrame) -> DataFrame:
    """Add the sorted top-level keys of ``payload`` as ``names`` (null unless it is one object)."""
    parsed = with_json_object(df, decode_utf8(F.col("payload")))
    keys = F.sort_array(F.array_distinct(F.json_object_keys("json")))
    return parsed.select(
        *df.columns, evaluate_once({"names": F.when(F.isnotnull("members"), keys)})
    )


def decode_json(df: DataFrame, *datasets: Dataset) -> DataFrame:
    """Parse each ``payload`` as one JSON record of the dataset named in the ``dataset`` column.

    Adds the datasets' typed columns, which are null for a rejected record, and:

    - ``reject_reason``: ``unreadable``, ``missing`` or ``malformed``, or null for a valid record;
    - ``reject_field``: the first field with that error, empty if the record is unreadable;
    - ``missing_fields`` and ``malformed_fields``: all invalid fields, comma-separated.
    """
    parsed = with_json_object(
        df, decode_utf8(F.col("payload")), _all_field_names(datasets)
    )
    return _build_typed_records(
        parsed, _payload_projections(datasets), datasets, df.columns
    )


def decode_lines(lines: DataFrame, *datasets: Dataset) -> DataFrame:
    """Parse file lines like ``decode_json``, using the format given by ``extension``.

    Fields in ``csv`` and ``txt`` lines are located using the column added by ``with_layout``. Only
    the formats that the datasets support are included in the query plan.
    """
    json = F.when(F.col("extension") == "json", decode_utf8(F.col("payload")))
    parsed = (
        with_json_object(lines, json, _all_field_names(datasets))
        if _supports_file_type(datasets, "json")
        else lines
    )
    return _build_typed_records(
        parsed, _line_projections(datasets), datasets, lines.columns
    ).drop("layout")


def with_layout(files: DataFrame, first_line: Column, *datasets: Dataset) -> DataFrame:
    """Add each file's ``layout``: its field count and the positions of the datasets' fields.

    A ``csv`` file takes its field names from the header, using the last of any duplicate names.
    A ``txt`` file contains its dataset's fields in schema order.
    """
    schema_names = _case_by_dataset(
        datasets, lambda d: F.lit([field.names[0] for field in d.fields])
    )
    header = F.when(F.col("extension") == "csv", csv_fields(decode_utf8(first_line)))
    field_names = F.col("layout")
    field_count = F.array_size("layout")
    positions = F.transform(
        F.lit(_all_field_names(datasets)), lambda name: last_index_of(field_names, name)
    )
    with_names = files.withColumn(
        "layout", header.when(F.col("extension") == "txt", schema_names)
    )
    return with_names.withColumn(
        "layout", F.struct(field_count.alias("width"), positions.alias("places"))
    )


def _supports_file_type(datasets: tuple[Dataset, ...], file_type: str) -> bool:
    return any(file_type in dataset.file_types for dataset in datasets)


def _build_typed_records(
    parsed: DataFrame,
    text_projections: list[Column],
    datasets: tuple[Dataset, ...],
    passthrough_cols: list[str],
) -> DataFrame:
    projections = [*text_projections, *_cast_projections(datasets)]
    typed = reduce(
        lambda df, projection: df.select("*", projection), projections, parsed
    )
    return typed.select(*passthrough_cols, _results(datasets))


# The projections below depend only on column names. Building them takes a thousand JVM calls,
# so they are cached to avoid that cost in every streaming micro-batch.


@cache
def _payload_projections(datasets: tuple[Dataset, ...]) -> list[Column]:
    text_cols = {
        f"_text_{name}": F.coalesce(_json_text(field, name), F.lit(""))
        for field in _all_fields(datasets)
        for name in field.names
    }
    return [
        _written(datasets),
        evaluate_once({"_readable": F.isnotnull("members"), **text_cols}),
    ]


@cache
def _line_projections(datasets: tuple[Dataset, ...]) -> list[Column]:
    is_csv = (F.col("extension") == "csv") & _supports_file_type(datasets, "csv")
    is_txt = (F.col("extension") == "txt") & _supports_file_type(datasets, "txt")
    line = F.when(is_csv | is_txt, decode_utf8(F.col("payload")))
    values = F.when(is_csv, csv_fields(F.col("_line"))).otherwise(F.split("_line", ","))
    positions = {
        name: F.get("layout.places", i)
        for i, name in enumerate(_all_field_names(datasets))
    }
    text_cols = {
        f"_text_{name}": F.coalesce(
            F.get("_values", positions[name]),
            _json_text(field, name) if "json" in dataset.file_types else F.lit(None),
            F.lit(""),
        )
        for dataset in datasets
        for field in dataset.fields
        for name in field.names
    }
    projections = [line.alias("_line"), evaluate_once({"_values": values})]
    is_readable = (F.array_size("_values") == F.col("layout.width")).eqNullSafe(True)
    if _supports_file_type(datasets, "json"):
        projections = [_written(datasets), *projections]
        is_readable = is_readable | F.isnotnull("members")
    return [*projections, evaluate_once({"_readable": is_readable, **text_cols})]


@cache
def _cast_projections(datasets: tuple[Dataset, ...]) -> list[Column]:
    typed_cols = {
        f"_typed_{field.column}": (
            field.parse(_coalesce_field_text(field))
            if field.parse
            else _coalesce_field_text(field)
        )
        for field in _all_fields(datasets)
    }
    error_cols = {
        "_missing": _matching_field_names(
            datasets, lambda f: _coalesce_field_text(f) == ""
        ),
        "_malformed": _matching_field_names(
            datasets,
            lambda f: _typed_column(f).isNull() & (_coalesce_field_text(f) != ""),
        ),
    }
    return [evaluate_once(typed_cols), evaluate_once(error_cols)]


@cache
def _results(datasets: tuple[Dataset, ...]) -> Column:
    is_readable = F.col("_readable")
    missing = F.col("_missing")
    malformed = F.col("_malformed")
    reason = (
        F.when(~is_readable, "unreadable")
        .when(missing != "", "missing")
        .when(malformed != "", "malformed")
    )
    invalid_fields = (
        F.when(~is_readable, "")
        .when(missing != "", missing)
        .when(malformed != "", malformed)
    )
    is_valid = is_readable & (missing == "") & (malformed == "")
    return evaluate_once(
        {
            "reject_reason": reason,
            "reject_field": F.substring_index(invalid_fields, ",", 1),
            "missing_fields": F.when(is_readable, missing),
            "malformed_fields": F.when(is_readable, malformed),
            **{
                field.column: F.when(is_valid, _typed_column(field))
                for field in _all_fields(datasets)
            },
        }
    )


def _all_fields(datasets: tuple[Dataset, ...]) -> list[Field]:
    return [field for dataset in datasets for field in dataset.fields]


def _all_field_names(datasets: tuple[Dataset, ...]) -> list[str]:
    return [name for field in _all_fields(datasets) for name in field.names]


def _case_by_dataset(
    datasets: tuple[Dataset, ...], value_fn: Callable[[Dataset], Column]
) -> Column:
    return F.coalesce(
        *[F.when(F.col("dataset") == d.name, value_fn(d)) for d in datasets]
    )


def _matching_field_names(
    datasets: tuple[Dataset, ...], predicate: Callable[[Field], Column]
) -> Column:
    return _case_by_dataset(
        datasets,
        lambda d: F.concat_ws(
            ",", *[F.when(predicate(f), f.names[0]) for f in d.fields]
        ),
    )


def _written(datasets: tuple[Dataset, ...]) -> Column:
    """Extract the JSON members kept as text, in a separate projection so the others use codegen."""
    names = [
        name
        for field in _all_fields(datasets)
        if not field.parse
        for name in field.names
    ]
    text_cols = [
        extract_json_member_text(F.col("json"), F.col("members")[name], name).alias(
            name
        )
        for name in names
    ]
    return F.struct(*text_cols).alias("_written")


def _json_text(field: Field, name: str) -> Column:
    return F.col("members" if field.parse else "_written")[name]


def _coalesce_field_text(field: Field) -> Column:
    """Return the first non-empty value among the field's aliases, or an empty string."""
    text_cols = [F.col(f"_text_{name}") for name in field.names]
    return reduce(
        lambda acc, fallback: F.when(acc != "", acc).otherwise(fallback), text_cols
    )


def _typed_column(field: Field) -> Column:
    return F.col(f"_typed_{field.column}")
