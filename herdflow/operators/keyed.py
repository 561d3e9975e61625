"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column
) -> DataFrame:
    """Return the full last row per key by ``order_by``, plus any ``aggregates`` over the key's rows.

    This uses an aggregation rather than a window function, so partial aggregation reduces even a
    heavily skewed key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    # Spark uses a sort-based aggregate here, which is fastest with the most granular key column first.
    grouped = df.groupBy(*reversed(key_cols)).agg(last_row, *aggregates)
    return grouped.select(*key_cols, "_last.*", *grouped.columns[len(key_cols) + 1 :])
