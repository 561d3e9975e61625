"""Tenant-specific transformations applied to valid records before they are stored."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.functions.forms import parse_number
from herdflow.functions.ranges import in_range
from herdflow.operators.skew import skew_join

Wrangler = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Wrangling:
    """Maps tenants to wranglers. Records of tenants without one pass through unchanged.

    ``wranglers`` is keyed by tenant id. To share wranglers between tenants, use arbitrary keys and
    pass ``choices``, a lookup table of ``tenant_id`` and ``wrangler``. A wrangler may change values
    and drop or duplicate rows, but must keep all columns. Changes to ``tenant_id`` are reverted.
    """

    wranglers: Mapping[str, Wrangler] = field(default_factory=dict)
    choices: DataFrame | None = None

    def apply(self, records: DataFrame) -> DataFrame:
        if not self.wranglers:
            return records
        tagged = records.withColumn("_owner", F.col("tenant_id"))
        if self.choices is None:
            tagged = tagged.withColumn("wrangler", F.col("tenant_id"))
        else:
            tagged = skew_join(
                tagged, self.choices, ["tenant_id"], ["source_id", "line_no"], "left"
            )
        wrangler_col = F.col("wrangler")
        outputs = [
            wrangle(tagged.where(wrangler_col == name))
            for name, wrangle in self.wranglers.items()
        ]
        outputs.append(
            tagged.where(~wrangler_col.isin(list(self.wranglers)).eqNullSafe(True))
        )
        columns = [
            F.col(column.name).cast(column.dataType) for column in records.schema
        ]
        conformed = [
            df.withColumn("tenant_id", F.col("_owner")).select(columns)
            for df in outputs
        ]
        return reduce(DataFrame.union, conformed)


def keep_in_range(readings: DataFrame) -> DataFrame:
    """Keep only in-range readings, for sensor tenants that don't want faulty readings stored."""
    return readings.where(in_range())


def keep_timed_calls(calls: DataFrame) -> DataFrame:
    """Keep only trace calls with a non-negative numeric duration."""
    return calls.where(parse_number(F.col("duration")) >= 0)


def strict_wrangling(profiles: DataFrame) -> Wrangling:
    """Build a registry of data quality filters from the tenant profiles.

    It drops faulty readings for ML-enabled tenants, and calls without a valid duration for all
    trace tenants.
    """
    wrangler_name = F.when(F.col("dataset") == "trace", "timed").when(
        F.col("ml_enabled"), "in_range"
    )
    return Wrangling(
        {"in_range": keep_in_range, "timed": keep_timed_calls},
        profiles.select("tenant_id", wrangler_name.alias("wrangler")),
    )
