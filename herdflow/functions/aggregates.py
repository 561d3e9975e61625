"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))
