"""Small symmetric matrices, stored one per row so that Spark can solve millions in parallel.

Each cell (i, j) is stored in its own column; see ``cell_name``.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cell_name(i: int, j: int) -> str:
    return f"m_{min(i, j)}_{max(i, j)}"


def cells(size: int) -> list[tuple[int, int]]:
    """Return the indices of the upper triangle, including the diagonal."""
    return list(combinations_with_replacement(range(size), 2))


def sweep(matrices: DataFrame, size: int, num_pivots: int) -> DataFrame:
    """Apply the sweep operator (Goodnight, 1979) to the first ``num_pivots`` rows and columns.

    The swept block is replaced by its negated inverse, and the ``determinant`` column holds its
    original determinant. In a cross-product matrix, each remaining column becomes its regression
    coefficients on the block. A singular block produces nulls.
    """
    matrices = matrices.withColumn("determinant", F.lit(1.0))
    for k in range(num_pivots):
        swept = {
            cell_name(i, j): F.expr(_sweep_cell_sql(i, j, k)) for i, j in cells(size)
        }
        determinant = F.col("determinant") * F.col(cell_name(k, k))
        matrices = matrices.withColumns({**swept, "determinant": determinant})
    return matrices


def _sweep_cell_sql(i: int, j: int, k: int) -> str:
    pivot = cell_name(k, k)
    if i == j == k:
        return f"try_divide(-1D, {pivot})"
    if k in (i, j):
        return f"try_divide({cell_name(i, j)}, {pivot})"
    return f"{cell_name(i, j)} - try_divide({cell_name(i, k)} * {cell_name(k, j)}, {pivot})"
