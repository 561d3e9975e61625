"""Batch inference with a caller-supplied model."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

Model = Callable[[pd.DataFrame], ArrayLike]


def heat_stress(windows: pd.DataFrame) -> ArrayLike:
    """Default model: return a score from 0 to 1 that rises with heat, humidity and inactivity."""
    z = (
        0.3 * (windows["temperature"] - 27)
        + 0.02 * (windows["humidity"] - 40)
        - 0.01 * windows["acceleration_range"]
    )
    return 1 / (1 + np.exp(-z))


def with_scores(df: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` by applying ``model`` to each Arrow batch of full rows on the executors."""

    @F.pandas_udf("double")
    def score(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(np.asarray(model(batch), dtype=float))

    return df.withColumn("score", score(F.struct(*df.columns)))
