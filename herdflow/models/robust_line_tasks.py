"""Huber regression on one shard of a device's readings, run inside a Spark task."""

import numpy as np
import pyarrow as pa

from herdflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

HUBER_DELTA_MV = 20.0

# If an iteration moves the line by at most d over the range of the data, then by duality its mean
# loss is within a fraction 2 * d / HUBER_DELTA_MV, plus 2 * d**2, of the minimum.
CONVERGENCE_TOLERANCE_MV = 0.005


def fit_shard(shard: pa.Table) -> pa.Table:
    """Regress ``battery`` on ``day`` by iteratively reweighted least squares."""
    day = shard["day"].to_numpy()
    battery = shard["battery"].to_numpy().astype(float)
    slope, intercept = 0.0, float(np.median(battery))
    span_days = np.ptp(day)
    while True:
        residual = battery - intercept - slope * day
        weight = HUBER_DELTA_MV / np.maximum(np.abs(residual), HUBER_DELTA_MV)
        mean_day = (weight * day).sum() / weight.sum()
        weighted_offset = weight * (day - mean_day)
        level_delta = (weight * residual).sum() / weight.sum()
        slope_delta = (
            (weighted_offset * residual).sum()
            / (weighted_offset * (day - mean_day)).sum()
            if span_days
            else 0.0
        )
        if abs(level_delta) + abs(slope_delta) * span_days <= CONVERGENCE_TOLERANCE_MV:
            break
        slope = slope + slope_delta
        intercept = intercept + level_delta - slope_delta * mean_day
    clipped_residual = weight * residual
    fit = {
        "tenant_id": shard["tenant_id"][0].as_py(),
        "dev_id": shard["dev_id"][0].as_py(),
        "readings": shard.num_rows,
        "slope_per_day": slope,
        "intercept": intercept,
        "mean_loss": (clipped_residual * (residual - clipped_residual / 2)).mean(),
    }
    return pa.Table.from_pylist([fit])
