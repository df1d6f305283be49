"""Ordinary least squares per group, computed from a single aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, count, covar_pop, expr, struct

from wattledger.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_FIT_SCHEMA = "struct<rows: bigint, intercept: double, slopes: array<double>, residual_variance: double>"


def fit_least_squares(
    rows: DataFrame, group: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Return a `fit` struct per group with `rows`, `intercept`, `slopes` and `residual_variance`.

    Spark aggregates each group to its means and covariances, and the solver uses only those.
    Constant or collinear features are allowed: fitted values are unique even if the slopes aren't.
    """
    variables = [*features, target]
    pairs = combinations_with_replacement(variables, 2)
    moments = struct(
        count("*").alias("rows"),
        array(*map(avg, variables)).alias("means"),
        array(*(covar_pop(*pair) for pair in pairs)).alias("covariances"),
    )
    moments_df = (
        rows.groupBy(*group).agg(moments.alias("moments")).filter("moments.rows > 0")
    )
    return moments_df.select(
        *group, arrow_udf(_solve_all, _FIT_SCHEMA)("moments").alias("fit")
    )


def fitted_value(features: Sequence[str]) -> Column:
    """Return the prediction from applying a row's `fit` coefficients to its features."""
    terms = (f"fit.slopes[{index}] * `{name}`" for index, name in enumerate(features))
    return expr(" + ".join(["fit.intercept", *terms]))


def _solve_all(moments: pa.Array) -> pa.Array:
    return pa.array([_solve(**group_moments) for group_moments in moments.to_pylist()])


def _solve(rows: int, means: list[float], covariances: list[float]) -> dict:
    cov = np.zeros((len(means), len(means)))
    upper_indices = np.triu_indices(len(means))
    cov[upper_indices] = cov.T[upper_indices] = covariances
    # Scale to a correlation matrix so a low-variance feature isn't mistaken for a redundant one.
    std = np.sqrt(np.diag(cov)[:-1])
    scale = np.divide(1, std, out=np.zeros_like(std), where=std > 1e-12)
    inv_corr = np.linalg.pinv(
        cov[:-1, :-1] * np.outer(scale, scale), rcond=1e-12, hermitian=True
    )
    slopes = scale * (inv_corr @ (scale * cov[:-1, -1]))
    return {
        "rows": rows,
        "intercept": float(means[-1] - slopes @ means[:-1]),
        "slopes": slopes.tolist(),
        "residual_variance": float(max(0, cov[-1, -1] - slopes @ cov[:-1, -1])),
    }
