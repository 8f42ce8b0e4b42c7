"""Correlation and least-squares linear regression over weighted points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, struct, var_pop

from reelscore.functions.columns import ColumnLike, as_column
from reelscore.functions.numbers import snap_to_zero


def summary_stats(value: ColumnLike) -> Column:
    """Aggregate non-null values into the summary struct that ``fit_linear_regression`` takes as ``y``."""
    value = as_column(value).cast("double")
    return _summary_struct(
        F.count(value), avg(value), var_pop(value), F.min(value), F.max(value)
    )


def single(value: ColumnLike) -> Column:
    """Build the summary struct for a single value."""
    value = as_column(value).cast("double")
    return _summary_struct(
        value.isNotNull().cast("bigint"), value, lit(0.0), value, value
    )


def fit_linear_regression(
    points: DataFrame, keys: Sequence[str], x: ColumnLike, y: ColumnLike
) -> DataFrame:
    """Compute standard deviations, Pearson correlation and the linear regression of ``y`` on ``x`` for each group.

    Each row pairs one ``x`` with all the values summarised in ``y``, which avoids materialising the pairs of a
    many-to-many join. Returns ``pair_count``, ``x_stddev``, ``y_stddev``, ``correlation``, ``slope`` and
    ``intercept``. A metric is null if it would divide by the variance of a constant variable.
    """
    observations = points.select(
        *keys, as_column(x).cast("double").alias("x"), as_column(y).alias("y")
    )
    # Spark's moment aggregates are numerically stable but unweighted, so compute them per weight and then
    # pool them. Summaries covering n values in total have fewer than sqrt(2n) distinct weights.
    strata = (
        observations.filter("x IS NOT NULL AND y.count > 0")
        .groupBy(*keys, col("y.count").alias("weight"))
        .agg(*map(expr, _STRATUM_MOMENTS))
    )
    group_window = Window.partitionBy(*keys)
    weighted_means = {
        f"{axis}_centre": expr(f"sum(n * {axis}_mean)").over(group_window)
        / F.sum("n").over(group_window)
        for axis in "xy"
    }
    pooled = (
        strata.withColumns(weighted_means)
        .groupBy(*keys)
        .agg(*map(expr, _POOLED_MOMENTS))
    )
    metrics = (
        snap_to_zero(expr(formula)).alias(name)
        for name, formula in _REGRESSION_METRICS.items()
    )
    return pooled.select(*keys, "pair_count", *metrics)


_STRATUM_MOMENTS = (
    "sum(y.count) AS n",
    "avg(x) AS x_mean",
    "avg(y.mean) AS y_mean",
    "var_pop(x) AS x_variance",
    "var_pop(y.mean) + avg(y.variance) AS y_variance",
    "covar_pop(x, y.mean) AS covariance",
    "min(x) AS x_min",
    "max(x) AS x_max",
    "min(y.min) AS y_min",
    "max(y.max) AS y_max",
)
_POOLED_MOMENTS = (
    "sum(n) AS pair_count",
    "max(x_centre) AS x_bar",
    "max(y_centre) AS y_bar",
    "sum(n * (x_variance + pow(x_mean - x_centre, 2))) AS sxx",
    "sum(n * (y_variance + pow(y_mean - y_centre, 2))) AS syy",
    "sum(n * (covariance + (x_mean - x_centre) * (y_mean - y_centre))) AS sxy",
    "min(x_min) < max(x_max) AS x_varies",
    "min(y_min) < max(y_max) AS y_varies",
)
_REGRESSION_METRICS = {
    "x_stddev": "sqrt(try_divide(sxx, pair_count - 1))",
    "y_stddev": "sqrt(try_divide(syy, pair_count - 1))",
    "correlation": "CASE WHEN x_varies AND y_varies THEN try_divide(sxy, sqrt(sxx * syy)) END",
    "slope": "CASE WHEN x_varies THEN try_divide(sxy, sxx) END",
    "intercept": "CASE WHEN x_varies THEN y_bar - x_bar * try_divide(sxy, sxx) END",
}


def _summary_struct(
    count: Column, mean: Column, variance: Column, min_value: Column, max_value: Column
) -> Column:
    return struct(
        count.alias("count"),
        mean.alias("mean"),
        variance.alias("variance"),
        min_value.alias("min"),
        max_value.alias("max"),
    )
