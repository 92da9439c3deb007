"""Z-score standardisation for features with different units."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each non-constant column to its mean and sample standard deviation.
ScalingStats = Mapping[str, tuple[float, float]]


def compute_scaling_stats(df: DataFrame, columns: Sequence[str]) -> ScalingStats:
    """Compute the mean and sample standard deviation of each non-constant column.

    Constant columns are detected by comparing min and max, which avoids the rounding error of sums.
    """
    agg_exprs = (
        F.when(F.min(name) < F.max(name), F.struct(F.avg(name), F.stddev_samp(name)))
        for name in columns
    )
    stats_row = df.agg(*agg_exprs).first()
    return {name: tuple(stats) for name, stats in zip(columns, stats_row) if stats}


def standardise_columns(columns: Sequence[str], stats: ScalingStats) -> list[Column]:
    """Return a z-score expression for each of `columns`. Constant columns become 0."""

    def standardise(name: str) -> Column:
        if name not in stats:
            return F.lit(0.0)
        mean, stddev = stats[name]
        return (F.col(name) - mean) / stddev

    return [standardise(name).alias(name) for name in columns]
