"""Range predicates that enable data skipping for key lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_key_range_filter(df: DataFrame, key: str, max_ranges: int = 64) -> Column:
    """Build a range predicate covering every non-null value of the integer column `key` in `df`.

    Distinct keys are bucketed by quantile, so up to `max_ranges` keys each get their own range.
    On a sorted table, Parquet skips the files, row groups and pages outside these ranges.
    """
    keys_df = df.select(key).dropna().distinct()
    probabilities = [i / max_ranges for i in range(1, max_ranges + 1)]
    boundaries = sorted(
        set(keys_df.agg(F.percentile_approx(key, probabilities)).first()[0] or [])
    )
    if not boundaries:
        return F.lit(False)
    boundaries_below_key = F.filter(
        F.lit(boundaries), lambda boundary: boundary < F.col(key)
    )
    ranges = (
        keys_df.groupBy(F.size(boundaries_below_key))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return F.expr(
        " OR ".join(f"{key} >= {low}L AND {key} <= {high}L" for _, low, high in ranges)
    )
