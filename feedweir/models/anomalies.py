"""Multivariate anomaly scoring of patient records, using the register as the baseline.

Range checks miss a toddler with a BMI of 38, or an HbA1c of 4 with a blood glucose of 300. To catch
these, each age band of the register gets a profile: a multivariate normal distribution of the other
three measures after a log transform, and the prevalence of each condition. A record's score is its
negative log-likelihood relative to its band's most typical record. Most records score below 3.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir.functions.binding import let
from feedweir.functions.measures import (
    all_plausible,
    valid_flag_or_null,
    null_if_implausible,
)
from feedweir.operators.ordered import last_per_key
from feedweir.schemas import PATIENT_FLAGS, PLAUSIBLE_RANGES

_JOINT_MEASURES = ("BMI", "BloodGlucose_Level", "HbA1c_Level")
_MEASURE_PAIRS = tuple(itertools.combinations(_JOINT_MEASURES, 2))

_BAND_YEARS = 10
_UNKNOWN_AGE = -1
_AGE_BANDS = range(_UNKNOWN_AGE, PLAUSIBLE_RANGES["Age"][1] // _BAND_YEARS + 1)
_MIN_PATIENTS_PER_BAND = 30
# Keeps the correlation matrix invertible, even if two measures are perfectly correlated.
_CORRELATION_SHRINKAGE = 0.99


def _age_band() -> Column:
    return F.coalesce(
        F.floor(null_if_implausible("Age") / _BAND_YEARS), F.lit(_UNKNOWN_AGE)
    )


def _log_measure(measure: str) -> Column:
    """Clamp the measure to its plausible range and return its natural logarithm."""
    low, high = (F.lit(limit) for limit in PLAUSIBLE_RANGES[measure])
    value = F.col(measure.lower())
    return F.when(
        value.isNotNull() & ~F.isnan(value), F.ln(F.least(F.greatest(value, low), high))
    )


def _correlation_name(first: str, second: str) -> str:
    return "_".join(("correlation", *sorted((first, second))))


def build_age_profiles(register: DataFrame) -> DataFrame:
    """Build profiles for all 14 age bands. Sparse bands and unknown age use the overall profile."""
    statistics = [F.count("*").alias("patients")]
    for measure in _JOINT_MEASURES:
        statistics.append(F.avg(_log_measure(measure)).alias(f"mean_{measure}"))
        statistics.append(
            F.stddev_pop(_log_measure(measure)).alias(f"deviation_{measure}")
        )
    for pair in _MEASURE_PAIRS:
        first, second = map(_log_measure, pair)
        correlation = F.try_divide(
            F.covar_pop(first, second), F.stddev_pop(first) * F.stddev_pop(second)
        )
        statistics.append(
            (correlation * _CORRELATION_SHRINKAGE).alias(_correlation_name(*pair))
        )
    for field in PATIENT_FLAGS:
        odds = (F.count_if(valid_flag_or_null(field) == 1) + 1) / (
            F.count_if(valid_flag_or_null(field) == 0) + 1
        )
        statistics.append(F.ln(odds).alias(f"log_odds_{field}"))

    band_stats = (
        register.filter(all_plausible())
        .rollup(_age_band().alias("band"))
        .agg(*statistics)
    )
    is_band_level = F.col("band").isNotNull()
    bands = F.when(is_band_level, F.array("band")).otherwise(F.lit(list(_AGE_BANDS)))
    candidates = band_stats.filter(
        ~is_band_level | (F.col("patients") >= _MIN_PATIENTS_PER_BAND)
    )
    candidates = candidates.withColumn("is_own", is_band_level).withColumn(
        "band", F.explode(bands)
    )
    return last_per_key(candidates, ["band"], ["is_own"]).drop("is_own")


def _z_score(measure: str) -> Column:
    mean = F.col(f"mean_{measure}")
    stddev = F.col(f"deviation_{measure}")
    # The lambda also acts as a codegen boundary, keeping Spark's method small enough to compile.
    return let(_log_measure(measure), lambda value: F.try_divide(value - mean, stddev))


def _with_z_scores(df: DataFrame) -> DataFrame:
    """Add a `z_` score per measure. Missing scores and their correlations are set to 0."""
    scored = df.withColumns(
        {f"z_{measure}": _z_score(measure) for measure in _JOINT_MEASURES}
    )
    imputed = {
        f"z_{measure}": F.zeroifnull(f"z_{measure}") for measure in _JOINT_MEASURES
    }
    for first, second in _MEASURE_PAIRS:
        name = _correlation_name(first, second)
        both_present = (
            F.col(f"z_{first}").isNotNull() & F.col(f"z_{second}").isNotNull()
        )
        imputed[name] = F.when(both_present, F.col(name)).otherwise(0.0)
    return scored.withColumns(imputed)


def _with_distance_and_residuals(df: DataFrame) -> DataFrame:
    """Add half the squared Mahalanobis `distance`, and a `misfit_` score per measure.

    Each `misfit_` is half the squared standardised residual of a measure given the others. The
    3x3 correlation matrix is inverted in closed form using its cofactors.
    """

    def z(measure: str) -> Column:
        return F.col(f"z_{measure}")

    def corr(first: str, second: str) -> Column:
        return F.col(_correlation_name(first, second))

    correlations = [corr(*pair) for pair in _MEASURE_PAIRS]
    intermediates = {
        "determinant": 1
        + 2 * math.prod(correlations)
        - sum(value**2 for value in correlations)
    }
    scale = 2 * F.col("determinant")
    residual_scores = {}
    for target in _JOINT_MEASURES:
        first, second = (other for other in _JOINT_MEASURES if other != target)
        diagonal_cofactor = 1 - corr(first, second) ** 2
        intermediates[f"pull_{target}"] = diagonal_cofactor * z(target) + sum(
            (corr(target, other) * corr(predictor, other) - corr(target, predictor))
            * z(predictor)
            for predictor, other in ((first, second), (second, first))
        )
        residual_scores[f"misfit_{target}"] = F.col(f"pull_{target}") ** 2 / (
            scale * diagonal_cofactor
        )
    distance = (
        sum(z(measure) * F.col(f"pull_{measure}") for measure in _JOINT_MEASURES)
        / scale
    )
    return df.withColumns(intermediates).withColumns(
        residual_scores | {"distance": distance}
    )


def score_anomalies(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `anomaly_score` and `suspect_field`, the most anomalous field given the others.

    Supports batch and streaming DataFrames. Missing values don't contribute to the score.
    """
    flag_scores = {
        field: F.greatest(
            F.lit(0.0), (1 - 2 * valid_flag_or_null(field)) * F.col(f"log_odds_{field}")
        )
        for field in PATIENT_FLAGS
    }
    field_scores = {
        measure: F.col(f"misfit_{measure}") for measure in _JOINT_MEASURES
    } | flag_scores

    def find_suspect_field(scores: Column) -> Column:
        position = F.array_position(scores, F.array_max(scores)).cast("int")
        return F.when(
            F.array_max(scores) > 0, F.element_at(F.lit(list(field_scores)), position)
        )

    # Safe to broadcast: `build_age_profiles` returns one row per band regardless of register size.
    joined = records.withColumn("band", _age_band()).join(
        F.broadcast(profiles), "band", "left"
    )
    return _with_distance_and_residuals(_with_z_scores(joined)).select(
        *records.columns,
        sum(flag_scores.values(), F.col("distance")).alias("anomaly_score"),
        let(F.array(*field_scores.values()), find_suspect_field).alias("suspect_field"),
    )
