"""Adjusted diabetes odds ratios for each measure and condition, from logistic regression."""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweir.functions.measures import all_plausible, valid_flag_or_null
from feedweir.models.scaling import compute_scaling_stats, standardise_columns
from feedweir.schemas import LABEL, MEASURES, PATIENT_FLAGS, column_names
from feedweir.workspace import cached

_FEATURE_COLUMNS = column_names((*MEASURES, *PATIENT_FLAGS))
_TERMS = [*_FEATURE_COLUMNS, "intercept"]
_REPORT_ARROW_SCHEMA = pa.schema(
    {"term": pa.string(), "odds_ratio": pa.float64(), "row_count": pa.int64()}
)


def _newton_step(
    design_matrix: DataFrame, weights: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Apply one Newton update to `weights`, aggregating the gradient and Hessian in one pass."""
    terms = [F.col(name) for name in _TERMS]
    margin = sum(term * weight for term, weight in zip(terms, weights.tolist()))
    risk = F.col("risk")
    upper_indices = np.triu_indices(len(terms))
    gradient_exprs = (F.avg((risk - F.col("diabetes")) * term) for term in terms)
    hessian_exprs = (
        F.avg(risk * (1 - risk) * terms[row] * terms[column])
        for row, column in zip(*upper_indices)
    )
    predictions = design_matrix.withColumn("risk", 1 / (1 + F.exp(-margin)))
    gradient, upper_triangle = predictions.agg(
        F.array(*gradient_exprs), F.array(*hessian_exprs)
    ).first()

    hessian = np.zeros((len(terms), len(terms)))
    hessian[upper_indices] = hessian.T[upper_indices] = upper_triangle
    ridge = np.diag([2 * l2_penalty] * len(_FEATURE_COLUMNS) + [0])
    return weights - np.linalg.solve(hessian + ridge, gradient + ridge @ weights)


def _fit_coefficients(training_df: DataFrame, l2_penalty: float) -> np.ndarray:
    """Fit the logistic regression and return its coefficients in `_TERMS` order.

    MLlib stops when the loss no longer decreases, which gives about seven digits of precision. One
    Newton step doubles that, so published odds ratios don't depend on how the data is partitioned.
    """
    scaled_features = standardise_columns(
        _FEATURE_COLUMNS, compute_scaling_stats(training_df, _FEATURE_COLUMNS)
    )
    design_matrix = training_df.select(
        *scaled_features, F.lit(1.0).alias("intercept"), "diabetes"
    )
    regression = LogisticRegression(
        labelCol="diabetes",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-12,
        maxIter=200,
    )
    model = regression.fit(
        design_matrix.withColumn(
            "features", array_to_vector(F.array(*_FEATURE_COLUMNS))
        )
    )
    return _newton_step(
        design_matrix,
        np.append(model.coefficients.toArray(), model.intercept),
        l2_penalty,
    )


def odds_ratios(patients: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Return the odds ratio per standard deviation of each feature, and the intercept's odds.

    The model minimises the mean log loss plus `l2_penalty` times the sum of squared weights, over
    rows whose features and label are all valid. The result is empty unless both classes occur.
    """
    valid_df = patients.filter(all_plausible())
    for field in (*PATIENT_FLAGS, LABEL):
        valid_df = valid_df.filter(valid_flag_or_null(field).isNotNull())

    with cached(valid_df.select(*_FEATURE_COLUMNS, "diabetes")) as training_df:
        row_count, positive_count = training_df.agg(
            F.count("*"), F.count_if(F.col("diabetes") == 1)
        ).first()
        ratios = (
            np.exp(_fit_coefficients(training_df, l2_penalty))
            if 0 < positive_count < row_count
            else []
        )

    report = [
        {"term": term, "odds_ratio": ratio, "row_count": row_count}
        for term, ratio in zip(_TERMS, ratios)
    ]
    return patients.sparkSession.createDataFrame(
        pa.Table.from_pylist(report, _REPORT_ARROW_SCHEMA)
    )
