"""Diabetes risk model trained on the published fields, excluding ID and Name.

MLlib is only used to fit the coefficients. The fitted model is saved as a small JSON file and
scores rows with built-in Spark expressions.
"""

import dataclasses
import json
import math
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweir import storage
from feedweir.functions.measures import valid_flag_or_null, null_if_implausible
from feedweir.functions.text import category
from feedweir.operators.ordered import BlockedWindow
from feedweir.schemas import LABEL, MEASURES, PATIENT_FLAGS
from feedweir.workspace import cached, materialize

RISK_FIELDS = (*MEASURES, *PATIENT_FLAGS, "Gender", "Smoking_History")

# Typical adult values, used to impute missing or implausible measures. Imputed values are flagged.
_REFERENCE_VALUES = {
    "Age": 45,
    "BMI": 26,
    "BloodGlucose_Level": 115,
    "HbA1c_Level": 5.5,
}
_NUMERIC_INPUTS = (
    *(
        f"{measure}_{suffix}"
        for measure in _REFERENCE_VALUES
        for suffix in ("excess", "unusable")
    ),
    *(f"{field}_present" for field in PATIENT_FLAGS),
)
_CATEGORICAL_INPUTS = {
    "Gender_slot": "gender",
    "Smoking_History_slot": "smoking_history",
}
# Categorical columns are free text with unbounded cardinality, so use feature hashing.
_HASH_BUCKETS_PER_CATEGORY = 1024
_L2_PENALTY = 0.002
_RISK_BLOCKS = 4096


def _with_model_inputs(df: DataFrame) -> DataFrame:
    """Add the model input columns. The transforms are stateless, so there is no data leakage."""
    input_cols = {
        name: F.pmod(
            F.xxhash64(category(F.col(column))), F.lit(_HASH_BUCKETS_PER_CATEGORY)
        )
        for name, column in _CATEGORICAL_INPUTS.items()
    }
    for measure, reference in _REFERENCE_VALUES.items():
        value = null_if_implausible(measure)
        input_cols[f"{measure}_excess"] = F.coalesce(value - reference, F.lit(0.0))
        input_cols[f"{measure}_unusable"] = value.isNull().cast("double")
    for field in PATIENT_FLAGS:
        input_cols[f"{field}_present"] = (
            F.col(field.lower()).eqNullSafe(1).cast("double")
        )
    return df.withColumns(input_cols)


def _with_features(inputs: DataFrame) -> DataFrame:
    """Add the sparse `features` vector: numeric inputs, then one-hot encoded hash buckets."""
    # Declaring the bucket count in the metadata lets the encoder fit without scanning the data.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": _HASH_BUCKETS_PER_CATEGORY}}
    for name in _CATEGORICAL_INPUTS:
        inputs = inputs.withMetadata(name, metadata)
    vectors = [f"{name}_vector" for name in _CATEGORICAL_INPUTS]
    encoder = OneHotEncoder(
        inputCols=list(_CATEGORICAL_INPUTS), outputCols=vectors, dropLast=False
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_INPUTS, *vectors], outputCol="features"
    )
    return assembler.transform(encoder.fit(inputs).transform(inputs))


def _labelled_inputs(df: DataFrame, *keep_cols: str) -> DataFrame:
    labelled = _with_model_inputs(df.filter(valid_flag_or_null(LABEL).isNotNull()))
    return labelled.select(
        *keep_cols, "diabetes", *_NUMERIC_INPUTS, *_CATEGORICAL_INPUTS
    )


@dataclasses.dataclass(frozen=True)
class RiskModel:
    """Logistic regression with a weight per numeric input and per used categorical hash bucket."""

    intercept: float
    weights: Mapping[str, float] = dataclasses.field(default_factory=dict)
    slot_weights: Mapping[str, Mapping[str, float]] = dataclasses.field(
        default_factory=dict
    )

    @classmethod
    def train(cls, df: DataFrame) -> Self:
        """Train a model on the rows whose `diabetes` label is 0 or 1."""
        with cached(_labelled_inputs(df)) as inputs:
            return cls.fit(inputs)

    @classmethod
    def fit(cls, inputs: DataFrame) -> Self:
        """Fit on prepared inputs. Fall back to the smoothed base rate if either class is absent."""
        is_positive = F.col("diabetes") == 1
        positives, negatives = inputs.agg(
            F.count_if(is_positive), F.count_if(~is_positive)
        ).first()
        if not (positives and negatives):
            return cls(math.log((positives + 1) / (negatives + 1)))
        estimator = LogisticRegression(
            labelCol="diabetes", regParam=_L2_PENALTY, tol=1e-4
        )
        model = estimator.fit(_with_features(inputs))
        weights = model.coefficients.toArray()
        by_category = (
            weights[len(_NUMERIC_INPUTS) :]
            .reshape(len(_CATEGORICAL_INPUTS), -1)
            .tolist()
        )
        slot_weights = {
            name: {
                str(bucket): weight
                for bucket, weight in enumerate(bucket_weights)
                if weight
            }
            for name, bucket_weights in zip(_CATEGORICAL_INPUTS, by_category)
            if any(bucket_weights)
        }
        return cls(
            model.intercept, dict(zip(_NUMERIC_INPUTS, weights.tolist())), slot_weights
        )

    def risk(self) -> Column:
        """Return an expression for the predicted probability of diabetes over prepared inputs."""
        terms = [F.col(name) * weight for name, weight in self.weights.items()]
        for name, weights in self.slot_weights.items():
            lookup = F.map_from_arrays(
                F.lit(list(weights)), F.lit(list(weights.values()))
            )
            terms.append(F.coalesce(lookup[F.col(name).cast("string")], F.lit(0.0)))
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def score(self, df: DataFrame) -> DataFrame:
        """Add `risk` to a batch or stream, even for missing, implausible or unseen values."""
        return _with_model_inputs(df).select(*df.columns, self.risk().alias("risk"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON. Refuse to overwrite a file, since a stream may be using it."""
        if storage.exists(spark, path):
            raise FileExistsError(f"{path} already holds a model")
        storage.write_text(spark, path, json.dumps(dataclasses.asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        model_json = storage.read_text(spark, path)
        if model_json is None:
            raise FileNotFoundError(f"there is no model at {path}")
        return cls(**json.loads(model_json))


def cross_validate(patients: DataFrame, folds: int = 5) -> DataFrame:
    """Return the out-of-fold `risk` of each labelled patient. Folds are grouped by id."""
    fold = F.col("fold")
    with_folds = patients.dropna(subset="id").withColumn(
        "fold", F.pmod("id", F.lit(folds)).cast("int")
    )
    with cached(_labelled_inputs(with_folds, "id", "fold")) as inputs:

        def score_fold(index: int) -> Column:
            model = RiskModel.fit(inputs.filter(fold != index))
            return F.when(fold == index, model.risk())

        with ThreadPoolExecutor(folds) as pool:
            with_session = inheritable_thread_target(patients.sparkSession)
            futures = [
                pool.submit(with_session(score_fold), index) for index in range(folds)
            ]
        risk = F.coalesce(*(future.result() for future in futures))
        return materialize(inputs.select("id", "fold", "diabetes", risk.alias("risk")))


def area_under_roc(predictions: DataFrame, by: str = "fold") -> DataFrame:
    """Compute the exact ROC AUC per group, counting tied positive-negative pairs as half."""
    class_counts = predictions.groupBy(by, "risk").agg(
        F.count_if(F.col("diabetes") == 1).cast("double").alias("cases"),
        F.count_if(F.col("diabetes") == 0).cast("double").alias("controls"),
    )
    risk_window = BlockedWindow([by], ["risk"], F.floor(F.col("risk") * _RISK_BLOCKS))
    ranked = risk_window.with_sum_before(
        class_counts, F.col("controls"), "controls_below"
    )
    u_statistic = F.sum(
        F.col("cases") * (F.col("controls_below") + F.col("controls") / 2)
    )
    return ranked.groupBy(by).agg(
        F.try_divide(u_statistic, F.sum("cases") * F.sum("controls")).alias("auc")
    )
