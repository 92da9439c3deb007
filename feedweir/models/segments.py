"""Patient segmentation by k-means clustering of measures."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweir.functions.measures import all_plausible
from feedweir.models.scaling import compute_scaling_stats, standardise_columns
from feedweir.schemas import MEASURES, column_names
from feedweir.workspace import cached

# Training stops once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def segment_patients(
    patients: DataFrame, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a k-means `segment` to patients with plausible measures, on standardised features."""
    measures = column_names(MEASURES)
    with cached(
        patients.filter(all_plausible()).select("id", *measures)
    ) as valid_patients:
        stats = compute_scaling_stats(valid_patients, measures)
        if not stats:
            return valid_patients.withColumn("segment", F.lit(0))
        features = array_to_vector(F.array(*standardise_columns(measures, stats)))
        with_features = valid_patients.withColumn("features", features)
        kmeans = KMeans(
            k=segments,
            seed=seed,
            tol=_CONVERGENCE_TOLERANCE,
            maxIter=100,
            predictionCol="segment",
        )
        model = kmeans.fit(with_features)
    return model.transform(with_features).drop("features")
