"""Patient cohort reports: prevalence, distributions and distribution drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedweir.functions.measures import valid_flag_or_null, null_if_implausible
from feedweir.functions.text import category
from feedweir.operators.readings import latest_per_patient, readings
from feedweir.schemas import LABEL, MEASURES, MESSAGE_ORDER

# Bin width per measure, used when comparing two distributions.
_DRIFT_BIN_WIDTHS = {"Age": 10, "BMI": 5, "BloodGlucose_Level": 25, "HbA1c_Level": 1}
_DRIFT_SMOOTHING = 0.5

# Inclusive HbA1c thresholds (%) for prediabetes and diabetes.
_RAISED_HBA1C, _HIGH_HBA1C = 5.7, 6.5

COHORT_KEYS = ("gender", "hba1c_band")
_COHORT_TOTALS = (
    "patient_count",
    "bmi_count",
    "bmi_sum",
    "glucose_count",
    "glucose_sum",
)
# Decimal sums are exact, so retractions don't accumulate rounding error in a long-running stream.
_SUM_DECIMAL_TYPE = "decimal(38,16)"


def unpivot_plausible_measures(df: DataFrame, keep: list[str]) -> DataFrame:
    """Unpivot plausible measures into `measure, value` rows, retaining the `keep` columns."""
    cleaned = df.select(
        *keep, *(null_if_implausible(measure).alias(measure) for measure in MEASURES)
    )
    pairs = (
        F.struct(F.lit(measure).alias("measure"), F.col(measure).alias("value"))
        for measure in MEASURES
    )
    return cleaned.select(*keep, F.inline(F.array(*pairs))).filter(
        F.col("value").isNotNull()
    )


def diabetes_prevalence(patients: DataFrame) -> DataFrame:
    """Compute diabetes prevalence by gender, age band and smoking history, with all subtotals.

    Exact duplicate rows count once. `rolled_up` is the grouping ID, a bitmask of the aggregated
    dimensions. The cube runs on pre-aggregated groups to avoid expanding the register eightfold.
    """
    labelled = patients.filter(valid_flag_or_null(LABEL).isNotNull()).distinct()
    hba1c = null_if_implausible("HbA1c_Level")
    pre_aggregated = labelled.groupBy(
        category(F.col("gender")).alias("gender"),
        (F.floor(null_if_implausible("Age") / 10) * 10).cast("int").alias("age_band"),
        category(F.col("smoking_history")).alias("smoking_history"),
    ).agg(
        F.count("*").alias("patients"),
        F.sum("diabetes").alias("diabetics"),
        F.sum(hba1c).alias("hba1c_sum"),
        F.count(hba1c).alias("hba1c_count"),
    )
    totals = pre_aggregated.cube("gender", "age_band", "smoking_history").agg(
        F.sum("patients").alias("patient_count"),
        F.sum("diabetics").alias("cases"),
        (F.sum("diabetics") / F.sum("patients")).alias("prevalence"),
        F.try_divide(F.sum("hba1c_sum"), F.sum("hba1c_count")).alias("mean_hba1c"),
        F.grouping_id().cast("int").alias("rolled_up"),
    )
    return totals.select("rolled_up", *totals.columns[:-1])


def measure_histograms(messages: DataFrame) -> DataFrame:
    """Build a histogram with integer buckets per measure, from each patient's latest reading."""
    values = unpivot_plausible_measures(
        latest_per_patient(readings(messages, MEASURES)), keep=[]
    )
    buckets = values.groupBy(
        "measure", F.floor("value").cast("int").alias("bucket_value")
    ).agg(F.count("*").alias("patient_count"))
    # Window partitions stay small: plausible ranges limit a measure to fewer than 1,000 buckets.
    window = Window.partitionBy("measure")
    cumulative = F.sum("patient_count").over(window.orderBy("bucket_value"))
    return buckets.withColumn(
        "cumulative_share", cumulative / F.sum("patient_count").over(window)
    )


def _bin_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Count values per `keys` and measure, as a `total` and a `bins` map of at most 41 entries."""
    widths = F.create_map(
        *(F.lit(item) for pair in _DRIFT_BIN_WIDTHS.items() for item in pair)
    )
    bin_no = F.floor(F.col("value") / widths[F.col("measure")]).alias("bin")
    counts = (
        unpivot_plausible_measures(df, keys).groupBy(*keys, "measure", bin_no).count()
    )
    return counts.groupBy(*keys, "measure").agg(
        F.sum("count").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("bins"),
    )


def measure_drift(register: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each measure's daily population stability index (PSI) against the register."""
    with_day = readings(messages, MEASURES).withColumn(
        "sent_day", F.col("sent_at").cast("date")
    )
    daily_counts = _bin_counts(with_day, ["sent_day"]).alias("day")
    # Safe to broadcast: one row per measure, regardless of the size of the register.
    baseline = F.broadcast(_bin_counts(register, []).alias("baseline"))
    nonempty_bins = F.array_sort(
        F.array_union(F.map_keys("day.bins"), F.map_keys("baseline.bins"))
    )

    def smoothed_share(side: str, bin_no: Column) -> Column:
        count = F.coalesce(F.col(f"{side}.bins")[bin_no], F.lit(0))
        total = F.col(f"{side}.total") + _DRIFT_SMOOTHING * F.size("occupied")
        return (count + _DRIFT_SMOOTHING) / total

    def add_psi_term(psi: Column, bin_no: Column) -> Column:
        observed = smoothed_share("day", bin_no)
        expected = smoothed_share("baseline", bin_no)
        return psi + (observed - expected) * F.ln(observed / expected)

    return (
        daily_counts.join(baseline, "measure")
        .withColumn("occupied", nonempty_bins)
        .select(
            "sent_day",
            "measure",
            F.col("day.total").alias("value_count"),
            F.aggregate("occupied", F.lit(0.0), add_psi_term).alias("psi"),
        )
    )


def cohort_members(messages: DataFrame) -> DataFrame:
    """Return each patient's cohort, BMI and blood glucose from their latest reading."""
    hba1c = null_if_implausible("HbA1c_Level")
    band = (
        F.when(hba1c.isNull(), "unknown")
        .when(hba1c < _RAISED_HBA1C, "normal")
        .when(hba1c < _HIGH_HBA1C, "raised")
        .otherwise("high")
    )
    patient_readings = readings(
        messages, ["Gender", "BMI", "BloodGlucose_Level", "HbA1c_Level"]
    )
    return latest_per_patient(patient_readings).select(
        "id",
        *MESSAGE_ORDER,
        F.coalesce(category(F.col("gender")), F.lit("unknown")).alias("gender"),
        band.alias("hba1c_band"),
        null_if_implausible("BMI").alias("bmi"),
        null_if_implausible("BloodGlucose_Level").alias("glucose"),
    )


def cohort_contributions(members: DataFrame, sign: int) -> DataFrame:
    """Convert `cohort_members` rows to deltas of cohort totals. `sign` 1 adds; -1 retracts."""
    deltas = {"patient_count": F.lit(sign).cast("bigint")}
    for name in ("bmi", "glucose"):
        deltas[f"{name}_count"] = F.col(name).isNotNull().cast("bigint") * sign
        deltas[f"{name}_sum"] = (F.zeroifnull(name) * sign).cast(_SUM_DECIMAL_TYPE)
    return members.withColumns(deltas).select(*COHORT_KEYS, *_COHORT_TOTALS)


def cohort_totals(contributions: DataFrame) -> DataFrame:
    """Sum contributions and previous totals per cohort, add means and drop empty cohorts."""
    totals = contributions.groupBy(*COHORT_KEYS).agg(
        *(F.sum(name).alias(name) for name in _COHORT_TOTALS)
    )
    means = {
        f"mean_{name}": F.try_divide(
            F.col(f"{name}_sum").cast("double"), f"{name}_count"
        )
        for name in ("bmi", "glucose")
    }
    return totals.filter(F.col("patient_count") > 0).withColumns(means)
