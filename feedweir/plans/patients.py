"""Reports and models on a dataset's patients."""

from pyspark.sql import DataFrame, SparkSession

from feedweir.jobs.loads import merge_history
from feedweir.models.anomalies import build_age_profiles, score_anomalies
from feedweir.models.odds import odds_ratios
from feedweir.models.risk import area_under_roc, cross_validate
from feedweir.models.segments import segment_patients
from feedweir.operators import cohorts
from feedweir.operators.landing_audit import committed_lines
from feedweir.operators.patients import reconcile_ids
from feedweir.operators.readings import readings
from feedweir.schemas import MEASURES, PATIENT_FLAGS
from feedweir.sources.dataset import LIVE_TOPIC, Dataset
from feedweir.workspace import Workspace


def history_live_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge history and live data into one stored row per patient, preferring live measures."""
    dataset = Dataset(spark, data_dir)
    live_messages = dataset.patient_messages(LIVE_TOPIC)
    output_dir = Workspace(spark, "merge").path("patients")
    return merge_history(dataset.table("history_lines"), live_messages, output_dir)


def patient_id_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patient id at every pipeline stage to locate dropped or duplicated records."""
    dataset = Dataset(spark, data_dir)
    return reconcile_ids(
        files=dataset.table("patient_files", parsed=True),
        polls=dataset.polls("patient"),
        messages=dataset.table("patient_messages", parsed=True),
        landed_lines=committed_lines(
            dataset.table("landing_lines"), dataset.table("landing_commits")
        ),
    )


def diabetes_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report registry diabetes prevalence by gender, age band and smoking, with all subtotals."""
    return cohorts.diabetes_prevalence(Dataset(spark, data_dir).table("patients"))


def live_measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build integer-bucket histograms of patients' latest measures from the live topic."""
    return cohorts.measure_histograms(
        Dataset(spark, data_dir).patient_messages(LIVE_TOPIC)
    )


def measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily drift of streamed measures relative to the patient registry."""
    dataset = Dataset(spark, data_dir)
    return cohorts.measure_drift(
        dataset.table("patients"), dataset.table("patient_messages", parsed=True)
    )


def diabetes_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the diabetes odds ratio for each measure and condition, adjusted for the others."""
    return odds_ratios(Dataset(spark, data_dir).table("patients"))


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the patient registry into five segments by age, BMI, blood glucose and HbA1c."""
    return segment_patients(Dataset(spark, data_dir).table("patients"))


def diabetes_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's out-of-fold risk score and print the ROC AUC for each fold."""
    scored = cross_validate(Dataset(spark, data_dir).table("patients"))
    area_under_roc(scored).orderBy("fold").show()
    return scored


def patient_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's age-adjusted multivariate anomaly score and the field to review."""
    dataset = Dataset(spark, data_dir)
    records = readings(
        dataset.table("patient_messages", parsed=True), (*MEASURES, *PATIENT_FLAGS)
    )
    return score_anomalies(
        records.drop("sent_at"), build_age_profiles(dataset.table("patients"))
    )
