"""Merges, exports and reports on a dataset's employees."""

from pyspark.sql import DataFrame, SparkSession

from feedweir.jobs.loads import export_pages, merge_employees
from feedweir.operators import employees
from feedweir.operators.exports import merge_page_parts
from feedweir.schemas import EMPLOYEE_FIELDS
from feedweir.sources.dataset import Dataset
from feedweir.workspace import Workspace


def table_export_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the employee table as paginated JSON records, with 1,000 ids per page."""
    output_dir = Workspace(spark, "export").path("pages")
    rows = Dataset(spark, data_dir).table("employees")
    return merge_page_parts(export_pages(rows, EMPLOYEE_FIELDS, output_dir))


def employee_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's changes, including departures, into the employee table and return it."""
    dataset = Dataset(spark, data_dir)
    output_dir = Workspace(spark, "merge").path("employees")
    messages = dataset.table("employee_messages", parsed=True)
    return merge_employees(messages, output_dir, dataset.table("employees"))


def employee_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each employee's SCD Type 2 history of department, title and salary."""
    messages = Dataset(spark, data_dir).table("employee_messages", parsed=True)
    return employees.employee_versions(messages)


def employee_pay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headcount, total pay and median pay by department and job title."""
    return employees.pay_summary(Dataset(spark, data_dir).table("employees"))


def employee_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employee ids linked by email address to identify rehires and shared mailboxes."""
    return employees.identity_groups(Dataset(spark, data_dir).table("employees"))


def employee_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each employee's date of birth, flagging ambiguous and invalid dates."""
    return employees.parse_birth_dates(Dataset(spark, data_dir).table("employees"))
