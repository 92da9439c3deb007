"""Change data capture (CDC) processing and reports for the employee table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedweir.functions.json_values import field_names, contains_any_field
from feedweir.functions.text import category, empty_as_null, trim_text, parse_integer
from feedweir.operators.components import connected_components
from feedweir.operators.ordered import (
    BlockedWindow,
    assign_range_blocks,
    last_per_key,
    with_group_min,
    with_group_size,
)
from feedweir.operators.records import flatten_struct, message_json, parse_json_strings
from feedweir.schemas import EMPLOYEE_FIELDS, ID, MESSAGE_ORDER, column_names
from feedweir.workspace import materialize

# Patient records also have an ID, so only the other fields identify an employee record.
EMPLOYEE_DETAILS = [field for field in EMPLOYEE_FIELDS if field != ID]

_TRACKED_FIELDS = ("dept", "jobtitle", "salary")
# Salary blocks have equal width on a log scale, so each job has fewer than 3,000 blocks.
_SALARY_BLOCKS_PER_LOG_UNIT = 64
_ISO_DATE = r"^[12]\d{3}-\d\d-\d\d\z"
_SLASHED_DATE = r"^(\d\d?)/(\d\d?)/([12]\d{3})\z"


def parse_employee_changes(messages: DataFrame) -> DataFrame:
    """Parse change events keyed by employee id. A tombstone (null value) sets `has_left`."""
    parsed = parse_json_strings(messages, EMPLOYEE_DETAILS, keep=messages.columns)
    is_tombstone = F.col("msg_value").isNull()
    # Re-parse a message only if all its fields are null, to check for explicit JSON nulls.
    has_value = F.coalesce(*EMPLOYEE_DETAILS).isNotNull()
    has_employee_field = contains_any_field(
        field_names(message_json()), EMPLOYEE_DETAILS
    )
    changes = parsed.filter(is_tombstone | has_value | has_employee_field).select(
        parse_integer(F.col("msg_key").cast("string")).alias("id"),
        *MESSAGE_ORDER,
        is_tombstone.alias("has_left"),
        *(F.col(field).alias(field.lower()) for field in EMPLOYEE_DETAILS),
    )
    return changes.dropna(subset="id").withColumn(
        "salary", parse_integer(F.col("salary"))
    )


def latest_changes(messages: DataFrame) -> DataFrame:
    """Return the most recently sent change for each employee."""
    return last_per_key(parse_employee_changes(messages), ["id"], MESSAGE_ORDER).drop(
        *MESSAGE_ORDER
    )


def apply_changes(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from `latest_changes` to `employees`.

    The `origin` column is `kept`, `updated` or `inserted`.
    """
    columns = ["id", *column_names(EMPLOYEE_DETAILS)]
    unchanged = employees.join(changes, "id", "left_anti").select(
        *columns, F.lit("kept").alias("origin")
    )
    existing = employees.select("id").distinct().withColumn("origin", F.lit("updated"))
    upserts = (
        changes.filter(~F.col("has_left"))
        .join(existing, "id", "left")
        .fillna({"origin": "inserted"})
    )
    return unchanged.unionByName(upserts.select(*columns, "origin"))


def _detect_changes_within_blocks(states: DataFrame) -> DataFrame:
    """Keep each employee's first state per block (`is_head`) and every later state change.

    `inner_no` is a running count of versions started after the block's first row, and `until` is
    the time of its next change. Each row also has the block's `inner_versions` and `last_state`.
    """
    block_window = Window.partitionBy("id", "block").orderBy(*MESSAGE_ORDER)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_previous = states.withColumn("before", F.lag("state").over(block_window))
    is_head = F.col("before").isNull()
    version_count = F.count_if(~is_head & ~F.col("state.has_left"))
    return with_previous.filter(~F.col("state").eqNullSafe(F.col("before"))).select(
        "id",
        "block",
        "sent_at",
        "state",
        is_head.alias("is_head"),
        version_count.over(block_window).alias("inner_no"),
        F.lead("sent_at").over(block_window).alias("until"),
        version_count.over(full_window).alias("inner_versions"),
        F.last("state").over(full_window).alias("last_state"),
    )


def _link_versions_across_blocks(block_heads: DataFrame) -> DataFrame:
    """Resolve version numbers and end times across block boundaries.

    `head_opens` is whether the block's first row starts a version, `head_no` is the version number
    at that row, and `next_turn` is the time of the first change in any later block.
    """
    forward = Window.partitionBy("id").orderBy("block")
    reverse = Window.partitionBy("id").orderBy(F.desc("block"))
    is_change = ~F.col("state").eqNullSafe(F.lag("last_state").over(forward))
    starts_version = F.col("turns") & ~F.col("state.has_left")
    version_count = F.sum(starts_version.cast("bigint") + F.col("inner_versions")).over(
        forward
    )
    first_change = F.when(F.col("turns"), F.col("sent_at")).otherwise(F.col("until"))
    return block_heads.withColumn("turns", is_change).select(
        "id",
        "block",
        starts_version.alias("head_opens"),
        (version_count - F.col("inner_versions")).alias("head_no"),
        F.min(first_change)
        .over(reverse.rowsBetween(Window.unboundedPreceding, -1))
        .alias("next_turn"),
    )


def employee_versions(messages: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each employee's department, job title and salary.

    Version numbers and end times are computed within equal-sized blocks to split skewed ids.
    Only one row per id and block is then compared across blocks.
    """
    states = parse_employee_changes(messages).select(
        "id", *MESSAGE_ORDER, F.struct("has_left", *_TRACKED_FIELDS).alias("state")
    )
    blocks = assign_range_blocks(materialize(states), ["id", *MESSAGE_ORDER])
    changes = materialize(_detect_changes_within_blocks(blocks))
    joined = changes.join(
        _link_versions_across_blocks(changes.filter("is_head")), ["id", "block"]
    )
    starts_version = F.when(F.col("is_head"), F.col("head_opens")).otherwise(
        ~F.col("state.has_left")
    )
    return joined.filter(starts_version).select(
        "id",
        (F.col("head_no") + F.col("inner_no")).cast("int").alias("version_no"),
        *(f"state.{name}" for name in _TRACKED_FIELDS),
        F.col("sent_at").alias("valid_from"),
        F.coalesce("until", "next_turn").alias("valid_to"),
    )


def _rank_salaries(salaries: DataFrame) -> DataFrame:
    """Add the job's paid headcount at this salary (`paid`), `below` it and in total."""
    counts = salaries.withColumn(
        "paid", F.when(F.col("salary") > 0, F.col("people")).otherwise(0)
    )
    block = F.floor(F.log1p("salary") * _SALARY_BLOCKS_PER_LOG_UNIT)
    job_window = BlockedWindow(["job"], ["salary"], block)
    return job_window.with_sum_before(
        counts, F.col("paid"), "below", total="paid_count"
    )


def pay_summary(employees: DataFrame) -> DataFrame:
    """Summarise headcount and pay by department and job title. Only positive salaries count as pay.

    The exact median is computed from cumulative counts of distinct salaries, so no single task
    has to hold all salaries for a job.
    """
    job = F.struct(
        *(category(F.col(name)).alias(name) for name in ("dept", "jobtitle"))
    )
    pay = F.greatest("salary", F.lit(0))
    salaries = materialize(
        employees.distinct()
        .groupBy(job.alias("job"), pay.alias("salary"))
        .agg(
            F.count("*").alias("people"),
            F.sum(pay.cast("decimal(38,0)")).alias("paid_out"),
        )
    )

    # The median is either a single salary or the mean of the two on either side of the midpoint.
    below, paid = F.col("below"), F.col("paid")
    is_median = (paid > 0) & F.col("paid_count").between(2 * below, 2 * (below + paid))
    job_stats = (
        _rank_salaries(salaries)
        .groupBy("job")
        .agg(
            F.sum("people").alias("headcount"),
            F.sum("paid").alias("paid_count"),
            F.sum("paid_out").alias("total_salary"),
            F.avg(F.when(is_median, F.col("salary"))).alias("median_salary"),
        )
    )
    dept_totals = salaries.groupBy("job.dept").agg(
        F.sum("paid_out").alias("dept_total")
    )
    share = F.try_divide(F.col("total_salary").cast("double"), "dept_total")
    joined = job_stats.join(dept_totals, F.col("job.dept").eqNullSafe(F.col("dept")))
    return flatten_struct(
        joined.select(*job_stats.columns, share.alias("dept_pay_share")), "job"
    )


def identity_groups(employees: DataFrame) -> DataFrame:
    """Group employee ids that share an email address, directly or transitively.

    Each id is linked only to the minimum id with the same address, so the number of edges for a
    shared mailbox grows linearly rather than quadratically.
    """
    emails = employees.select("id", category(F.col("email")).alias("address")).dropna()
    edges = with_group_min(emails.distinct(), "address", "id", "first_holder")
    components = connected_components(edges.select("id", "first_holder"))
    with_sizes = with_group_size(components, "root", "node", "others")
    roots = with_sizes.select(F.col("root").alias("node"), "root", "others").distinct()
    members = with_sizes.union(roots).withColumnRenamed("node", "id")
    ids = employees.select("id").dropna().distinct()
    return ids.join(members, "id", "left").select(
        "id",
        F.coalesce("root", "id").alias("group_id"),
        (F.zeroifnull("others") + 1).alias("group_size"),
    )


def parse_birth_dates(employees: DataFrame) -> DataFrame:
    """Parse `dob` as a date without guessing between day-first and month-first formats.

    `dob_format` is `iso`, `day_first`, `month_first`, `either` (both give the same date),
    `ambiguous`, `invalid` or `missing`. `earliest_date` and `latest_date` differ only if ambiguous.
    """
    text = trim_text(F.col("dob"))

    def parse_slashed_date(replacement: str) -> Column:
        reordered = F.regexp_replace(text, _SLASHED_DATE, replacement)
        return F.when(text.rlike(_SLASHED_DATE), reordered).try_cast("date")

    candidates = {
        "iso": F.when(text.rlike(_ISO_DATE), text).try_cast("date"),
        "day_first": parse_slashed_date("$3-$2-$1"),
        "month_first": parse_slashed_date("$3-$1-$2"),
    }
    dates_match = F.col("day_first") == F.col("month_first")
    dob_format = (
        F.when(empty_as_null(text).isNull(), "missing")
        .when(dates_match, "either")
        .when(~dates_match, "ambiguous")
    )
    for name in candidates:
        dob_format = dob_format.when(F.col(name).isNotNull(), name)
    return employees.withColumns(candidates).select(
        "id",
        "dob",
        dob_format.otherwise("invalid").alias("dob_format"),
        F.least(*candidates).alias("earliest_date"),
        F.greatest(*candidates).alias("latest_date"),
    )
