"""Export tables as the paginated JSON response bodies that a feed serves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweir.functions.json_values import json_array
from feedweir.operators.ordered import BlockedWindow, assign_range_blocks
from feedweir.operators.records import select_fields
from feedweir.schemas import ID


def _assign_part_numbers(counts: DataFrame, records_per_part: int) -> DataFrame:
    """Assign each record a `part_no`, splitting `copies` that cross a part boundary."""
    order = [ID, "record"]
    window = BlockedWindow(["page"], order, F.col("block"))
    indexed = window.with_sum_before(
        assign_range_blocks(counts, order), F.col("copies"), "first"
    )
    start = F.col("first")
    end = F.col("first") + F.col("copies")
    size = F.lit(records_per_part)
    part_numbers = F.sequence(
        *(F.call_function("div", index, size) for index in (start, end - 1))
    )
    part_start = F.col("part_no") * size
    return indexed.withColumn("part_no", F.explode(part_numbers)).withColumn(
        "copies", F.least(end, part_start + size) - F.greatest(start, part_start)
    )


def export_json_pages(
    df: DataFrame,
    fields: Sequence[str],
    ids_per_page: int = 1000,
    records_per_part: int = 100_000,
) -> DataFrame:
    """Serialise `fields` of every row into JSON pages: `page_no, part_no, record_count, body`.

    Each page covers a fixed ID range, so its size doesn't grow with the table and page assignment
    is stable across exports. Null fields are included, and records are sorted by ID and then by
    JSON text. Duplicate rows are shuffled as a single row with a count.

    Rows with the same ID share a page, as do all rows with a null ID. A page with more than
    `records_per_part` records is split into numbered parts, each with its own body.
    """
    record_id = F.col(ID)
    floor_adjustment = (record_id % ids_per_page < 0).cast("bigint")
    page_no = F.call_function("div", record_id, F.lit(ids_per_page)) - floor_adjustment
    record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    encoded = select_fields(df, fields).select(
        F.struct(page_no.alias("page_no")).alias("page"), ID, record.alias("record")
    )
    counts = encoded.groupBy("page", ID, "record").agg(F.count("*").alias("copies"))
    parts = (
        _assign_part_numbers(counts, records_per_part)
        .groupBy("page", "part_no")
        .agg(
            F.sum("copies").alias("record_count"),
            F.sort_array(F.collect_list(F.struct(ID, "record", "copies"))).alias(
                "entries"
            ),
        )
    )
    records = F.flatten(
        F.transform(
            "entries",
            lambda entry: F.array_repeat(entry["record"], entry["copies"].cast("int")),
        )
    )
    body = json_array(records).alias("body")
    return parts.select("page.page_no", "part_no", "record_count", body)


def merge_page_parts(parts: DataFrame) -> DataFrame:
    """Merge each page's parts for readers that need a single body. Pages must be under 2 GB."""
    records = F.substr("body", F.lit(2), F.length("body") - 2).alias("records")
    ordered = F.sort_array(F.collect_list(F.struct("part_no", records)))
    return parts.groupBy("page_no").agg(
        F.sum("record_count").alias("record_count"),
        json_array(ordered["records"]).alias("body"),
    )
