"""Change data capture: inserts, updates and deletes between a feed's consecutive full snapshots.

The **snapshot** of a complete poll holds the last record for each id. Each poll stays in a single
row and is diffed against the previous poll within that row. Only changed records are exploded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir.functions.binding import let
from feedweir.functions.json_values import token_text
from feedweir.functions.text import exact_integer, parse_number
from feedweir.operators.feed_audit import poll_order_window
from feedweir.operators.polls import encode_records, parse_polls
from feedweir.schemas import ID, MEASURES, PATIENT_FLAGS, POLL_ID_COLUMNS, POLL_ORDER
from feedweir.workspace import materialize

_NUMERIC_COMPARISON_FIELDS = (*MEASURES, *PATIENT_FLAGS, "salary")


def _canonical_content(record: Column, fields: Sequence[str]) -> Column:
    """Serialize a record's non-ID fields, normalizing numbers so `85` and `85.0` compare equal."""

    def field_texts(numeric: bool) -> Column:
        names = (
            name for name in fields if (name in _NUMERIC_COMPARISON_FIELDS) == numeric
        )
        return F.transform(
            F.array(*(record[name] for name in names if name != ID)), token_text
        )

    # Adding zero normalizes -0.0 to 0.0.
    numbers = F.transform(
        field_texts(numeric=True),
        lambda text: (parse_number(text) + 0.0).cast("string"),
    )
    return F.to_json(F.concat(numbers, field_texts(numeric=False)))


def _deduplicate_entries(entries: Column) -> Column:
    def is_last_for_id(entry: Column, index: Column) -> Column:
        return entry["id"].isNotNull() & ~entry["id"].eqNullSafe(
            F.get(entries, index + 1)["id"]
        )

    return F.transform(
        F.filter(entries, is_last_for_id), lambda entry: entry.dropFields("place")
    )


def build_poll_snapshots(
    polls: DataFrame, fields: Sequence[str], encoded: bool = False
) -> DataFrame:
    """Materialize each poll's ID columns with either its `problem` or its `entries` and `digest`.

    Each entry has an `id` and `content`, plus the record's `msg_value` if `encoded` is set.
    """

    def build_snapshot(records: Column) -> Column:
        def build_entry(record: Column, index: Column) -> Column:
            record_id = let(token_text(record[ID]), exact_integer)
            content = _canonical_content(record, fields)
            return F.struct(
                record_id.alias("id"), index.alias("place"), content.alias("content")
            )

        msg_values = (
            encode_records(records, F.lit(list(fields))) if encoded else F.array()
        )
        entries = F.zip_with(
            F.transform(records, build_entry),
            msg_values.cast("array<string>"),
            lambda entry, msg_value: entry.withField("msg_value", msg_value),
        )
        return let(F.sort_array(entries), _deduplicate_entries)

    entries = F.col("content")
    digest = F.unhex(
        F.sha2(F.to_json(F.struct(entries["id"], entries["content"])), 256)
    )
    parsed = parse_polls(polls, fields, convert=build_snapshot)
    return materialize(
        parsed.select(
            *POLL_ID_COLUMNS,
            "problem",
            entries.alias("entries"),
            digest.alias("digest"),
        )
    )


def _diff_entries(old: Column, new: Column) -> Column:
    """Merge two entry arrays and return `id, change, msg_value` for each id that differs."""

    def tag_entries(entries: Column, is_new: bool) -> Column:
        return F.transform(
            entries,
            lambda entry: F.struct(
                entry["id"].alias("id"),
                F.lit(is_new).alias("is_new"),
                entry.alias("entry"),
            ),
        )

    def find_changes(merged: Column) -> Column:
        def classify_change(item: Column, index: Column) -> Column:
            adjacent = F.get(
                merged, F.when(item["is_new"], index - 1).otherwise(index + 1)
            )
            is_unmatched = ~adjacent["id"].eqNullSafe(item["id"])
            is_modified = adjacent["entry"]["content"] != item["entry"]["content"]
            change = F.when(
                item["is_new"],
                F.when(is_unmatched, "insert").when(is_modified, "update"),
            )
            return F.struct(
                item["id"].alias("id"),
                change.when(is_unmatched, "delete").alias("change"),
                F.when(item["is_new"], item["entry"]["msg_value"]).alias("msg_value"),
            )

        return F.filter(
            F.transform(merged, classify_change),
            lambda item: item["change"].isNotNull(),
        )

    return let(
        F.sort_array(F.concat(tag_entries(old, False), tag_entries(new, True))),
        find_changes,
    )


def snapshot_changes(
    snapshots: DataFrame, prior_snapshots: DataFrame | None = None
) -> DataFrame:
    """Return the poll ID columns and `id, change, msg_value` for each id that a poll changed.

    Both inputs are usable rows from `build_poll_snapshots`. `prior_snapshots` have already been
    processed and serve only as predecessors. Predecessors are resolved from poll IDs and digests
    alone, so an unchanged poll is never joined to another poll's entries.
    """
    all_snapshots = snapshots.withColumn("is_new", F.lit(True))
    if prior_snapshots is not None:
        all_snapshots = all_snapshots.unionByName(
            prior_snapshots.withColumn("is_new", F.lit(False))
        )
    with_previous = poll_order_window().with_neighbours(
        all_snapshots.drop("entries"), *POLL_ORDER, "digest"
    )
    changed = with_previous.filter(
        F.col("is_new") & ~F.col("digest").eqNullSafe(F.col("previous.digest"))
    )

    poll_key = F.struct(*POLL_ID_COLUMNS)
    previous_key = F.struct("feed_id", *(f"previous.{name}" for name in POLL_ORDER))
    key_pairs = changed.select(poll_key.alias("own"), previous_key.alias("other"))
    entries = all_snapshots.select(poll_key, "entries")
    joined = key_pairs.join(entries.toDF("own", "new"), "own").join(
        entries.toDF("other", "old"), "other", "left"
    )
    return joined.select(
        "own.*", F.inline(_diff_entries(F.coalesce("old", F.array()), F.col("new")))
    )
