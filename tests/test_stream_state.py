"""Test that streaming jobs keep batch sizes and state reads bounded."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedweir.schemas import MESSAGE_ID_COLUMNS
from feedweir.streaming.monitors import match_topics
from feedweir.streaming.patients import (
    enrich_readings,
    raise_glucose_alerts,
    summarise_cohorts,
)
from feedweir.streaming.runs import Destination
from feedweir.streaming.slices import make_sliced_handler
from feedweir.tables.batches import VersionedTable
from feedweir.tables.key_ranges import build_key_range_filter
from tests.helpers import (
    AppendableTopic,
    collect_column,
    make_df,
    make_message,
    settings,
)

NUM_PATIENTS = 40_000


def make_glucose_message(offset, record_id, **kwargs):
    return make_message(
        offset, {"ID": record_id, "BloodGlucose_Level": 90}, record_id, **kwargs
    )


def count_scanned_rows(df, path):
    """Execute `df` and return the number of rows output by its Parquet scans under `path`."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaf.metrics().apply("numOutputRows").value()
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
        and path in str(leaf.relation().location().rootPaths())
    )


@pytest.mark.parametrize(
    "job",
    [
        summarise_cohorts,
        raise_glucose_alerts,
        lambda messages, output: match_topics(
            messages.filter("msg_offset < 9"), messages, output
        ),
    ],
    ids=["cohorts", "alerts", "matches"],
)
def test_small_batch_scans_only_a_fraction_of_state(spark, tmp_path, monkeypatch, job):
    source = AppendableTopic(tmp_path / "topic")
    output = Destination.below(str(tmp_path / "output"))
    source.add(
        make_glucose_message(patient_id, patient_id, seconds=10 * patient_id)
        for patient_id in range(NUM_PATIENTS)
    )
    with settings(spark, {"parquet.page.row.count.limit": "200"}):
        job(source.topic().stream(spark), output).awaitTermination()

    original_look_up = VersionedTable.look_up
    scanned_row_counts = []

    def spy_look_up(table, wanted, before):
        result_df = original_look_up(table, wanted, before)
        scanned_row_counts.append(count_scanned_rows(result_df, table.folder))
        return result_df

    monkeypatch.setattr(VersionedTable, "look_up", spy_look_up)
    sparse_ids = (3, NUM_PATIENTS // 2, NUM_PATIENTS - 3)
    source.add(
        make_glucose_message(
            NUM_PATIENTS + patient_id, patient_id, seconds=10 * patient_id
        )
        for patient_id in sparse_ids
    )
    job(source.topic().stream(spark), output).awaitTermination()
    assert 0 < sum(scanned_row_counts) < NUM_PATIENTS / 15


@pytest.mark.parametrize("max_ranges", [1, 3, 64])
def test_key_range_filter_covers_all_keys_and_is_exact_for_small_key_sets(
    spark, max_ranges
):
    keys = [-(2**63), -5, 0, 7, 7, 900, 2**53 + 1, 2**63 - 1, None]
    keys_df = make_df(spark, [(key,) for key in keys], {"id": "bigint"})
    predicate = build_key_range_filter(keys_df, "id", max_ranges)
    assert collect_column(keys_df.filter(predicate), "id") == keys[:-1]
    assert max_ranges < 64 or collect_column(
        spark.range(-9, 999).filter(predicate), "id"
    ) == [-5, 0, 7, 900]


def test_backlog_is_processed_in_order_and_resumes_from_failed_slice(spark, tmp_path):
    source = AppendableTopic(tmp_path / "topic")
    output = Destination.below(str(tmp_path / "output"))
    for remainder in (2, 0, 1):
        source.add(make_message(offset, None) for offset in range(remainder, 900, 3))
    processed, slices_to_fail = [], {2}

    def process_slice(slice_df, slice_id):
        if slice_id in slices_to_fail:
            raise RuntimeError(f"lost an executor in slice {slices_to_fail.pop()}")
        processed.append((slice_id, collect_column(slice_df, "msg_offset")))

    def run_query():
        handler = make_sliced_handler(
            process_slice, output.checkpoint, MESSAGE_ID_COLUMNS, slice_rows=200
        )
        output.each_batch(
            source.topic().stream(spark), "test", handler
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="in slice 2"):
        run_query()
    source.add([make_message(900, None)])
    run_query()
    slice_ids, slices = zip(*processed)
    assert slice_ids == tuple(range(6)) and max(map(len, slices)) <= 200
    assert sum(slices, []) == list(range(901))
    assert len(list(Path(output.checkpoint, "slices").iterdir())) == 2


def test_streaming_history_lookup_uses_skew_join_for_hot_key(spark, tmp_path, capsys):
    source = AppendableTopic(tmp_path / "topic")
    output = Destination.below(str(tmp_path / "output"))
    for start in range(0, 24_000, 3000):
        offsets = range(start, start + 3000)
        source.add(
            make_glucose_message(offset**3, offset if offset % 3 else 9999)
            for offset in offsets
        )
    lines = [
        (f"50,20.5,100,1,Male,7.0,0,0,{patient_id},A,never",)
        for patient_id in range(9000, 10_000)
    ]
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        history_df = make_df(spark, lines, {"line_text": "string"})
        query = enrich_readings(source.topic().stream(spark), history_df, output)
        query.awaitTermination()
    query.explain()
    assert "skew=true" in capsys.readouterr().out
