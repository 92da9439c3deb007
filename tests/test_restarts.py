"""Test that streaming results are unaffected by batch boundaries, restarts and replays."""

import json
import random

import pytest
from pyspark.errors import StreamingQueryException

from feedweir.jobs import changes, flows
from feedweir.models.risk import RiskModel
from feedweir.operators.records import decode_payloads
from feedweir.plans import streams
from feedweir.schemas import POLL_SCHEMA
from feedweir.sources.dataset import TABLE_SCHEMAS, Dataset
from feedweir.sources.feeds import RecordedFeeds
from feedweir.sources.topics import FolderTopic
from feedweir.streaming.monitors import flag_late_messages
from feedweir.streaming.patients import (
    raise_glucose_alerts,
    score_readings,
    summarise_cohorts,
    upsert_current_patients,
)
from feedweir.streaming.routing import (
    drop_resends,
    quarantine_invalid,
    replay_quarantine,
)
from feedweir.streaming.runs import Destination
from feedweir.streaming.sinks import read_parquet_sink
from feedweir.tables.batches import read_batches
from tests.awkward_dataset import make_edge_case_tables, write_dataset
from tests.brute_force import feeds, patients, topics
from tests.brute_force.archive import Archive, group_by
from tests.helpers import (
    AppendableTopic,
    assert_same_rows,
    timestamp_at,
    collect_column,
    make_employee,
    delete_last_commit,
    make_df,
    make_message,
    make_patient,
    collect_tuples,
    write_parquet,
)

NUM_BATCHES = 5
CRASH_AFTER_BATCHES = (0, 3)

ORDER_SENSITIVE_PLANS = [topics.stream_late_messages, patients.stream_glucose_alerts]
ORDER_INSENSITIVE_PLANS = [
    topics.mixed_topic_routing,
    topics.patient_message_quarantine,
    topics.stream_drop_resends,
    topics.stream_ingest_rate,
    topics.stream_publish_sessions,
    topics.stream_topic_match,
    patients.patient_current_upsert,
    patients.stream_cohort_summary,
    patients.stream_history_lookup,
]


def split_into_batches(messages, ordered):
    """Split each partition's messages into consecutive batches, in offset order or shuffled."""
    batches = [[] for _ in range(NUM_BATCHES)]
    for partition in group_by(
        messages, lambda row: (row["topic"], row["partition_no"])
    ).values():
        partition.sort(key=lambda row: row["msg_offset"])
        if not ordered:
            random.Random(partition[0]["topic"]).shuffle(partition)
        for index, row in enumerate(partition):
            batches[index * NUM_BATCHES // len(partition)].append(row)
    return batches


@pytest.mark.parametrize(
    "brute_force",
    ORDER_SENSITIVE_PLANS + ORDER_INSENSITIVE_PLANS,
    ids=lambda plan: plan.__name__,
)
def test_results_are_unaffected_by_batching_restarts_and_replays(
    spark, tmp_path, monkeypatch, brute_force
):
    tables = make_edge_case_tables()
    sources = {
        name: AppendableTopic(tmp_path / "dataset" / f"{name}.parquet")
        for name in ("patient_messages", "employee_messages")
    }
    batches = {
        name: split_into_batches(tables[name], brute_force in ORDER_SENSITIVE_PLANS)
        for name in sources
    }
    dataset = write_dataset(tmp_path / "dataset", tables, skip=sources)
    output = Destination.below(str(tmp_path / "output"))
    monkeypatch.setattr(streams, "_output", lambda spark, name: output)

    for batch_index in range(NUM_BATCHES):
        for name, source in sources.items():
            source.add(batches[name][batch_index])
        result_df = getattr(streams, brute_force.__name__)(spark, dataset)
        if batch_index in CRASH_AFTER_BATCHES:
            delete_last_commit(output.checkpoint)

    assert_same_rows(result_df, brute_force(Archive(dataset)))


@pytest.mark.parametrize("job", [flag_late_messages, raise_glucose_alerts])
@pytest.mark.parametrize(
    ("offset", "complaint"), [(4, "arrived after"), (None, "needs messages")]
)
def test_ordered_streams_reject_out_of_order_or_null_offsets(
    spark, tmp_path, job, offset, complaint
):
    source = AppendableTopic(tmp_path / "topic")
    output = Destination.below(str(tmp_path / "output"))
    source.add([make_message(5, make_patient(1))])
    job(source.topic().stream(spark), output).awaitTermination()
    source.add([make_message(offset, make_patient(1))])
    with pytest.raises(StreamingQueryException, match=complaint):
        job(source.topic().stream(spark), output).awaitTermination()


@pytest.mark.parametrize(
    "brute_force", ORDER_SENSITIVE_PLANS, ids=lambda plan: plan.__name__
)
def test_unordered_archive_is_replayed_in_slices(
    spark, tmp_path, monkeypatch, awkward_dir, brute_force
):
    monkeypatch.setattr(
        streams, "_output", lambda spark, name: Destination.below(str(tmp_path))
    )
    monkeypatch.setattr(streams, "rows_per_batch", lambda spark, row_bytes: 40)
    result_df = getattr(streams, brute_force.__name__)(spark, awkward_dir)
    assert_same_rows(result_df, brute_force(Archive(awkward_dir)))
    assert len(list(tmp_path.glob("data/batch=*"))) >= 2


@pytest.mark.parametrize("job", [upsert_current_patients, summarise_cohorts])
def test_latest_record_selection_rejects_null_offsets(spark, tmp_path, job):
    source = AppendableTopic(tmp_path / "topic")
    output = Destination.below(str(tmp_path / "output"))
    source.add([make_message(None, make_patient(1))])
    with pytest.raises(StreamingQueryException, match="needs messages"):
        job(source.topic().stream(spark), output).awaitTermination()


def test_scoring_resumes_from_checkpoint_and_is_deterministic(spark, tmp_path):
    source = AppendableTopic(tmp_path / "topic")
    output = Destination.below(str(tmp_path / "output"))
    RiskModel(-1.0, {"Age_excess": 0.05}).save(
        spark, model_path := str(tmp_path / "model.json")
    )
    for offset in range(3):
        source.add([make_message(offset, make_patient(offset))])
        score_readings(
            source.topic().stream(spark), model_path, output
        ).awaitTermination()
        if offset == 1:
            delete_last_commit(output.checkpoint)
    scores_df = read_parquet_sink(spark, output.folder)
    assert (
        collect_column(scores_df, "id") == [0, 1, 2]
        and len(set(collect_column(scores_df, "risk"))) == 1
    )


def test_quarantine_replay_is_idempotent(spark, tmp_path):
    source = AppendableTopic(tmp_path / "topic")
    validation_output, replay_output = (
        Destination.below(str(tmp_path / name)) for name in ("checked", "tried")
    )
    repaired_topic = FolderTopic.create(spark, str(tmp_path / "mended"), "mended")
    for patient_id in (1, 2):
        source.add(
            [
                make_message(patient_id, make_patient(patient_id), f" {patient_id}"),
                make_message(-patient_id, "junk"),
            ]
        )
        quarantine_invalid(
            source.topic().stream(spark), validation_output
        ).awaitTermination()
        replay_quarantine(
            spark, validation_output.folder, repaired_topic, replay_output
        ).awaitTermination()
        delete_last_commit(replay_output.checkpoint)
        replay_quarantine(
            spark, validation_output.folder, repaired_topic, replay_output
        ).awaitTermination()
    assert collect_column(decode_payloads(repaired_topic.read(spark)), "msg_key") == [
        "1",
        "2",
    ]
    assert collect_column(read_batches(spark, replay_output.folder), "replayed") == [
        False,
        False,
        True,
        True,
    ]


def test_replaying_empty_quarantine_returns_no_rows(spark, tmp_path):
    assert streams.quarantine_replay(spark, write_dataset(tmp_path, {})).isEmpty()


def test_employee_flow_recovers_from_producer_and_consumer_crashes(
    spark, tmp_path, table
):
    feeds_df = make_df(
        spark,
        [(1, "https://feeds.example/api", "employee", 10)],
        TABLE_SCHEMAS["feeds"],
    )
    recorded_feeds = RecordedFeeds(feeds_df, str(tmp_path / "polls"))
    root = str(tmp_path / "flow")
    topic = FolderTopic.create(spark, str(tmp_path / "topic"), "staff")
    for poll_no, failed_query in enumerate(["producer", "consumer", None], start=1):
        poll = (
            1,
            poll_no,
            poll_no,
            timestamp_at(0),
            200,
            json.dumps([make_employee(poll_no)]),
        )
        write_parquet(tmp_path / "polls" / f"{poll_no}.parquet", [poll], POLL_SCHEMA)
        result_df = flows.employee_feed_to_table(
            spark, recorded_feeds, topic, root, table
        )
        if failed_query:
            delete_last_commit(f"{root}/{failed_query}/checkpoint")
    assert collect_column(result_df, "id") == ["1", "2", "3"]


def test_published_changes_are_unaffected_by_slicing_and_restarts(
    spark, tmp_path, awkward_dir
):
    polls = sorted(make_edge_case_tables()["feed_polls"], key=lambda poll: poll[1:3])
    stale_poll = (5, 0, 5999, timestamp_at(0), 200, json.dumps([make_patient(77)]))
    feeds_df = Dataset(spark, awkward_dir).table("feeds")
    recorded_feeds = RecordedFeeds(feeds_df, str(tmp_path / "polls"), slice_rows=40)
    topics_dir, report_dir, checkpoint = (
        str(tmp_path / name) for name in ("topics", "report", "progress")
    )
    targets = {
        kind: FolderTopic.create(spark, topics_dir, kind)
        for kind in ("patient", "employee")
    }
    for batch_index, batch in enumerate([polls[:7], [*polls[7:], stale_poll]]):
        write_parquet(tmp_path / "polls" / f"{batch_index}.parquet", batch, POLL_SCHEMA)
        changes.publish_changes(
            spark, recorded_feeds, targets, report_dir, checkpoint
        ).awaitTermination()
        delete_last_commit(checkpoint)

    published_df = decode_payloads(FolderTopic(topics_dir).read(spark))
    result_df = published_df.selectExpr("topic AS record_kind", "msg_key", "msg_value")
    assert_same_rows(result_df, feeds.feed_changes_to_topic(Archive(awkward_dir)))
    rejected_df = read_batches(spark, report_dir).filter("problem LIKE 'older%'")
    assert collect_tuples(rejected_df, "poll_id") == [(5999,)]


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, tmp_path):
    source = AppendableTopic(tmp_path / "topic")
    output = Destination.below(str(tmp_path / "output"))
    source.add([make_message(0, make_patient(1))])
    original_conf = spark.conf.getAll
    query = drop_resends(source.topic().stream(spark), output)
    query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert spark.conf.getAll == original_conf
