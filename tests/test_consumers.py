"""Test topic consumers: restarts, output and checkpoint validation, and consumer isolation."""

from pathlib import Path

import pytest

from feedweir.jobs import consumers
from feedweir.jobs.consumers import EMPLOYEE_TEXT, PATIENT_INT, PATIENT_TEXT, Consumer
from feedweir.sources.dataset import TABLE_SCHEMAS
from feedweir.streaming.runs import Destination, DestinationMismatchError
from feedweir.streaming.sinks import await_with_table_refresh, read_parquet_sink
from feedweir.tables.catalog import read_lines, read_table, read_typed
from tests.helpers import (
    AppendableTopic,
    timestamp_at,
    collect_column,
    make_employee,
    delete_last_commit,
    make_df,
    make_message,
    make_patient,
    collect_tuples,
)


@pytest.fixture
def source(tmp_path):
    topic = AppendableTopic(tmp_path / "topic")
    topic.add([make_message(0, make_patient(60001, Diabetes=0, Site=4))])
    return topic


@pytest.fixture
def landing(tmp_path):
    return Destination.below(str(tmp_path / "landing"))


def run_landing_consumer(spark, source, destination, consumer=PATIENT_TEXT):
    consumers.topic_to_csv(
        spark, source.topic(), destination, consumer
    ).awaitTermination()
    return read_landed_ids(spark, destination)


def read_landed_ids(spark, destination):
    return collect_column(
        read_typed(spark, destination.folder, PATIENT_INT.table_schema), "id"
    )


@pytest.mark.parametrize(
    ("consumer", "line"),
    [
        (PATIENT_TEXT, "62.0,36.39,85,Female,6.1,0,0,60001,Test Person,never"),
        (PATIENT_INT, "62,36,85,Female,6,0,0,60001,Test Person,never"),
        (
            consumers.PATIENT_TEXT_ID_FIRST,
            "60001,Test Person,62.0,Female,0,0,never,36.39,6.1,85",
        ),
    ],
)
def test_writes_message_as_single_csv_line_without_header(
    spark, source, landing, consumer, line
):
    run_landing_consumer(spark, source, landing, consumer)
    assert collect_tuples(read_lines(spark, landing.folder)) == [(line,)]


def test_trailing_newline_is_trimmed_without_quoting(spark, source, landing):
    source.add([make_message(1, make_patient(1, Name="Test Person\r\n "))])
    run_landing_consumer(spark, source, landing, Consumer.of_texts(["Name"]))
    assert collect_tuples(read_lines(spark, landing.folder)) == [("Test Person",)] * 2


def test_restarts_and_replays_write_exactly_once_and_preserve_existing_files(
    spark, source, landing
):
    assert run_landing_consumer(spark, source, landing) == [60001]
    original_files = {
        file: file.read_bytes() for file in Path(landing.folder).glob("*.csv")
    }
    assert run_landing_consumer(spark, source, landing) == [60001]
    source.add([make_message(1, make_patient(2)), make_message(2, make_patient(2))])
    assert run_landing_consumer(spark, source, landing) == [2, 2, 60001]
    delete_last_commit(landing.checkpoint)
    assert run_landing_consumer(spark, source, landing) == [2, 2, 60001]
    assert original_files and all(
        file.read_bytes() == content for file, content in original_files.items()
    )


def test_table_excludes_uncommitted_batch_files(spark, source, landing, table):
    run_landing_consumer(spark, source, landing, PATIENT_INT)
    Path(landing.folder, "part-00009-unfinished.csv").write_text(
        "1,2,3,Male,4,0,0,777,Cut sh"
    )
    table_df = consumers.topic_to_csv_table(
        spark, source.topic(), landing, PATIENT_INT, table
    )
    assert collect_column(table_df, "id") == [60001]


def test_rejects_mismatched_output_and_checkpoint(spark, source, landing, tmp_path):
    run_landing_consumer(spark, source, landing)
    unmanaged_dir = tmp_path / "foreign"
    unmanaged_dir.mkdir()
    (unmanaged_dir / "part-0.csv").write_text("1\n")
    invalid_cases = [
        (
            Destination(landing.folder, str(tmp_path / "fresh")),
            PATIENT_TEXT,
            "another checkpoint",
        ),
        (
            Destination(str(unmanaged_dir), str(tmp_path / "fresh")),
            PATIENT_TEXT,
            "another checkpoint",
        ),
        (
            Destination(str(tmp_path / "fresh"), landing.checkpoint),
            PATIENT_TEXT,
            "belongs to",
        ),
        (landing, EMPLOYEE_TEXT, "belongs to"),
        (
            Destination(str(tmp_path / "both"), str(tmp_path / "both/checkpoint")),
            PATIENT_TEXT,
            "apart",
        ),
    ]
    for destination, consumer, expected_error in invalid_cases:
        with pytest.raises(DestinationMismatchError, match=expected_error):
            run_landing_consumer(spark, source, destination, consumer)
    assert run_landing_consumer(spark, source, landing) == [60001]


def test_rejects_checkpoint_with_missing_output(spark, source, landing, tmp_path):
    run_landing_consumer(spark, source, landing)
    Path(landing.folder).rename(tmp_path / "elsewhere")
    with pytest.raises(DestinationMismatchError, match="output is gone"):
        run_landing_consumer(spark, source, landing)


def test_consumers_stop_and_resume_independently(spark, source, tmp_path):
    text_sink, int_sink = (
        Destination.below(str(tmp_path / name), every_seconds=0)
        for name in ("texts", "ints")
    )
    text_query, int_query = consumers.fan_out(
        spark, source.topic(), [(PATIENT_TEXT, text_sink), (PATIENT_INT, int_sink)]
    )
    text_query.processAllAvailable()
    text_query.stop()
    source.add([make_message(1, make_patient(2))])
    int_query.processAllAvailable()
    int_query.stop()
    assert (read_landed_ids(spark, text_sink), read_landed_ids(spark, int_sink)) == (
        [60001],
        [2, 60001],
    )
    assert run_landing_consumer(
        spark, source, Destination(text_sink.folder, text_sink.checkpoint)
    ) == [2, 60001]


def test_fan_out_rejects_shared_output_or_checkpoint(spark, source, landing, tmp_path):
    separate_dir = str(tmp_path / "own")
    for conflicting_sink in (
        Destination(landing.folder, separate_dir),
        Destination(separate_dir, landing.checkpoint),
    ):
        with pytest.raises(DestinationMismatchError, match="its own"):
            consumers.fan_out(
                spark,
                source.topic(),
                [(PATIENT_TEXT, landing), (PATIENT_INT, conflicting_sink)],
            )
    assert not spark.streams.active


def test_fan_out_leaves_no_active_queries_on_startup_failure(
    spark, source, landing, tmp_path
):
    run_landing_consumer(spark, source, landing)
    valid_sink = Destination.below(str(tmp_path / "sound"), every_seconds=0)
    with pytest.raises(DestinationMismatchError, match="belongs to"):
        consumers.fan_out(
            spark, source.topic(), [(PATIENT_TEXT, valid_sink), (PATIENT_INT, landing)]
        )
    assert not spark.streams.active


def test_table_stream_restart_does_not_duplicate_rows(
    spark, source, landing, table, tmp_path
):
    for offset in (1, 2):
        source.add(
            [make_message(offset, make_employee(offset, name=" " * (offset - 1)))]
        )
        await_with_table_refresh(
            spark,
            consumers.topic_to_table(
                spark, source.topic(), landing, EMPLOYEE_TEXT, table
            ),
            table,
        )
    assert collect_tuples(read_table(spark, table), "id", "name") == [
        ("1", ""),
        ("2", " "),
        ("60001", None),
    ]
    with pytest.raises(ValueError, match="keeps its files"):
        consumers.topic_to_table(
            spark,
            source.topic(),
            Destination.below(str(tmp_path / "other")),
            EMPLOYEE_TEXT,
            table,
        )


def test_parquet_table_uses_consumer_schema(spark, source, landing, table):
    consumers.topic_to_table(
        spark, source.topic(), landing, PATIENT_INT, table
    ).awaitTermination()
    assert collect_tuples(read_table(spark, table), "age", "id", "gender") == [
        (62, 60001, "Female")
    ]


def test_rebuild_overwrites_table_schema_and_rows(spark, source, table, tmp_path):
    snapshots = []
    for fields in (["ID"], ["ID", "Site"], ["ID", "Site"]):
        consumers.rebuild_table(
            spark,
            source.topic(),
            str(tmp_path / "builds"),
            Consumer.of_texts(fields),
            table,
        )
        snapshots.append(collect_tuples(read_table(spark, table)))
    assert snapshots == [[("60001",)], [("60001", "4")], [("60001", "4")]]


@pytest.mark.parametrize("first", [PATIENT_TEXT, PATIENT_INT])
def test_csv_landing_table_can_be_rebuilt(
    spark, source, landing, table, tmp_path, first
):
    consumers.topic_to_csv_table(spark, source.topic(), landing, first, table)
    consumers.rebuild_table(
        spark,
        source.topic(),
        str(tmp_path / "builds"),
        Consumer.of_texts(["Site"]),
        table,
    )
    assert collect_tuples(read_table(spark, table)) == [("4",)]
    assert read_landed_ids(spark, landing) == [60001]


def test_preview_limits_to_ten_rows_across_batches(spark, source, monkeypatch):
    for batch_index in range(1, 4):
        source.add(
            [
                make_message(10 * batch_index + offset, make_patient(offset))
                for offset in range(6)
            ]
        )
    monkeypatch.setattr(consumers, "_SMALL_BATCHES", {"maxFilesPerTrigger": "1"})
    offsets = collect_column(
        consumers.preview_topic(spark, source.topic(), ["ID"]), "msg_offset"
    )
    assert len(offsets) == len(set(offsets)) == 10


def test_catch_up_honours_offset_reset_policy_and_persists_starting_offsets(
    spark, source, landing
):
    source.add([make_message(offset, "old", partition=1) for offset in (3, 5)])
    offsets_df = make_df(
        spark,
        [(1, "reader", "patients_live", 1, 4, timestamp_at(0))],
        TABLE_SCHEMAS["consumer_offsets"],
    )

    def run_catch_up():
        options = {"auto.offset.reset": "latest"}
        consumers.catch_up(
            spark, source.topic(), landing, offsets_df, "reader", options
        ).awaitTermination()
        return collect_tuples(
            read_parquet_sink(spark, landing.folder), "partition_no", "msg_offset"
        )

    assert run_catch_up() == [(1, 5)]
    source.add([make_message(1, "new"), make_message(0, "new", partition=2)])
    assert run_catch_up() == [(0, 1), (1, 5), (2, 0)]
