"""Test the CLI end to end, from a directory of CSV files to tables."""

import shlex
from pathlib import Path

import pytest

from feedweir.cli import main, parse_arguments
from feedweir.cli.arguments import topic_from_args
from feedweir.schemas import SOURCE_HEADER
from feedweir.session import session_settings
from feedweir.sources.topics import FolderTopic
from tests.helpers import collect_tuples


@pytest.fixture
def run(spark, tmp_path, table, awkward_dir):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        ",".join(SOURCE_HEADER) + "\n1,Test Person,Male,62.5,0,0,never,36.39,6.1,85,1\n"
    )
    (tmp_path / "history").mkdir()
    (tmp_path / "history" / "a.txt").write_text(
        "62.0,36.39,85,1,Male,6.1,0,0,1,Test Person,never\n"
    )

    def run_command(command: str) -> None:
        main(
            shlex.split(command.format(tmp=tmp_path, table=table, data=awkward_dir)),
            spark,
        )

    return run_command


def test_default_command_is_produce(spark):
    args = parse_arguments(
        shlex.split(
            "--url https://feeds.example/api --archive a --report r --checkpoint c "
            "--topic patients --brokers a.example:9092,b.example:9092 --option acks=all"
        )
    )
    assert (args.command, args.kind, args.pause, args.polls) == (
        "produce",
        "patient",
        10,
        None,
    )
    assert topic_from_args(spark, args).writer_options() == {
        "kafka.acks": "all",
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "topic": "patients",
    }


def test_metastore_option_configures_hive_catalog():
    args = parse_arguments(
        shlex.split("save-csv --source a --table t --metastore thrift://m:9083")
    )
    assert session_settings(args.metastore) == session_settings() | {
        "spark.sql.catalogImplementation": "hive",
        "spark.hadoop.hive.metastore.uris": "thrift://m:9083",
    }


def test_chained_commands_load_csv_into_table(spark, run, table):
    topic_args = "--topic patients --topic-folder {tmp}/topic"
    run("serve-csv --source {tmp}/csv --site {tmp}/site --feeds {tmp}/feeds")
    run(
        topic_args
        + " --feeds {tmp}/feeds --allow-files --archive {tmp}/polls --report {tmp}/report"
        " --checkpoint {tmp}/producer --pause 0 --polls 2"
    )
    run(
        "land --records patient-int --folder {tmp}/landing --checkpoint {tmp}/consumer"
        " --table {table} " + topic_args
    )
    assert (
        collect_tuples(spark.table(table))
        == [(62, 36, 85, "Male", 6, 0, 0, 1, "Test Person", "never")] * 2
    )


REPLAY_ARGS = " --feeds {data}/feeds.parquet --replay {data}/feed_polls.parquet"
SINGLE_URL_ARGS = " --url file://{tmp}/csv/a.csv --allow-files --archive {tmp}/polls"
REPORT_ARGS = REPLAY_ARGS + " --report {tmp}/report"
LIVE_TOPIC_ARGS = (
    " --topic patients_live --topic-folder {data}/patient_messages.parquet"
)
OUTPUT_ARGS = LIVE_TOPIC_ARGS + " --folder {tmp}/output --checkpoint {tmp}/checkpoint"
FLOW_ARGS = " --topic t --topic-folder {tmp}/topic --root {tmp}/flow"


@pytest.mark.parametrize(
    "command",
    [
        "produce-once --topic t" + REPORT_ARGS,
        "deliver --patient-topic p --employee-topic t --checkpoint {tmp}/checkpoint"
        + REPORT_ARGS,
        "deliver --changes-only --patient-topic t --employee-topic e --checkpoint {tmp}/c"
        + REPORT_ARGS,
        "publish-field --field response --topic t" + REPORT_ARGS,
        "relay --topic t --report {tmp}/report" + SINGLE_URL_ARGS,
        "backfill --source {data}/patients.parquet --no-key --topic t",
    ],
    ids=lambda command: command.split()[0],
)
def test_producer_commands_publish_to_topic(spark, run, tmp_path, command):
    run(command + " --topic-folder {tmp}/topic")
    assert not FolderTopic(str(tmp_path / "topic"), "t").read(spark).isEmpty()


@pytest.mark.parametrize(
    "command",
    [
        "load-csv --source {tmp}/csv --location {tmp}/table",
        "save-csv --source {tmp}/csv",
        "intake --source {tmp}/csv --folder {tmp}/table --checkpoint {tmp}/checkpoint",
        "define-table --location {tmp}/history --layout plain --schema 'id int, bmi float'",
        "land-table" + OUTPUT_ARGS,
        "rebuild --fields ID,Site --root {tmp}/builds" + LIVE_TOPIC_ARGS,
        "patient-flow --source {tmp}/csv" + FLOW_ARGS,
        "employee-flow --pause 0" + FLOW_ARGS + REPLAY_ARGS,
    ],
    ids=lambda command: command.split()[0],
)
def test_load_commands_populate_table(spark, run, table, caplog, command):
    run(command + " --table {table}")
    assert f"the name {table} ends with this command" in caplog.text
    assert not spark.table(table).dropna(subset="id").isEmpty()


@pytest.mark.parametrize(
    "command",
    [
        "catch-up --offsets {data}/consumer_offsets.parquet --consumer csv_text"
        + OUTPUT_ARGS,
        "stream glucose-alerts --slice-rows 1000" + OUTPUT_ARGS,
        "stream quarantine-strict --folder {tmp}/held --checkpoint {tmp}/holding"
        + LIVE_TOPIC_ARGS
        + ";"
        "replay-quarantine --quarantine {tmp}/held --topic t --topic-folder {tmp}/output"
        " --folder {tmp}/tried --checkpoint {tmp}/trying",
        "match --against patients_trial" + OUTPUT_ARGS,
        "enrich --history {tmp}/history" + OUTPUT_ARGS,
        "train --history {tmp}/history --model {tmp}/model; score --model {tmp}/model"
        + OUTPUT_ARGS,
        "run topic_offset_gaps {data} --output {tmp}/output",
    ],
    ids=lambda command: command.split()[0],
)
def test_processing_commands_write_parquet_output(spark, run, tmp_path, command):
    for step in command.split(";"):
        run(step)
    assert not spark.read.parquet(
        *map(str, Path(tmp_path, "output").rglob("*.parquet"))
    ).isEmpty()


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("plans", "feed_health: For each feed"),
        (
            "print-ddl --table clinic.history --schema history --location /history",
            "`diabetes` int",
        ),
        ("preview" + LIVE_TOPIC_ARGS, "Smoking_History"),
    ],
)
def test_informational_commands_print_to_stdout(run, capsys, command, expected):
    run(command)
    assert expected in capsys.readouterr().out
