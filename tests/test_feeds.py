"""Test feed fetching and polling, using stubbed HTTP responses and file-backed feeds."""

import io
import itertools
import json
import urllib.error
import urllib.request
import urllib.response
from email.message import Message

import pytest
from pyspark.errors import StreamingQueryException

from feedweir.jobs import producers
from feedweir.operators.records import decode_payloads
from feedweir.schemas import POLL_SCHEMA
from feedweir.sources.dataset import TABLE_SCHEMAS
from feedweir.sources.feeds import LiveFeeds, RecordedFeeds, PollScheduler, http_poll
from feedweir.sources.topics import FolderTopic
from feedweir.sources.web import FetchOptions, fetch, fetch_feeds, serve_bodies
from feedweir.tables.batches import read_batches
from tests.helpers import (
    timestamp_at,
    collect_column,
    make_employee,
    make_df,
    make_patient,
    collect_tuples,
    write_parquet,
)

FILE_FETCH_OPTIONS = FetchOptions(allow_files=True)


def make_live_feeds(spark, tmp_path, feed_specs, **kwargs):
    rows = [
        (feed_id, (tmp_path / f"{feed_id}.json").as_uri(), *rest)
        for feed_id, *rest in feed_specs
    ]
    return LiveFeeds(
        make_df(spark, rows, TABLE_SCHEMAS["feeds"]),
        str(tmp_path / "archive"),
        FILE_FETCH_OPTIONS,
        **kwargs,
    )


def read_message_keys(spark, topic):
    return collect_column(decode_payloads(topic.read(spark)), "msg_key")


def test_fetch_sends_headers_and_uses_response_charset(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append((request, timeout))
        headers = Message()
        headers["Content-Type"] = "application/json; charset=latin-1"
        return urllib.response.addinfourl(
            io.BytesIO('["é"]\r\n'.encode("latin-1")), headers, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    result = fetch(
        "https://feeds.example/api",
        FetchOptions({"Accept": "application/json"}, timeout_seconds=3),
    )

    assert (result["http_status"], result["body"], result["error"]) == (
        200,
        '["é"]\r\n',
        None,
    )
    [(request, timeout)] = requests
    assert (request.unredirected_hdrs, request.headers, timeout) == (
        {"Accept": "application/json"},
        {},
        3,
    )


@pytest.mark.parametrize(
    ("failure", "status"),
    [
        (
            urllib.error.HTTPError(
                "https://feeds.example", 503, "busy", Message(), None
            ),
            503,
        ),
        (TimeoutError("slow"), None),
    ],
)
def test_fetch_returns_error_instead_of_raising(monkeypatch, failure, status):
    def failing_urlopen(request, timeout):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    result = fetch("https://feeds.example/api", FetchOptions())
    assert (result["http_status"], result["body"]) == (status, None)
    assert result["error"]


def test_file_urls_require_allow_files(tmp_path):
    (tmp_path / "body").write_text("[]")
    assert fetch((tmp_path / "body").as_uri(), FetchOptions())["body"] is None
    assert fetch((tmp_path / "body").as_uri(), FILE_FETCH_OPTIONS)["body"] == "[]"


def test_served_bodies_round_trip_unchanged(spark, tmp_path):
    bodies = [
        (1, ""),
        (2, "\ufeff[\r\n🌿]\n"),
        *((feed_id, "x" * feed_id) for feed_id in range(3, 200)),
    ]
    feeds_df = serve_bodies(
        make_df(spark, bodies, {"feed_id": "bigint", "body": "string"}),
        str(tmp_path / "a sité"),
    )
    assert (
        collect_tuples(fetch_feeds(feeds_df, FILE_FETCH_OPTIONS), "feed_id", "body")
        == bodies
    )


def test_polling_refetches_and_resumes_numbering_after_restart(spark, tmp_path):
    feeds = make_live_feeds(spark, tmp_path, [(1, "patient", 10), (2, "patient", 10)])
    for body, max_polls in (("first", 2), ("unseen", 2), ("second", 3)):
        (tmp_path / "1.json").write_text(body)
        http_poll(
            spark, feeds, str(tmp_path / "checkpoint"), 0, max_polls
        ).awaitTermination()
    assert collect_tuples(
        read_batches(spark, feeds.archive), "feed_id", "poll_no", "body"
    ) == [
        (1, 1, "first"),
        (1, 2, "first"),
        (1, 3, "second"),
        *((2, poll_no, None) for poll_no in (1, 2, 3)),
    ]


def test_polling_stops_without_waiting_after_last_poll(spark, tmp_path):
    feeds = make_live_feeds(spark, tmp_path, [(1, "patient", 10)])
    query = http_poll(
        spark, feeds, str(tmp_path / "checkpoint"), pause_seconds=3600, max_polls=1
    )
    assert query.awaitTermination(120)
    assert collect_column(read_batches(spark, feeds.archive), "poll_no") == [1]


def test_replayed_poll_reuses_archived_response(spark, tmp_path):
    feeds = make_live_feeds(spark, tmp_path, [(1, "patient", 10)])
    checkpoint = str(tmp_path / "checkpoint")

    def failing_handler(polls_df, batch_id):
        raise RuntimeError("lost the broker")

    (tmp_path / "1.json").write_text("before the crash")
    with pytest.raises(StreamingQueryException, match="lost the broker"):
        feeds.keep_polling(spark, failing_handler, checkpoint, 0).awaitTermination()

    processed = []
    (tmp_path / "1.json").write_text("after the crash")
    feeds.keep_polling(
        spark,
        lambda polls_df, _: processed.extend(
            collect_tuples(polls_df, "poll_no", "body")
        ),
        checkpoint,
        0,
        2,
    ).awaitTermination()
    assert processed == [(1, "before the crash"), (2, "after the crash")]


def test_feeds_are_routed_by_kind_on_independent_schedules(spark, tmp_path):
    (tmp_path / "1.json").write_text(json.dumps([make_patient(1)]))
    (tmp_path / "2.json").write_text(json.dumps([make_employee(2)]))
    feeds = make_live_feeds(
        spark,
        tmp_path,
        [(1, "patient", 1), (2, "employee", 2), (3, "patient", 60)],
        own_schedule=True,
        clock=itertools.count().__next__,
    )
    topics = {
        kind: FolderTopic.create(spark, str(tmp_path / "topics"), kind)
        for kind in ("patient", "employee")
    }
    report_dir = str(tmp_path / "report")

    producers.deliver_feeds(
        spark, feeds, topics, report_dir, str(tmp_path / "checkpoint"), 0, 3
    ).awaitTermination()

    assert read_message_keys(spark, topics["patient"]) == ["1"] * 3
    assert read_message_keys(spark, topics["employee"]) == ["2"] * 2
    assert collect_tuples(
        read_batches(spark, report_dir), "feed_id", "poll_no", "problem"
    ) == [(3, 1, "no answer")]


def test_scheduler_uses_elapsed_time_and_reuses_timestamp_on_replay(spark, tmp_path):
    now = [1000.25]
    polled_ids = []
    checkpoint = str(tmp_path / "checkpoint")
    feed_specs = [(1, "patient", 1), (3, "patient", 3), (6, "patient", 6)]
    feeds = make_live_feeds(
        spark, tmp_path, feed_specs, own_schedule=True, clock=lambda: now[0]
    )

    def slow_handler(polls_df, batch_id):
        polled_ids.append(collect_column(polls_df, "feed_id"))
        now[0] += 2

    feeds.keep_polling(
        spark, slow_handler, checkpoint, 0.1, max_polls=5
    ).awaitTermination()
    assert polled_ids == [[1, 3, 6], [1], [1, 3], [1, 3, 6], [1]]
    now[0] += 500
    replayed_df = PollScheduler(checkpoint, feeds.clock, 0.1).due(feeds.feeds, turn=3)
    assert collect_tuples(replayed_df, "feed_id", "poll_no") == [(1, 5), (3, 2)]


def test_producer_previews_ten_records_per_poll_and_publishes_all(
    spark, tmp_path, capsys
):
    (tmp_path / "1.json").write_text(
        json.dumps([make_patient(n, Diabetes=1) for n in range(12)])
    )
    topic = FolderTopic.create(spark, str(tmp_path / "topic"), "t")
    feeds = make_live_feeds(spark, tmp_path, [(1, "patient", 10)])
    report_dir, checkpoint, preview_dir = (
        str(tmp_path / name) for name in ("report", "turns", "shown")
    )
    producers.feed_to_topic(
        spark, feeds, topic, report_dir, checkpoint, ["ID", "Name"], 0, 2, preview_dir
    ).awaitTermination()
    stdout = capsys.readouterr().out
    assert stdout.count("Test Person") == 40 and stdout.count("Diabetes") == 20
    assert topic.read(spark).count() == 24


def test_restarted_producer_resumes_from_next_unpublished_poll(spark, tmp_path):
    feeds_df = make_df(
        spark, [(1, "https://feeds.example/api", "patient", 10)], TABLE_SCHEMAS["feeds"]
    )
    feeds = RecordedFeeds(feeds_df, str(tmp_path / "polls"))
    topic = FolderTopic.create(spark, str(tmp_path / "topic"), "t")
    report_dir = str(tmp_path / "report")
    for poll_no, status in enumerate([200, 500, 200], start=1):
        poll = (
            1,
            poll_no,
            poll_no,
            timestamp_at(0),
            status,
            json.dumps([make_patient(poll_no)]),
        )
        write_parquet(tmp_path / "polls" / f"{poll_no}.parquet", [poll], POLL_SCHEMA)
        producers.patient_feed_to_topic(
            spark, feeds, topic, report_dir, str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert read_message_keys(spark, topic) == ["1", "3"]
    assert collect_tuples(read_batches(spark, report_dir), "poll_no", "problem") == [
        (2, "status 500")
    ]


def test_single_poll_previews_ten_records_without_label(spark, tmp_path, capsys):
    (tmp_path / "1.json").write_text(
        json.dumps([make_patient(patient_id, Diabetes=1) for patient_id in range(12)])
    )
    topic = FolderTopic.create(spark, str(tmp_path / "topic"), "t")
    producers.feed_to_topic_once(
        spark,
        make_live_feeds(spark, tmp_path, [(1, "patient", 10)]),
        topic,
        str(tmp_path / "report"),
    )
    stdout = capsys.readouterr().out
    assert stdout.count("Test Person") == 10 and "Diabetes" not in stdout
    assert topic.read(spark).count() == 12


def test_store_records_writes_valid_records_and_reports_malformed_bodies(
    spark, tmp_path
):
    bodies = ['{"ID":7.0}', "[]", "<html>"]
    rows = [
        (1, poll_no, poll_no, timestamp_at(0), 200, body)
        for poll_no, body in enumerate(bodies, start=1)
    ]
    polls_df = make_df(spark, rows, POLL_SCHEMA)
    report_dir = str(tmp_path / "report")
    stored_df = producers.store_records(
        polls_df, {"ID": "bigint"}, str(tmp_path / "records"), report_dir
    )
    assert collect_tuples(stored_df, "poll_no", "ID") == [(1, 7)]
    assert collect_tuples(read_batches(spark, report_dir), "poll_no", "problem") == [
        (3, "not JSON records")
    ]
