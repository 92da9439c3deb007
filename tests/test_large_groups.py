"""Test that operators that split large groups to handle skew match their naive equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedweir.operators import ordered
from feedweir.operators.components import connected_components
from feedweir.operators.resends import count_matches, fingerprint_messages
from feedweir.operators.topic_audit import find_offset_gaps
from feedweir.plans.employees import employee_versions
from feedweir.schemas import MESSAGE_SCHEMA
from tests.awkward_dataset import write_dataset
from tests.brute_force import employees as brute_force
from tests.brute_force.archive import Archive
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    make_employee,
    make_df,
    make_message,
    settings,
    collect_tuples,
)

EDGE_SCHEMA = {"first": "bigint", "second": "bigint"}


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    positions = rng.sample(range(-300, 300), 200)
    values = [
        (rng.choice([0, 0, 1, pos]), pos, rng.choice([None, *range(50)]))
        for pos in positions
    ]
    return make_df(
        spark, values, {"key": "bigint", "place": "bigint", "value": "bigint"}
    )


@pytest.mark.parametrize("block_bits", [[0], [4], [20], [6, 3]], ids=str)
def test_blocked_window_matches_standard_window(rows, block_bits):
    blocks = (F.shiftright("place", bits) for bits in block_bits)
    blocked_window = ordered.BlockedWindow(["key"], ["place"], *blocks)
    blocked_df = blocked_window.with_sum_before(
        rows, F.col("value"), "so_far", total="total"
    )
    blocked_df = blocked_window.with_max_before(blocked_df, F.col("value"), "greatest")
    blocked_df = blocked_window.with_neighbours(blocked_df, "value")

    window = Window.partitionBy("key").orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*",
        F.zeroifnull(F.sum("value").over(preceding_window)),
        F.sum("value").over(Window.partitionBy("key")),
        F.max("value").over(preceding_window),
        F.lag(F.struct("value")).over(window),
        F.lead(F.struct("value")).over(window),
    )
    assert collect_tuples(blocked_df) == collect_tuples(expected_df)


def test_salted_aggregates_match_standard_window(rows):
    window = Window.partitionBy("key")
    expected_df = rows.select(
        "*", F.min("value").over(window), F.count("*").over(window)
    )
    salted_df = ordered.with_group_min(rows, "key", "value", "least")
    assert collect_tuples(
        ordered.with_group_size(salted_df, "key", "place", "size")
    ) == collect_tuples(expected_df)


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_forms_one_connected_component(spark, shuffled):
    nodes = list(range(60))
    if shuffled:
        random.Random(0).shuffle(nodes)
    edges = [*zip(nodes, nodes[1:]), (100, 100), (201, 200), (200, 201)]
    assert collect_tuples(connected_components(make_df(spark, edges, EDGE_SCHEMA))) == [
        *((node, 0) for node in range(1, 60)),
        (201, 200),
    ]


def test_finds_offset_gaps_across_bitmap_word_and_block_boundaries(spark):
    rng = random.Random(5)
    offsets = sorted(
        offset
        for start in (-200, 65_400, 2**62)
        for offset in range(start, start + 400)
        if rng.random() < 0.9
    )
    expected = [
        (low + 1, high - 1) for low, high in zip(offsets, offsets[1:]) if high > low + 1
    ]
    gaps_df = find_offset_gaps(
        make_df(
            spark, [make_message(offset, None) for offset in offsets], MESSAGE_SCHEMA
        )
    )
    assert collect_tuples(gaps_df, "gap_start", "gap_end") == expected


def test_match_counts_agree_with_pairwise_comparison(spark):
    rng = random.Random(7)
    probe_times, candidate_times = (
        [rng.randrange(400) for _ in range(120)] for _ in range(2)
    )

    def make_fingerprints(times, is_probe):
        duplicates = [
            make_message(offset, "same", "same", seconds)
            for offset, seconds in enumerate(times)
        ]
        return fingerprint_messages(
            make_df(spark, duplicates, MESSAGE_SCHEMA), is_probe
        )

    match_times = [
        [timestamp_at(t) for t in candidate_times if abs(t - probe) <= 5]
        for probe in probe_times
    ]
    counts_df = count_matches(
        make_fingerprints(probe_times, True).union(
            make_fingerprints(candidate_times, False)
        ),
        tolerance_seconds=5,
    )
    expected = [
        (offset, len(times), min(times, default=None))
        for offset, times in enumerate(match_times)
    ]
    assert (
        collect_tuples(counts_df, "msg_offset", "matches", "first_match_at") == expected
    )


def test_employee_versions_are_correct_when_hot_key_spans_blocks(spark, tmp_path):
    rng = random.Random(11)
    states = [None, make_employee(1), make_employee(1, dept=None)]
    values = [
        value
        for _ in range(90)
        for value in [rng.choice(states)] * rng.choice([1, 1, 25])
    ]
    messages = [
        make_message(offset, value, rng.choice([1, 1, 1, 2]), offset // 7, "staff")
        for offset, value in enumerate(values)
    ]
    dataset = write_dataset(tmp_path, {"employee_messages": messages})
    many_blocks_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_blocks_conf):
        expected = brute_force.employee_versions(Archive(dataset))
        assert_same_rows(employee_versions(spark, dataset), expected)
