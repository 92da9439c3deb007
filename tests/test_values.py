"""Tests for parsing individual strings, JSON values and CSV cells."""

import csv
import io
import json
import math
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedweir.functions import json_values, text
from feedweir.functions.delimited import source_cells, split_csv_records
from feedweir.functions.inference import type_name
from feedweir.functions.messages import content_digest, decode_payload, to_utc_ntz
from feedweir.schemas import MESSAGE_SCHEMA
from tests.brute_force import values as v
from tests.helpers import make_df, make_message

# Each example is a whole batch of rows, because a Spark job costs the same for one row or many.
batch_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

edge_case_text = st.lists(
    st.sampled_from([*'"\\,:{[~-./1 \n\r\té', "NaN", "a"]), max_size=6
).map("".join)
json_scalars = st.one_of(
    edge_case_text,
    st.none(),
    st.booleans(),
    st.integers(-(10**20), 10**20),
    st.integers(-9999, 9999).map(lambda n: n / 100),
)
json_fields = st.one_of(
    json_scalars,
    st.just(math.nan),
    st.lists(json_scalars, max_size=2),
    st.dictionaries(edge_case_text, json_scalars, max_size=2),
)


def apply(spark, column_fn, inputs, sql_type="string"):
    df = make_df(spark, [(value,) for value in inputs], {"input": sql_type})
    return [result for (result,) in df.select(column_fn(F.col("input"))).collect()]


VALID_INTEGERS = {
    "62.0": 62,
    "-6.9": -6,
    "+7.": 7,
    "007": 7,
    "2147483647.9": 2147483647,
}
INVALID_INTEGERS = ["1e2", ".5", " 5", "5\n", "", "2147483648", "٣", "x", None]
VALID_FLOATS = {"6.5": 6.5, ".5": 0.5, "7.": 7.0, "-1E+2": -100.0, "1e-999": 0.0}
INVALID_FLOATS = ["NaN", "Infinity", "1e999", "6.5 ", "1d", "0x10", ".", "", None]


@pytest.mark.parametrize("stored_in_view", [False, True])
def test_integer_parsing_truncates_fractions_and_returns_null_if_invalid(
    spark, stored_in_view
):
    def parse(cell):
        return (
            F.expr(text.typed_cell_sql("input", "int"))
            if stored_in_view
            else text.parse_integer(cell, "int")
        )

    expected = VALID_INTEGERS | dict.fromkeys(INVALID_INTEGERS)
    assert apply(spark, parse, expected) == list(expected.values())


@pytest.mark.parametrize("stored_in_view", [False, True])
def test_float_parsing_returns_null_if_malformed_or_non_finite(spark, stored_in_view):
    def parse(cell):
        return (
            F.expr(text.typed_cell_sql("input", "double"))
            if stored_in_view
            else text.parse_number(cell)
        )

    expected = VALID_FLOATS | dict.fromkeys(INVALID_FLOATS)
    assert apply(spark, parse, expected) == list(expected.values())


def test_typed_cell_sql_rejects_unsupported_types():
    with pytest.raises(ValueError, match="date"):
        text.typed_cell_sql("input", "date")


def test_exact_integer_preserves_64_bit_precision(spark):
    expected = {
        "007": 7,
        "7.0": 7,
        "1.0E7": 10**7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "7.5": None,
        "1e19": None,
    }
    assert apply(spark, text.exact_integer, expected) == list(expected.values())


def test_category_lowercases_and_trims_but_preserves_non_breaking_spaces(spark):
    assert apply(spark, text.category, ["\t MALE\n", "\u00a0É", " \x00"]) == [
        "male",
        "\u00a0é",
        None,
    ]


def test_object_texts_normalises_numbers(spark):
    [fields] = apply(
        spark,
        json_values.object_texts,
        ['{"a":62.0,"b":6.10,"c":1e2,"d":NaN,"e":"NaN","f":{"z": 1, "a": 2}}'],
    )
    assert fields == {
        "a": "62.0",
        "b": "6.1",
        "c": "100.0",
        "d": None,
        "e": "NaN",
        "f": '{"z":1,"a":2}',
    }


@batch_settings
@given(
    st.lists(
        st.dictionaries(edge_case_text, json_fields, min_size=1, max_size=4),
        min_size=25,
        max_size=25,
    ),
    st.sampled_from([None, 1]),
)
def test_object_texts_and_tokens_match_reference_json_parser(spark, records, indent):
    def apply_to_tokens(token_fn):
        def transform_fields(json_col):
            tokens = json_values.array_tokens(json_values.ensure_json_array(json_col))[
                0
            ]
            return F.transform_values(tokens, lambda _, token: token_fn(token))

        return apply(spark, transform_fields, json_strings)

    json_strings = [json.dumps(record, indent=indent) for record in records]
    expected_values = [
        {name: v.text(record, name) for name in record} for record in records
    ]
    expected_types = [
        {name: v.infer_json_type([record], name) for name in record}
        for record in records
    ]
    assert apply(spark, json_values.object_texts, json_strings) == expected_values
    assert apply(spark, json_values.field_names, json_strings) == [
        list(record) for record in records
    ]
    assert apply_to_tokens(json_values.token_text) == expected_values
    assert (
        apply_to_tokens(lambda token: type_name(json_values.token_rank(token)))
        == expected_types
    )


@batch_settings
@given(
    st.lists(
        st.fixed_dictionaries({"a": json_fields, "b": json_fields}),
        min_size=25,
        max_size=25,
    )
)
def test_field_extraction_matches_reference_json_parser(spark, records):
    df = make_df(
        spark, [(json.dumps(record),) for record in records], {"input": "string"}
    )
    expected = [(v.text(record, "b"),) for record in records]
    assert (
        df.select(json_values.extract_field_texts(df.input, ["b"])).collect()
        == expected
    )
    tokens_df = df.select(json_values.extract_field_tokens(df.input, ["b"]))
    assert tokens_df.select(json_values.token_text(tokens_df.b)).collect() == expected


def test_long_values_do_not_cause_regex_stack_overflow(spark):
    long_text = 'NaN "quoted" \\ ' * 100_000
    [fields] = apply(
        spark, json_values.object_texts, [json.dumps({"a": long_text, "b": math.nan})]
    )
    assert fields == {"a": long_text, "b": None}
    [[cells]] = apply(
        spark,
        lambda content: F.transform(split_csv_records(content), source_cells),
        ['"' + long_text.replace('"', '""') + '",1'],
    )
    assert cells == [long_text, "1"]


@batch_settings
@given(
    st.lists(
        st.lists(edge_case_text, min_size=1, max_size=4), min_size=30, max_size=30
    ),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_parsing_round_trips_csv_writer_output(spark, records, line_terminator):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    [actual] = apply(
        spark,
        lambda content: F.transform(split_csv_records(content), source_cells),
        [buffer.getvalue()],
    )
    assert actual == [[cell or None for cell in record] for record in records]


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    actual_bytes = apply(
        spark,
        lambda payload: decode_payload(payload).cast("binary"),
        [b"a\xffb", None],
        "binary",
    )
    assert actual_bytes == ["a\ufffdb".encode(), None]


def test_content_digest_distinguishes_null_from_empty_and_key_from_value(spark):
    payloads = [
        (None, None),
        ("", None),
        (None, ""),
        ("", ""),
        ("ab", "c"),
        ("a", "bc"),
    ]
    messages_df = make_df(
        spark,
        [make_message(0, value, key) for key, value in payloads * 2],
        MESSAGE_SCHEMA,
    )
    assert messages_df.select(content_digest()).distinct().count() == len(payloads)


def test_timestamps_convert_to_utc_regardless_of_session_time_zone(spark):
    dst_overlap_timestamps = ["2025-11-02T05:30:00.000001Z", "2025-11-02T06:30:00Z"]
    actual = apply(
        spark, lambda ts: to_utc_ntz(ts.cast("timestamp")), dst_overlap_timestamps
    )
    assert actual == [datetime(2025, 11, 2, 5, 30, 0, 1), datetime(2025, 11, 2, 6, 30)]
