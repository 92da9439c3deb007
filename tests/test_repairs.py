"""Test that strict validation repairs only candidate messages and misses none that need repair."""

import json

from pyspark.sql import functions as F

from feedweir.operators import readings
from feedweir.operators.readings import VALID_VERDICT, validate_messages
from feedweir.operators.repairs import with_repair
from feedweir.schemas import MESSAGE_SCHEMA, PATIENT_FIELDS
from tests.helpers import (
    collect_column,
    make_df,
    make_message,
    make_patient,
    collect_tuples,
)

# All messages in this module, including the corrupted ones, are synthetic test data.


def make_messages_df(spark, values):
    rows = [make_message(offset, value, "1") for offset, value in enumerate(values)]
    return make_df(spark, rows, MESSAGE_SCHEMA)


def test_validation_skips_repair_for_regular_and_invalid_messages(spark, monkeypatch):
    repair_results = []

    def spy_with_repair(*args, **kwargs):
        repair_results.append(with_repair(*args, **kwargs))
        return repair_results[-1]

    monkeypatch.setattr(readings, "with_repair", spy_with_repair)
    irregular = [make_patient(1, Age="62"), {"ID": 1, "gender": "Female"}]
    regular = [
        make_patient(1),
        {"ID": 1},
        make_patient(1, Age=None, BMI="NaN", HbA1c_Level=float("nan")),
        make_patient(1, Name="Tést Pérson", Gender=""),
        make_patient(1, Seen="2025-03-09", Site={"id": "7", "name": "Test Site"}),
        json.dumps(make_patient(1), indent=2),
    ]
    invalid = [None, "junk", make_patient(2, Age="62")]
    validate_messages(
        make_messages_df(spark, irregular + regular + invalid), strict=True
    )
    assert collect_column(
        repair_results[0].filter(F.col("repair").isNotNull()), "msg_offset"
    ) == [0, 1]


def generate_field_spellings(field):
    names = [field, field.lower(), field.swapcase()]
    escaped = [
        f"{name[:index]}\\u{ord(name[index]):04x}{name[index + 1 :]}"
        for name in names[:2]
        for index in range(len(name))
        if index == 0 or not name[index].isalpha()
    ]
    return [quote + name + quote for name in names + escaped for quote in "\"'"]


def test_valid_message_is_irregular_iff_repair_changes_it(spark):
    strings = (
        "1",
        "20",
        "+20",
        "-0",
        ".2e2",
        " 1 ",
        r"\t1",
        r"\u002b1",
        "~1",
        "NaN",
        "",
        "x",
    )
    tokens = ["1", "20.0", "NaN", "null", '{"Age":"1"}']
    tokens += [quote + text + quote for text in strings for quote in "\"'"]
    payloads = [
        "{" + members + "}"
        for field in PATIENT_FIELDS
        for name in generate_field_spellings(field)
        for token in tokens
        for members in (
            f'"ID":1,{name}:{token}',
            f'{name} \t:\r\n {token},"ID":1',
            f"{name}:{token},{json.dumps(make_patient(1))[1:-1]}",
        )
    ]
    messages_df = make_messages_df(spark, payloads)
    changed_offsets = set(
        collect_column(with_repair(messages_df).filter("repair.changed"), "msg_offset")
    )
    expected = [
        (
            offset,
            (
                "irregular"
                if verdict == VALID_VERDICT and offset in changed_offsets
                else verdict
            ),
        )
        for offset, verdict in collect_tuples(
            validate_messages(messages_df), "msg_offset", "verdict"
        )
    ]
    assert {VALID_VERDICT, "irregular"} < {verdict for _, verdict in expected}
    assert (
        collect_tuples(
            validate_messages(messages_df, strict=True), "msg_offset", "verdict"
        )
        == expected
    )


def test_strict_validation_handles_null_empty_and_duplicate_messages(spark):
    cases = [
        (None, None, "unreadable"),
        ("", "", "unreadable"),
        ('{"ID":"1"', "1", "unreadable"),
        ({}, "1", "no_id"),
        ({"id": 1}, "1", "no_id"),
        (make_patient(1), None, "key_mismatch"),
        (make_patient(1), " 1", "key_mismatch"),
        (make_patient(" 1"), " 1", "no_id"),
        (make_patient("1"), "1", "irregular"),
        (b'{"ID":1,"name":"\xff"}', "1", "irregular"),
        ({"ID": 1, "age": None}, "1", "irregular"),
        ({"ID": 1, "age": 5, "AGE": 6}, "1", VALID_VERDICT),
        ({"ID": 1, "age": 5, "Age": None}, "1", VALID_VERDICT),
    ]
    rows = [
        make_message(offset, value, key) for offset, (value, key, _) in enumerate(cases)
    ]
    validated_df = validate_messages(
        make_df(spark, rows * 2, MESSAGE_SCHEMA), strict=True
    )
    expected = [(offset, verdict) for offset, (_, _, verdict) in enumerate(cases)]
    assert collect_tuples(validated_df, "msg_offset", "verdict") == sorted(expected * 2)
