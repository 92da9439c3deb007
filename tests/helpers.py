"""Shared helpers for building test inputs and comparing results."""

import itertools
import json
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from feedweir.schemas import MESSAGE_SCHEMA, Schema
from feedweir.sources.topics import FolderTopic
from feedweir.sql import ddl

START_TIME = datetime(2025, 3, 9, 1, 55)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_dataset(name: str) -> str:
    """Return the path of the named dataset under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def _to_arrow_table(rows: Iterable, schema: Schema) -> pa.Table:
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(spark: SparkSession, rows: Iterable, schema: Schema) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), ddl(schema))


def write_parquet(path: Path, rows: Iterable, schema: Schema) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def _as_bytes(payload) -> bytes | None:
    if payload is None or isinstance(payload, bytes):
        return payload
    return (payload if isinstance(payload, str) else json.dumps(payload)).encode()


def make_message(
    offset: int, value, key=None, seconds: float = 0, topic="patients_live", partition=0
) -> dict:
    """Build a message, serializing the key and value as JSON unless they are str, bytes or None."""
    return {
        "topic": topic,
        "partition_no": partition,
        "msg_offset": offset,
        "sent_at": timestamp_at(seconds),
        "msg_key": _as_bytes(key),
        "msg_value": _as_bytes(value),
    }


def make_patient(record_id, **changes) -> dict:
    """Build a valid patient record with typical measurements and a fictitious name."""
    return {
        "Age": 62.0,
        "BMI": 36.39,
        "BloodGlucose_Level": 85,
        "Gender": "Female",
        "HbA1c_Level": 6.1,
        "Heart_Disease": 0,
        "Hypertension": 0,
        "ID": record_id,
        "Name": "Test Person",
        "Smoking_History": "never",
    } | changes


def make_employee(record_id, **changes) -> dict:
    """Build a valid synthetic employee record."""
    return {
        "DOB": "4/5/1990",
        "ID": record_id,
        "dept": "Nursing",
        "email": f"person{record_id}@staff.example",
        "gender": "Male",
        "jobtitle": "Assistant",
        "name": "Test Person",
        "salary": 52000,
    } | changes


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_tuples(df, column)]


def _sort_key(row: dict) -> tuple:
    exact = [repr(value) for value in row.values() if not isinstance(value, float)]
    return exact, [
        f"{value:.5e}" if isinstance(value, float) else "" for value in row.values()
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that the columns match in order and the rows match in any order."""
    actual_rows = sorted(actual.toArrow().to_pylist(), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert not expected_rows or actual.columns == list(expected_rows[0])
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_equal(actual_row[column], expected_row[column])
            for column in expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _iter_plan_metrics(plan, node_name: str, metric: str) -> Iterator[int]:
    name, children = plan.nodeName(), plan.children()
    if name == node_name:
        yield plan.metrics().apply(metric).value()
    if name == "AdaptiveSparkPlan":
        yield from _iter_plan_metrics(plan.executedPlan(), node_name, metric)
    elif name.endswith("QueryStage"):
        yield from _iter_plan_metrics(plan.plan(), node_name, metric)
    for i in range(children.size()):
        yield from _iter_plan_metrics(children.apply(i), node_name, metric)


def capture_plan_metrics(monkeypatch, node_name: str, metric: str) -> list[int]:
    """Patch Parquet writes to append `metric` from each matching plan node to the returned list."""
    values = []
    original_write = DataFrameWriter.parquet

    def write_with_metrics(writer: DataFrameWriter, path: str) -> None:
        checkpointed_df = writer._df.localCheckpoint()
        values.extend(
            _iter_plan_metrics(
                writer._df._jdf.queryExecution().executedPlan(), node_name, metric
            )
        )
        original_write(checkpointed_df.write, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    return values


class AppendableTopic:
    """A directory of archived messages that tests append to, one file at a time."""

    def __init__(self, folder: Path):
        self._folder = folder
        self._numbers = itertools.count()

    def add(self, messages: Iterable[dict]) -> None:
        staging_path = self._folder / "_draft"
        write_parquet(staging_path, messages, MESSAGE_SCHEMA)
        staging_path.rename(self._folder / f"{next(self._numbers)}.parquet")

    def topic(self, name: str | None = "patients_live") -> FolderTopic:
        return FolderTopic(str(self._folder), name)


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest commit to simulate a crash just after the batch's output was written."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)
