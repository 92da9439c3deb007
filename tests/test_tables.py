"""Tests for external text tables, versioned tables, storage paths and temporary storage."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedweir import storage
from feedweir.tables import catalog
from feedweir.tables.batches import VersionedTable, append_batch, read_batches
from feedweir.tables.catalog import TextFormat
from feedweir.workspace import materialize, get_shared_folder
from tests.helpers import collect_column, make_df, collect_tuples

SCHEMA = {"Age": "int", "Name": "string", "BMI": "float"}
COUNTS_SCHEMA = {"key": "bigint", "count": "bigint"}


@pytest.fixture
def folder(tmp_path):
    data_dir = tmp_path / "o'clock files"
    data_dir.mkdir()
    (data_dir / "first.csv").write_text('62.0,"Doe, J",1.5\njunk,,\\N\n')
    return data_dir


@pytest.mark.parametrize(
    ("layout", "expected"),
    [
        (TextFormat.CSV, [(None, None, None), (62, "Doe, J", 1.5)]),
        (TextFormat.CSV_LINES, [(None, None, None), (62, "Doe, J", 1.5)]),
        (TextFormat.PLAIN, [(None, "", None), (62, '"Doe', None)]),
    ],
)
def test_schema_is_applied_by_column_position(spark, folder, table, layout, expected):
    catalog.create_external_table(spark, table, SCHEMA, str(folder), layout)
    assert collect_tuples(catalog.read_table(spark, table)) == expected
    assert (
        collect_tuples(catalog.read_typed(spark, str(folder), SCHEMA, layout))
        == expected
    )


@pytest.mark.parametrize("schema", [SCHEMA, {"Age": "string"}])
def test_create_is_idempotent_and_drop_preserves_files(spark, folder, table, schema):
    catalog.create_external_table(spark, table, schema, str(folder))
    original_rows = collect_tuples(catalog.read_table(spark, table))
    catalog.create_external_table(spark, table, {"other": "bigint"}, str(folder))
    assert collect_tuples(catalog.read_table(spark, table)) == original_rows

    catalog.drop_external_table(spark, table)
    assert not [
        entry
        for entry in spark.catalog.listTables(table.split(".")[0])
        if not entry.isTemporary
    ]
    assert (folder / "first.csv").exists()


def test_create_rejects_existing_table_with_different_location(
    spark, folder, table, tmp_path
):
    catalog.create_external_table(spark, table, SCHEMA, str(folder))
    with pytest.raises(ValueError, match="keeps its files"):
        catalog.create_external_table(spark, table, SCHEMA, str(tmp_path / "other"))


def test_relative_location_resolves_against_working_directory(spark, folder, table):
    catalog.create_external_table(spark, table, SCHEMA, os.path.relpath(folder))
    assert catalog.read_table(spark, table).count() == 2


def test_drop_rejects_managed_table(spark, table):
    catalog.ensure_database(spark, table)
    spark.range(2).write.saveAsTable(table)
    with pytest.raises(ValueError, match="managed"):
        catalog.drop_external_table(spark, table)
    assert catalog.read_table(spark, table).count() == 2


def test_create_rejects_single_file_location(spark, folder, table):
    with pytest.raises(ValueError, match="single file"):
        catalog.create_external_table(
            spark, table, SCHEMA, str(folder / "first.csv"), TextFormat.PLAIN
        )


def test_new_files_are_visible_only_after_refresh(spark, folder, table):
    catalog.create_external_table(spark, table, SCHEMA, str(folder))
    counts = [catalog.read_table(spark, table).count()]
    (folder / "second.csv").write_text("1,A,2\n")
    counts.append(catalog.read_table(spark, table).count())
    catalog.refresh_table(spark, table)
    assert [*counts, catalog.read_table(spark, table).count()] == [2, 2, 3]


def test_delimited_table_ddl_quotes_identifiers_and_location():
    assert catalog.build_delimited_table_ddl(
        "clinic.patients", SCHEMA, "/data/o'clock"
    ) == (
        "CREATE EXTERNAL TABLE IF NOT EXISTS `clinic`.`patients` "
        "(`age` int, `name` string, `bmi` float) ROW FORMAT DELIMITED FIELDS TERMINATED BY ',' "
        "STORED AS TEXTFILE LOCATION '/data/o\\'clock'"
    )


def test_create_delimited_table_requires_metastore(spark, folder, monkeypatch):
    with pytest.raises(ValueError, match="metastore"):
        catalog.create_delimited_table(spark, "history", SCHEMA, str(folder))
    statements = []
    monkeypatch.setattr(catalog, "has_metastore", lambda spark: True)
    monkeypatch.setattr(spark, "sql", statements.append)
    catalog.create_delimited_table(spark, "history", SCHEMA, str(folder))
    assert statements == [
        catalog.build_delimited_table_ddl("history", SCHEMA, f"file:{folder}")
    ]


def test_text_table_strips_bom_only_at_start_of_file(spark, tmp_path):
    (tmp_path / "a.txt").write_text("\ufeffa\n\ufeffb\n")
    names_df = catalog.read_typed(
        spark, str(tmp_path), {"Name": "string"}, TextFormat.PLAIN
    )
    assert collect_tuples(names_df) == [("a",), ("\ufeffb",)]


def test_append_batch_is_idempotent_and_atomic(spark, tmp_path):
    with pytest.raises(Exception, match="lost executor"):
        append_batch(
            spark.range(1).filter(F.raise_error("lost executor").isNull()),
            str(tmp_path),
            0,
        )
    append_batch(spark.range(2), str(tmp_path), 0)
    assert collect_column(append_batch(spark.range(5), str(tmp_path), 0), "id") == [
        0,
        1,
    ]
    assert collect_tuples(read_batches(spark, str(tmp_path))) == [(0,), (1,)]


def test_upserts_apply_exactly_once_across_replays_and_compaction(spark, tmp_path):
    totals_table = VersionedTable(
        str(tmp_path),
        lambda df: df.groupBy("key").agg(F.sum("count").alias("count")),
        fan_in=2,
    )
    assert totals_table.read(spark) is None
    for version in (0, 1, 1, 2, 3, 3, 4, 5, 6):
        totals_table.upsert(
            make_df(spark, [(0, 1), (version % 2, 10)], COUNTS_SCHEMA), version
        )

    assert collect_tuples(totals_table.read(spark)) == [(0, 47), (1, 30)]
    assert collect_tuples(totals_table.read(spark, before=3)) == [(0, 23), (1, 10)]
    assert collect_tuples(
        totals_table.read(spark, narrow=lambda df: df.filter("key = 1"))
    ) == [(1, 30)]
    active_dirs = {
        Path(file).parent.name for file in totals_table.read(spark).inputFiles()
    }
    assert len(active_dirs) == 3
    assert active_dirs | {
        Path(path).name for path in totals_table.superseded(spark)
    } == {path.name for path in tmp_path.iterdir()}

    totals_table.replace(make_df(spark, [(5, 5)], COUNTS_SCHEMA), 7)
    totals_table.upsert(make_df(spark, [(5, 1)], COUNTS_SCHEMA), 8)
    assert collect_tuples(totals_table.read(spark)) == [(5, 6)]


def test_paths_overlap_compares_normalised_paths(spark, tmp_path):
    assert storage.paths_overlap(
        spark, f"{tmp_path}/a/", f"file://{tmp_path}/b/../a/inside"
    )
    assert not storage.paths_overlap(spark, f"{tmp_path}/a", f"{tmp_path}/ab")


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(get_shared_folder(make_fake_session("local[8]"))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))
