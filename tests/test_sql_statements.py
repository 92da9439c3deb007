"""Compare plans with the reference SQL queries stored alongside them, executed in DuckDB."""

from pathlib import Path

import duckdb
import pytest

import feedweir.plans
from feedweir.plans.index import all_plans
from feedweir.sources.dataset import TABLE_SCHEMAS
from tests.helpers import assert_same_rows

SQL_FILES = sorted(Path(feedweir.plans.__file__).parent.glob("*.sql"))


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_plan_matches_reference_sql(spark, awkward_dir, statement):
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{awkward_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(statement.read_text()).to_arrow_table()

    result_df = all_plans()[statement.stem](spark, awkward_dir)

    assert result_df.limit(0).toArrow().schema.types == expected.schema.types
    assert_same_rows(result_df, expected.to_pylist())
