"""Test the built-in plans against their SQL on stored tables with injected nulls and duplicates."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barlane.llm import __main__ as command_line
from barlane.llm import plans
from barlane.plans.statements import load_statements
from tests.comparing import assert_matches_sql

STATEMENTS = load_statements(plans.SQL_FOLDER)


@pytest.fixture(scope="module")
def tables(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, column in {
        "documents": "text",
        "pages": "html",
        "embeddings": "embedding",
    }.items():
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        rows = table.to_pylist()
        for row in rows[5::3]:
            row[column] = rows[1][column]
        for row in rows[::17]:
            row[column] = None
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql(spark, tables, tmp_path, monkeypatch, name):
    monkeypatch.setattr(command_line, "cluster_session", lambda: spark)
    command_line.main([name, "--data-dir", tables, "--output", f"{tmp_path}/result"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), tables, STATEMENTS[name]
    )
