"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " ÀÉÎ ß, ÿ. ÷. ×, Øre",
    "\ufeffno\u00a0break\x1f\x85 İSTANBUL ΟΔΟΣ e\u0301 😀😀 中文\x00",
    "it's  I'LL\n\n <|endoftext|>x <|startoftext|> 12,345!!'s",
]
# Names that the operators use for intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "carried variant identity claims places found verdict node digest draw queue whole tokens "
    "own place term a.b c`d"
).split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate `count` words. Every fourth is a stop word; the rest are random and rarely repeat."""
    rng = random.Random(seed)
    return [
        (
            "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(3, 8)))
            if i % 4
            else "the"
        )
        for i in range(count)
    ]


def join_words(*word_lists: list[str]) -> str:
    """Join the word lists into a single space-separated string."""
    return " ".join(word for words in word_lists for word in words)


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and any columns declared in `extra_ddl`."""
    return spark.createDataFrame(rows, f"doc_id long, text string{extra_ddl}")


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names may collide or need quoting, each holding its name as a literal."""
    names = [*CONFLICTING_COLUMNS, *extra_columns]
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name.replace('`', '``')}`" for name in names)
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
