"""Pipeline stages that wrap the operators with the signature (spark, docs, data_dir).

Every stage except packing preserves the columns of `docs`, regardless of their names. Stages that
may change the text also recompute `n_chars`. See each operator's docstring for edge cases.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barlane.functions.sql import with_columns
from barlane.llm.frames import pack_passthrough_columns, restore_passthrough_columns
from barlane.llm.minhash import drop_near_duplicates
from barlane.llm.plans import pack_documents
from barlane.llm.quality import drop_low_quality
from barlane.llm.sanitise import sanitise
from barlane.llm.substrings import remove_repeated_passages


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents that pass all quality rules. Null and empty texts are dropped."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest `doc_id` per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document. Documents left empty are retained."""
    return _rewrite_text(docs, remove_repeated_passages)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Redact personal data and disclosive terms from every document."""
    return _rewrite_text(docs, sanitise)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack every document's tokens into sequence segments, preserving the corpus's source mixture."""
    return pack_documents(docs)


def _rewrite_text(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    rewritten = restore_passthrough_columns(
        transform(docs.selectExpr("doc_id", "text", pack_passthrough_columns(docs))),
        docs,
    )
    if "n_chars" not in docs.columns:
        return rewritten
    return with_columns(
        rewritten, n_chars=f"cast(length(text) AS {dict(docs.dtypes)['n_chars']})"
    )
