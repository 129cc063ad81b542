"""Integration tests for the corpus pipeline. All documents and addresses are synthetic."""

from __future__ import annotations

from array import array
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from barlane.llm.frames import materialize
from barlane.llm.plans import BYTE_TOKENIZER
from barlane.llm.stages import cut_repeated_passages, pack_sequences
from barlane.llm.vocabulary import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    join_words,
    add_conflicting_columns,
)
from tests.test_executor_loss import simulate_executor_loss

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate executor loss after each Parquet write, dropping all shuffle output and cached blocks."""
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(writer, path):
        original_write(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)


def test_pipeline_filters_deduplicates_and_redacts(spark, tmp_path, losing_executors):
    first = generate_words(1, 200)
    second = generate_words(2, 200)
    third = generate_words(3, 80)
    rows = [
        (1, join_words(first), "en", "a", 0),
        (1, join_words(first), "en", "a", 0),
        (2, join_words(first[:-3]), "en", "b", 0),
        (3, join_words(second, first[:60]), None, None, None),
        (None, join_words(third, ["me@example.org"]), "en", "a", 0),
        (5, " | ".join(generate_words(4, 80)), "en", "a", 0),
        *(
            (doc_id, text, "en", "a", 0)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10)
        ),
    ]
    make_documents_df(spark, rows, EXTRA_COLUMNS_DDL).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    ids_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids_by_doc[piece.doc_id] += array("I", piece.ids)
    decode = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER)).decode
    assert {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in ids_by_doc.items()
    } == {
        1: join_words(first),
        3: join_words(second) + " ",
        None: join_words(third, ["[EMAIL]"]),
    }


def test_stages_handle_edge_case_rows_and_preserve_schema(spark):
    texts = [*EDGE_CASE_TEXTS, join_words(generate_words(1, 60), ["10.0.0.1"])]
    lengths = [None, *map(len, texts[1:])]
    rows = [(n or None, text, None, None, lengths[n]) for n, text in enumerate(texts)]
    docs = add_conflicting_columns(
        make_documents_df(spark, rows * 2, EXTRA_COLUMNS_DDL),
        "kept",
        "n_words",
        "spans",
        "removed",
    )
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result = materialize(stage(spark, docs, ""))
        assert result.dtypes == docs.dtypes and not result.isEmpty()
        assert result.filter("NOT n_chars <=> length(text) OR kept <> 'kept'").isEmpty()


def test_passage_deduplication_and_packing_handle_invalid_utf8(spark):
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF2062') AS text, 'a' AS source")
    pieces = pack_sequences(spark, cut_repeated_passages(spark, docs, ""), "")
    decode = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER)).decode
    assert decode(array("I", pieces.first().ids)[:-1]) == "a\ufffd b"


def test_handles_empty_table(spark, tmp_path):
    make_documents_df(spark, [], EXTRA_COLUMNS_DDL).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
