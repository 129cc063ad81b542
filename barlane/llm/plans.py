"""Predefined pipelines that run the corpus operators on `<data_dir>/<name>.parquet` tables.

Each reports on a whole table, with digests in place of long texts, so that runs can be compared.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barlane.functions.sql import literals
from barlane.llm.bpe import decode_ids, encode_texts
from barlane.llm.embeddings import group_similar_vectors
from barlane.llm.expressions import extract_words
from barlane.llm.frames import materialize
from barlane.llm.licences import scan_licences
from barlane.llm.minhash import group_near_duplicates
from barlane.llm.packing import pack_mixture
from barlane.llm.personal_data import ENTITY_TYPES
from barlane.llm.quality import BASE_RULES, evaluate_quality
from barlane.llm.sanitise import sanitise
from barlane.llm.substrings import remove_repeated_passages
from barlane.llm.vocabulary import tokenizer_path
from barlane.llm.web_archives import (
    locate_records,
    read_records,
    resolve_revisits,
    write_packages,
)
from barlane.workspace import make_unique_path

# DuckDB reference queries for some of the plans, each named after its plan.
SQL_FOLDER = Path(__file__).parent / "sql"

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1

_SMALL_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it is too small for the scan to use all cores."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(parallelism)
        if size_bytes < parallelism * _SMALL_BYTES_PER_CORE
        else df
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and a digest of the rest."""
    return remove_repeated_passages(_read_document_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(concat_ws(' ', {extract_words('text')}), 256) AS kept_sha256",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans in each document that contain PII or terms that disclose it."""

    def format_spans(spans: str) -> str:
        formatted_span = (
            "concat_ws(':', own.kind, string(own.start), string(own.`end`))"
        )
        return f"concat_ws(',', transform({spans}, own -> {formatted_span}))"

    def filter_spans_by_type(*type_names: str) -> str:
        return f"filter(spans, own -> own.kind IN ({literals(type_names)}))"

    type_names = [entity_type.name for entity_type in ENTITY_TYPES]
    return sanitise(_read_document_texts(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size({filter_spans_by_type(name)})) AS n_{name}"
            for name in type_names
        ),
        f"sha2({format_spans(filter_spans_by_type(*type_names))}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "sha2(nvl(text, ''), 256) AS sanitised_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and failed rules."""
    base_rule_names = literals(rule.name for rule in BASE_RULES)
    return evaluate_quality(_read_document_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"arrays_overlap(failed_rules, array({base_rule_names})) AS base_failed",
        "kept",
        "concat_ws(',', failed_rules) AS failed_rules",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and return payload sizes and digests."""
    pages = read_corpus_table(spark, data_dir, "pages")
    records = read_records(
        locate_records(write_packages(pages, make_unique_path(spark, "archives")))
    )
    payload_stats = records.selectExpr(
        "page_id",
        "record_id",
        "record_type",
        "refers_to_record",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    return resolve_revisits(
        materialize(payload_stats), ["payload_bytes", "payload_digest"]
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    return decode_ids(
        encode_texts(_read_document_texts(spark, data_dir), tokenizer_file),
        tokenizer_file,
    ).selectExpr(
        "doc_id",
        "octet_length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's similarity links, near-duplicate group and keep flag."""
    return group_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, along with the best match."""
    return scan_licences(_read_document_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "get(licences, 0).licence AS licence",
        "get(licences, 0).dice AS dice",
        "concat_ws(',', sort_array(licences.licence)) AS all_licences",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in sequences packed to the corpus's source mixture."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack `docs` with the byte-level tokenizer and return the pieces with `ids` and a checksum."""
    return pack_mixture(
        docs, tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and keep flag."""
    return group_near_duplicates(_read_document_texts(spark, data_dir))


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
