"""BPE-encode and decode a text column with the streaming transducer, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barlane.llm.arrays import to_binary_array, slice_batches
from barlane.llm.frames import VALID_TEXT, columns_except
from barlane.llm.transducer import Decoder, Encoder
from barlane.llm.vocabulary import CachedChunkEncoder, read_tokenizer


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each row of `docs`, replacing its full `text` with token `ids`.

    The ids match the tokenizers library's output without added special tokens, truncation or
    padding, and are packed as little-endian uint32 values. Null or empty text produces no tokens.
    Rows are encoded independently, regardless of length, ids or duplicates. Other columns pass
    through, except that an existing `ids` column is replaced. Empty input gives an empty result.
    """
    spec = read_tokenizer(tokenizer_file)
    input_df = docs.selectExpr(*columns_except(docs, "text", "ids"), VALID_TEXT)
    return _map_last_column(input_df, partial(_encode, spec), "ids binary")


def decode_ids(
    encoded_df: DataFrame, tokenizer_file: str, readable: bool = False
) -> DataFrame:
    """Add a `text` column decoded from each row's `ids`, including special tokens.

    Null or empty `ids` decode to an empty string. See `Decoder` for `readable` and the handling of
    undecodable ids. Other columns pass through, except that an existing `text` column is replaced.
    """
    spec = read_tokenizer(tokenizer_file)
    input_df = encoded_df.selectExpr(*columns_except(encoded_df, "text", "ids"), "ids")
    return _map_last_column(
        input_df, partial(_decode_batches, spec, readable), "ids binary, text string"
    )


def _map_last_column(df: DataFrame, func: Callable, output_ddl: str) -> DataFrame:
    """Replace the last column with the `output_ddl` columns produced by `func`.

    Other columns are temporarily renamed to their positions, as Spark fails on unusual names.
    """
    *passthrough_cols, input_col = df.columns
    renamed_df = df.toDF(*map(str, range(len(passthrough_cols))), input_col)
    output_schema = StructType.fromDDL(output_ddl)
    schema = StructType(renamed_df.schema.fields[:-1] + output_schema.fields)
    return renamed_df.mapInArrow(func, schema).toDF(
        *passthrough_cols, *output_schema.names
    )


def _encode(spec: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = CachedChunkEncoder(Encoder(spec).encode_each)
    for batch in slice_batches(batches, "text"):
        yield batch.drop_columns("text").append_column(
            "ids", to_binary_array(*encoder.ids(batch["text"]))
        )


def _decode_batches(
    spec: str, readable: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decoder = Decoder(spec, readable)
    for batch in slice_batches(batches, "ids"):
        id_sequences = (
            memoryview(ids or b"").cast("I") for ids in batch["ids"].to_pylist()
        )
        texts = ["".join(decoder.decode(ids)) for ids in id_sequences]
        yield batch.append_column("text", pa.array(texts, pa.string()))
