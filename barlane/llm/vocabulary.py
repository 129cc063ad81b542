"""Shared helpers for token operators: tokenizer loading and cached encoding of distinct words.

Token ids are serialised to binary values as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barlane.llm.arrays import to_binary_array, get_bytes_and_offsets

MAX_TOKENIZER_BYTES = 64 << 20
# Most chunks are a space plus Latin letters, which every supported tokenizer treats as one word.
PLAIN_WORD = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]{1,40}")

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SUPPORTED_STEPS = {"NFC", "NFD", "Lowercase", "Replace", "Split", "ByteLevel"}
_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_CHARS = 40
_CHUNKS_PER_CALL = 256


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of tokenizer file `name` in `directory` (default: `$TOKENIZER_DIR`)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file, enforcing a size limit because it is shipped with the tasks."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return Path(path).read_text("utf-8")


def byte_symbols() -> str:
    """Return the character that represents each byte in a byte-level vocabulary."""
    substitutes = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if byte in _PRINTABLE_BYTES else next(substitutes))
        for byte in range(256)
    )


def _flatten_steps(step: dict | None) -> list[dict]:
    """Flatten a normaliser or pre-tokeniser config into its individual steps."""
    if step and step["type"] == "Sequence":
        children = step.get("normalizers") or step.get("pretokenizers") or []
        return [leaf for child in children for leaf in _flatten_steps(child)]
    return [step] if step else []


def build_preprocessor(spec: dict) -> Tokenizer:
    """Validate the normaliser and pre-tokeniser of `spec` and build a tokenizer with only those.

    They must map bytes to symbols, and no word or special token may span a chunk boundary.
    """
    tokenizer = Tokenizer.from_str(
        json.dumps(spec | {"model": {"vocab": {}, "merges": []}})
    )
    steps = _flatten_steps(spec["normalizer"]) + _flatten_steps(spec["pre_tokenizer"])
    step_types = {step["type"] for step in steps}
    special_tokens = spec["added_tokens"]
    options = ("add_prefix_space", "lstrip", "rstrip", "single_word")
    if "ByteLevel" in step_types and step_types <= _SUPPORTED_STEPS:
        probe = "".join(f"a{char} a{char}\n" for char in string.printable)
        words = [
            probe[slice(*span)]
            for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(probe)
        ]
        joined = "\0\0".join(
            [*words, *(token["content"] for token in special_tokens)]
        ).encode()
        has_boundary = len(_find_chunk_boundaries(np.frombuffer(joined, np.uint8))) > 0
        if not has_boundary and not any(
            config.get(name) for config in steps + special_tokens for name in options
        ):
            return tokenizer
    raise ValueError(
        "only byte-level tokenizers that split text into plain words are supported"
    )


class CachedChunkEncoder:
    """Encodes batches of texts as deduplicated chunks, with a bounded cache of results."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Iterable[int]]]) -> None:
        self._encode = encode
        self._known: dict[str, bytes] = {}

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of `texts` and per-text offsets. Nulls produce no ids."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_chunk_boundaries(data)] = is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        distinct = (
            chunks.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = get_bytes_and_offsets(
            self._encoded(distinct).take(chunks.indices)
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4,
        )

    def _encoded(self, chunks: list[str]) -> pa.Array:
        if len(self._known) > _MAX_CACHED_CHUNKS:
            self._known.clear()
        encoded = list(map(self._known.get, chunks))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            indices = cache_misses[start : start + _CHUNKS_PER_CALL]
            batch = [chunks[index] for index in indices]
            for index, chunk, ids in zip(indices, batch, self._encode(batch)):
                encoded[index] = packed = array("I", ids).tobytes()
                if len(chunk) <= _MAX_CACHED_CHUNK_CHARS:
                    self._known[chunk] = packed
        return pa.array(encoded, pa.large_binary())


def _find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    """Find spaces and newlines after a visible character, and periods and commas after a letter."""
    tail = data[2:]
    space_offsets = np.flatnonzero((tail == ord(" ")) | (tail == ord("\n"))) + 2
    prev = data[space_offsets - 1]
    lead = data[space_offsets - 2]
    # Printable ASCII or a two-byte character from U+00C0 onwards, none of which is whitespace.
    after_visible = ((prev > 0x20) & (prev < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))
    punct_offsets = np.flatnonzero((tail == ord(".")) | (tail == ord(","))) + 2
    prev = data[punct_offsets - 1]
    lead = data[punct_offsets - 2]
    # Match a to z and ß to ÿ, excluding the division sign.
    is_accented = (lead == 0xC3) & (prev >= 0x9F) & (prev != 0xB7)
    after_letter = ((prev >= ord("a")) & (prev <= ord("z"))) | is_accented
    return np.concatenate([space_offsets[after_visible], punct_offsets[after_letter]])
