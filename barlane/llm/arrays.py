"""Vectorised executor-side helpers for batch slicing, word splitting and n-gram hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices where `column` exceeds `SLICE_BYTES` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        for start, count in zip(
            *np.unique(slice_ids, return_index=True, return_counts=True)[1:]
        ):
            yield batch.slice(start, count)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `items` between consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    values = values + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


class WordSpans:
    """Byte spans of the words in a batch of texts, split on ASCII whitespace.

    Word i is `data[starts[i]:ends[i]]`. Text t spans `bounds[t]` to `bounds[t + 1]` and contains
    `counts[t]` words, starting at word index `first[t]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.bounds = get_bytes_and_offsets(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)

    def windows(
        self, ngram_size: int, seed: int, *, short_too: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every word n-gram and the number of n-grams per text.

        If `short_too` is set, a text with at least one but fewer than `ngram_size` words gets a
        single hash covering all of its words.
        """
        offsets = self.first + np.arange(len(self.first)) * ngram_size
        padded_hashes = np.zeros(offsets[-1] + ngram_size, np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], self.counts)] = self._hashes(seed)
        ngram_hashes = np.zeros(offsets[-1], np.uint64)
        for i in range(ngram_size):
            ngram_hashes *= _GOLDEN
            ngram_hashes += padded_hashes[i : i + len(ngram_hashes)]
        ngram_counts = np.maximum(
            self.counts - ngram_size + 1, short_too & (self.counts > 0)
        )
        return (
            mix64(ngram_hashes[concat_ranges(offsets[:-1], ngram_counts)]),
            ngram_counts,
        )

    def _hashes(self, seed: int) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(sizes.astype(np.uint64) + (seed << 32))
        pending = np.arange(len(sizes))
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for word_index in pending:
            word_bytes = self.data[self.starts[word_index] : self.ends[word_index]]
            hashes[word_index] = xxhash.xxh3_64_intdigest(word_bytes, seed)
        return hashes
