"""Streaming byte-pair encoding (BPE) encoder with bounded lookahead, and the matching decoder.

Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023), show that appending input can
change only a bounded suffix of a tokenisation, and that the bound depends only on the merge list.
Tokens before that suffix are final. The encoder emits them and discards their input, so memory use
is independent of both text length and word length. Only a run of combining marks is buffered in
full, since normalisation may reorder it.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, compress, repeat

from barlane.llm.vocabulary import PLAIN_WORD, byte_symbols, build_preprocessor

BLOCK_CHARS = 4096

# Split patterns look ahead past a word by at most the length of a contraction such as 'll.
_SPLIT_LOOKAHEAD = 4
_JOINING_JAMO = range(0x1160, 0x1200)


def required_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return the number of symbols that must follow a token before it is final.

    New input changes a tokenisation from the right. The change propagates left only when a merge
    consumes the preceding token, and then by that token's length. The next such merge must come
    later in the list, and its right part must start with the token just consumed. The lookahead is
    the maximum distance covered by such a chain of merges.
    """
    max_distances: dict[str, int] = {}
    later_tokens: set[str] = set()
    for left, right in reversed(merges):
        if left in later_tokens or right in later_tokens:
            raise ValueError(
                f"the merge of {left!r} and {right!r} precedes that of a part"
            )
        later_tokens.add(left + right)
        distance = len(left) + max_distances.get(left, 0)
        for size in range(1, len(right) + 1):
            if max_distances.get(right[:size], 0) < distance:
                max_distances[right[:size]] = distance
    return max(max_distances.values(), default=0)


class Encoder:
    """Incrementally encodes text chunks of any size into the token ids of a tokenizer file.

    Each of three stages buffers only what may still change: the prefix of a special token or of a
    composed character, the last few characters of a word, and `lookahead` symbols. The tokenizer's
    own normaliser and pre-tokeniser are reused, so both steps match it on every character.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        preprocessor = build_preprocessor(spec)
        model = spec["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError("only plain byte-pair merges are supported")
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self.lookahead = required_lookahead(merges)
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._made = [vocabulary[left + right] for left, right in merges]
        self._sizes = {token_id: len(token) for token, token_id in vocabulary.items()}
        self._inner = {symbol: vocabulary[symbol] for symbol in byte_symbols()}
        self._final = {symbol: vocabulary[symbol + suffix] for symbol in byte_symbols()}

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._find_special = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        ).search
        self._special_chars = max(map(len, self._special), default=1)

        self._normalise = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._raw = self._normal = self._symbols = ""

    @property
    def held(self) -> int:
        """The number of buffered characters and symbols."""
        return len(self._raw) + len(self._normal) + len(self._symbols)

    def encode(self, text: str) -> Iterable[int]:
        """Encode a complete text into token ids, one block at a time."""
        if len(text) <= BLOCK_CHARS:
            return self.feed(text, last=True)
        return chain.from_iterable(
            self.feed(
                text[start : start + BLOCK_CHARS], last=start + BLOCK_CHARS >= len(text)
            )
            for start in range(0, len(text), BLOCK_CHARS)
        )

    def encode_each(self, texts: list[str]) -> Iterator[Iterable[int]]:
        """Encode each text, normalising and splitting all single-word texts in one batch."""
        word_mask = [PLAIN_WORD.fullmatch(text) is not None for text in texts]
        joined = "".join(compress(texts, word_mask))
        words = self._split(self._normalise(joined))[::-1]
        is_aligned = len(words) == sum(word_mask) and not self._find_special(joined)
        for text, is_word in zip(texts, word_mask):
            yield (
                self._end_word(words.pop()[0])
                if is_word and is_aligned
                else self.encode(text)
            )

    def feed(self, chunk: str, last: bool = False) -> list[int]:
        """Return the token ids finalised by `chunk`. Set `last` to flush and reset the encoder."""
        ids: list[int] = []
        raw = self._raw + chunk
        pending_chars = 0 if last else self._special_chars
        while (match := self._find_special(raw)) and match.start() <= len(
            raw
        ) - pending_chars:
            self._read(raw[: match.start()], True, ids)
            ids.append(self._special[match[0]])
            raw = raw[match.end() :]
        boundary = max(len(raw) - pending_chars, 0)
        while 0 < boundary < len(raw) and _may_combine_with_previous(raw[boundary]):
            boundary -= 1
        self._read(raw[:boundary], last, ids)
        self._raw = raw[boundary:]
        return ids

    def _read(self, raw: str, last: bool, ids: list[int]) -> None:
        text = self._normal + self._normalise(raw)
        stable_end = len(text) if last else len(text) - _SPLIT_LOOKAHEAD
        self._normal = ""
        for symbols, (start, end) in self._split(text):
            if end > stable_end:
                boundary = max(start, stable_end - _SPLIT_LOOKAHEAD)
                self._extend_word(symbols[: len(text[start:boundary].encode())], ids)
                self._normal = text[boundary:]
                return
            ids += self._end_word(symbols)

    def _end_word(self, symbols: str) -> list[int]:
        """Consume the rest of the current word and flush its remaining tokens."""
        ids: list[int] = []
        self._extend_word(symbols[:-1], ids)
        buffered, self._symbols = self._symbols, ""
        return ids + self._merged(
            [*map(self._inner.get, buffered), self._final[symbols[-1]]]
        )

    def _extend_word(self, symbols: str, ids: list[int]) -> None:
        """Extend the current word and emit tokens followed by at least `lookahead` symbols."""
        self._symbols += symbols
        window = 2 * self.lookahead + 1
        while len(self._symbols) > window:
            stable_end, emitted = window - self.lookahead, 0
            for token in self._merged_by_heap(
                [*map(self._inner.get, self._symbols[:window])]
            ):
                if emitted + self._sizes[token] > stable_end:
                    break
                ids.append(token)
                emitted += self._sizes[token]
            self._symbols = self._symbols[emitted:]
            if not emitted:
                window *= 2

    def _merged(self, tokens: list[int]) -> list[int]:
        get_rank = self._ranks.get
        no_merge = len(self._made)
        ranks = [*map(get_rank, zip(tokens, tokens[1:]), repeat(no_merge)), no_merge]
        while (min_rank := min(ranks)) != no_merge:
            pos = ranks.index(min_rank)
            merged_id = tokens[pos] = self._made[min_rank]
            del tokens[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], merged_id), no_merge)
            if pos + 1 < len(tokens):
                ranks[pos] = get_rank((merged_id, tokens[pos + 1]), no_merge)
        return tokens

    def _merged_by_heap(self, symbols: list[int]) -> Iterable[int]:
        """Apply merges to a full window with a heap, avoiding the quadratic scan in `_merged`."""
        tokens = dict(enumerate(symbols))
        prev_pos = list(range(-1, len(symbols)))
        ranks = enumerate(map(self._ranks.get, zip(symbols, symbols[1:])))
        heap = sorted((rank, pos) for pos, rank in ranks if rank is not None)

        def get_rank_at(pos: int) -> int | None:
            token = tokens.get(pos)
            return self._ranks.get((token, tokens.get(pos + self._sizes.get(token, 0))))

        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank_at(pos) == rank:
                del tokens[pos + self._sizes[tokens[pos]]]
                tokens[pos] = self._made[rank]
                prev_pos[pos + self._sizes[tokens[pos]]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank_at(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return tokens.values()


class Decoder:
    """Incrementally decodes token ids, fed in chunks of any size, into text.

    The only state is whether a token has been seen, plus up to three bytes of an incomplete
    character. Invalid UTF-8 becomes U+FFFD and unknown ids are skipped. If the tokenizer file has
    no decoder, the raw tokens are joined with spaces. With `readable`, they are decoded to text
    even then, and each end-of-word suffix becomes a space.
    """

    def __init__(self, tokenizer_json: str, readable: bool = False) -> None:
        spec = json.loads(tokenizer_json)
        if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError("only byte-level decoders are supported")
        as_bytes = readable or spec["decoder"] is not None
        suffix = readable and spec["model"]["end_of_word_suffix"]
        to_latin = {ord(symbol): byte for byte, symbol in enumerate(byte_symbols())}

        def token_to_bytes(token: str) -> bytes:
            if suffix and token.endswith(suffix):
                token = token.removesuffix(suffix) + " "
            return (
                token.translate(to_latin).encode("latin-1")
                if as_bytes
                else token.encode()
            )

        self._gap = b"" if as_bytes else b" "
        self._bytes = {
            token_id: token_to_bytes(token)
            for token, token_id in spec["model"]["vocab"].items()
        }
        self._bytes |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._begun = False

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        """Return the characters completed by `ids`. Set `last` to flush and reset the decoder."""
        parts = [b""] * self._begun + [*filter(None, map(self._bytes.get, ids))]
        self._begun = bool(parts) and not last
        return self._characters.decode(self._gap.join(parts), last)

    def decode(self, ids: Sequence[int]) -> Iterator[str]:
        """Decode a complete document, one block of token ids at a time."""
        for start in range(0, len(ids), BLOCK_CHARS):
            yield self.feed(
                ids[start : start + BLOCK_CHARS], start + BLOCK_CHARS >= len(ids)
            )


def _may_combine_with_previous(character: str) -> bool:
    """Return whether normalisation may compose or reorder `character` with the previous one."""
    is_mark = unicodedata.category(character) in ("Mn", "Mc", "Me", "Cn")
    return is_mark or ord(character) in _JOINING_JAMO
