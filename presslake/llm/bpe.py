"""Byte-pair encoding (BPE) using an index of pair occurrences, and the matching decoder.

Each task concatenates the distinct uncached words in its partition, one bounded slice at a time,
and indexes the positions of every mergeable pair. It then applies the merges in ascending rank
order; each merge updates only the position lists of the two new adjacent pairs. The tokenizers
library handles normalisation and pre-tokenization, which must use its own Unicode tables. Merging
and decoding are implemented here.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, partial
from heapq import heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

from presslake.llm.corpus import text_or_empty
from presslake.llm.tasks import Batches, flatten_bytes, map_batches, slice_batches
from presslake.llm.vocabularies import (
    TOKEN_ID_DTYPE,
    Vocabulary,
    CachedWordEncoder,
    get_word_separators,
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Sentinel for word boundaries and for symbols that were merged into their left neighbour.
_NO_SYMBOL = -1


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode rows of ``doc_id`` and ``text`` into ``doc_id``, packed ``ids`` and ``n_tokens``.

    Special tokens are not added, but any that appear literally in the text are mapped to their
    ids. Null text is treated as empty and yields no ids. Text is never truncated. Rows with null
    or duplicate ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    return _map_texts(docs, vocabulary, _encode, "ids binary")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed ``ids`` into a ``decoded`` text column, replacing it if it already exists.

    Special tokens are included, unknown ids are skipped and null ids give an empty string. If the
    tokenizer file has no decoder, tokens are joined with spaces, as in the tokenizers library.
    """
    _load_validated_spec(vocabulary)
    df = encoded.drop("decoded")
    return map_batches(
        df, partial(_decode, vocabulary), f"{df.schema.toDDL()}, decoded string"
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` then ``decode`` using one Python worker per task instead of two."""
    return _map_texts(
        docs, vocabulary, _encode_and_decode, "ids binary, decoded string"
    )


def _map_texts(
    docs: DataFrame, vocabulary: Vocabulary, func: Callable, schema: str
) -> DataFrame:
    _load_validated_spec(vocabulary)
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    encoded = map_batches(texts, partial(func, vocabulary), f"doc_id bigint, {schema}")
    return encoded.withColumn(
        "n_tokens", (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint")
    )


class Merges:
    """BPE merge rules in rank order, each given as a (left, right, merged) tuple of token ids."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._merged = [merged for _, _, merged in merges]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }

    def applied_to(self, words: Iterable[Sequence[int]]) -> list[list[int]]:
        """Apply the merges to all words at once, lowest rank first and leftmost on ties."""
        symbols, offsets = [_NO_SYMBOL], [0]
        for word in words:
            symbols += [*word, _NO_SYMBOL]
            offsets.append(len(symbols))
        self._merge(symbols)
        return [
            [s for s in symbols[a:b] if s != _NO_SYMBOL] for a, b in pairwise(offsets)
        ]

    def _merge(self, symbols: list[int]) -> None:
        get_rank = self._ranks.get
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        occurrences: dict[int, list[int]] = defaultdict(list)
        for position, rank in enumerate(map(get_rank, pairwise(symbols))):
            if rank is not None:
                occurrences[rank].append(position)
        rank_heap = sorted(occurrences)
        while rank_heap:
            rank = rank_heap[0]
            left = heappop(occurrences[rank])
            if not occurrences[rank]:
                del occurrences[heappop(rank_heap)]
            right = next_pos[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            symbols[left], symbols[right] = self._merged[rank], _NO_SYMBOL
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            for position in (prev_pos[left], left):
                new_rank = get_rank((symbols[position], symbols[next_pos[position]]))
                if new_rank is not None:
                    if new_rank not in occurrences:
                        heappush(rank_heap, new_rank)
                    heappush(occurrences[new_rank], position)


class _BpeModel:
    """Splits text into words of single-character token ids and applies the BPE merges."""

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        ids = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = Merges(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        )
        self._word_end = model["end_of_word_suffix"] or ""
        self._letters = {
            token: ids[token] for token in ids if token[1:] in ("", self._word_end)
        }
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        spec_without_merges = spec | {"model": model | {"vocab": {}, "merges": []}}
        tokenizer = Tokenizer.from_str(json.dumps(spec_without_merges))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self.separators = get_word_separators(tokenizer)

    def encode(self, texts: list[str]) -> Iterable[list[int]]:
        words_per_text = [tuple(self._words(text)) for text in texts]
        distinct_words = dict.fromkeys(chain.from_iterable(words_per_text))
        merged = dict(
            zip(distinct_words, self._merges.applied_to(distinct_words), strict=True)
        )
        return (
            [token for word in words for token in merged[word]]
            for words in words_per_text
        )

    def _words(self, text: str) -> Iterable[tuple[int, ...]]:
        for part in self._added_pattern.split(text):
            if part in self._added:
                yield (self._added[part],)
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                    chars = [*word[:-1], word[-1] + self._word_end]
                    yield tuple(self._letters[c] for c in chars if c in self._letters)


def _load_validated_spec(vocabulary: Vocabulary) -> dict:
    spec = (
        json.loads(vocabulary.content) if vocabulary.library == "tokenizers" else None
    )
    if (
        spec is None
        or spec["model"]["type"] != "BPE"
        or not spec["pre_tokenizer"]
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(map(spec["model"].get, _UNSUPPORTED_MODEL_OPTIONS))
        or any(
            any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS))
            for token in spec["added_tokens"]
        )
    ):
        raise ValueError(
            "only plain BPE files, with a byte-level decoder or none, are supported"
        )
    return spec


@lru_cache(maxsize=1)
def _build_encoder(vocabulary: Vocabulary) -> CachedWordEncoder:
    model = _BpeModel(_load_validated_spec(vocabulary))
    return CachedWordEncoder(model.encode, model.separators)


def _encode(vocabulary: Vocabulary, batches: Batches) -> Batches:
    encoder = _build_encoder(vocabulary)
    for batch in slice_batches(batches, "text"):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": encoder.packed_ids(batch["text"])}
        )


@lru_cache(maxsize=1)
def _build_decode_table(vocabulary: Vocabulary) -> tuple[pa.Array, bytes]:
    """Return an id-to-bytes table (null for unknown ids and at the end) and the token separator."""
    spec = _load_validated_spec(vocabulary)
    tokens = {token_id: token for token, token_id in spec["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"] for token in spec["added_tokens"]}
    byte_map = _byte_level_alphabet() if spec["decoder"] else {}

    def to_bytes(token: str) -> bytes:
        return (
            bytes(map(byte_map.get, token))
            if byte_map.keys() >= set(token)
            else token.encode()
        )

    token_bytes = [
        to_bytes(tokens[n]) if n in tokens else None for n in range(max(tokens) + 2)
    ]
    return pa.array(token_bytes, pa.binary()), b"" if spec["decoder"] else b" "


def _byte_level_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible Latin-1 maps to itself; other bytes use U+0100 onwards."""
    visible = {
        chr(byte): byte for byte in range(0x21, 0x100) if chr(byte).isprintable()
    }
    remaining = (byte for byte in range(0x100) if chr(byte) not in visible)
    return visible | {chr(0x100 + i): byte for i, byte in enumerate(remaining)}


def _decode(vocabulary: Vocabulary, batches: Batches) -> Batches:
    decode_table, sep = _build_decode_table(vocabulary)
    is_unknown = decode_table.is_null().to_numpy(zero_copy_only=False)
    for batch in slice_batches(batches, "ids"):
        buffer, byte_offsets = flatten_bytes(batch["ids"].fill_null(b""))
        ids = buffer.view(TOKEN_ID_DTYPE)
        offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
        unknown = np.flatnonzero(is_unknown.take(ids, mode="clip"))
        tokens = pa.LargeListArray.from_arrays(
            offsets - np.searchsorted(unknown, offsets),
            decode_table.take(np.delete(ids, unknown)),
        )
        texts = [
            raw.decode(errors="replace")
            for raw in pc.binary_join(tokens, sep).to_pylist()
        ]
        yield batch.append_column("decoded", pa.array(texts, pa.string()))


def _encode_and_decode(vocabulary: Vocabulary, batches: Batches) -> Batches:
    return _decode(vocabulary, _encode(vocabulary, batches))
