"""Load tokenizer files and encode text with a cache, so each distinct word is encoded once.

Token ids are passed between operators in *packed* form: a binary column of little-endian unsigned
32-bit integers. This matches the training shard format and lets Spark compute lengths and digests
natively.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
import struct
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache, partial
from importlib.metadata import version
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from presslake.llm.tasks import unflatten_bytes, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_MAX_FILE_BYTES = 64 << 20
# A word may end at whitespace after a visible character, or at punctuation after a letter.
_WHITESPACE = " \n"
_PUNCTUATION = string.punctuation.replace("'", "")
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

_MAX_CACHED_WORDS = 500_000
_WORDS_PER_CALL = 1000
_MAX_CACHED_WORD_BYTES = 48
# A byte that never occurs in UTF-8 marks a text's first word, which tokenizers treat specially.
_TEXT_START_MARKER = b"\xff"
# Prepended to every later word before encoding; its token ids are then stripped from the result.
_DUMMY_PREFIX = "a"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, limited in size because it is serialized with the tasks."""

    library: str
    content: bytes

    @classmethod
    def load(cls, file: str) -> Vocabulary:
        """Load a ``.json`` or ``.model`` file, resolving relative paths in ``$TOKENIZER_DIR``."""
        path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file)
        if (
            path.suffix not in _LIBRARY_BY_EXTENSION
            or path.stat().st_size > _MAX_FILE_BYTES
        ):
            raise ValueError(f"{path} is not a .json or .model file of at most 64 MB")
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of the file and its library version, which together determine tokenization."""
        release = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()

    @property
    def squeezes_blanks(self) -> bool:
        """Whether the tokenizer collapses each run of whitespace into a single space."""
        if self.library != "tokenizers":
            return False
        normalizer = json.loads(self.content)["normalizer"] or {}
        return _COLLAPSE_WHITESPACE_NORMALIZER in normalizer.get(
            "normalizers", [normalizer]
        )


class CachedWordEncoder:
    """Encodes texts word by word, keeping each word's token ids in a bounded cache.

    Text is split only before ``separators``: whitespace and punctuation that the tokenizer never
    merges with the preceding word. The ids therefore match those from encoding the whole text.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[list[int]]], separators: str
    ) -> None:
        self._encode = encode
        self._is_separator = np.isin(np.arange(256), list(separators.encode()))
        self._lead_in_ids = sum(map(len, encode([_DUMMY_PREFIX])))
        self._known: dict[bytes, bytes] = {}

    def packed_ids(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. ``texts`` must not contain nulls."""
        marked_texts = pc.binary_join_element_wise(
            _TEXT_START_MARKER, texts.cast(pa.binary()), b""
        )
        data, text_offsets = flatten_bytes(marked_texts)
        word_offsets = np.sort(
            np.concatenate([text_offsets, self._cuts(data)]), kind="stable"
        )
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_offsets = flatten_bytes(
            self._ids_of(distinct_words).take(words.indices)
        )
        return unflatten_bytes(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        offsets = np.flatnonzero(self._is_separator[data])
        prev1, prev2, prev3 = (
            data.take(offsets - lag, mode="clip") for lag in (1, 2, 3)
        )
        # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1-E3.
        maybe_whitespace = (
            (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
        )
        after_visible = ~maybe_whitespace & (prev1 != _TEXT_START_MARKER[0])
        after_letter = np.isin(prev1, list(string.ascii_letters.encode()), kind="table")
        return offsets[np.where(data[offsets] <= 0x20, after_visible, after_letter)]

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        if len(self._known) > _MAX_CACHED_WORDS:
            # Frequent words tend to be cached first, so evict the newest entries.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS // 2))
        packed = list(map(self._known.get, words))
        miss_indices = [i for i, ids in enumerate(packed) if ids is None]
        encoded = self._encode([_add_dummy_prefix(words[i]) for i in miss_indices])
        for i, ids in zip(miss_indices, encoded, strict=True):
            word = words[i]
            word_token_ids = (
                ids if word.startswith(_TEXT_START_MARKER) else ids[self._lead_in_ids :]
            )
            packed[i] = struct.pack(f"<{len(word_token_ids)}I", *word_token_ids)
            if len(word) <= _MAX_CACHED_WORD_BYTES:
                self._known[word] = packed[i]
        return pa.array(packed, pa.binary())


def _add_dummy_prefix(word: bytes) -> str:
    if word.startswith(_TEXT_START_MARKER):
        return word[1:].decode(errors="replace")
    return _DUMMY_PREFIX + word.decode(errors="replace")


@lru_cache(maxsize=1)
def library_encoder(vocabulary: Vocabulary) -> CachedWordEncoder:
    """Build an encoder using the file's library, with no special tokens, truncation or padding."""
    if vocabulary.library == "sentencepiece":
        model = SentencePieceProcessor(model_proto=vocabulary.content)
        pieces = "\0".join(map(model.id_to_piece, range(len(model)))).replace("▁", " ")
        separators = [
            char for char in _WHITESPACE if not re.search(rf"[^\0- ]{char}", pieces)
        ]
        separators += [
            char for char in _PUNCTUATION if not re.search(rf"[A-Za-z]\{char}", pieces)
        ]
        return CachedWordEncoder(
            partial(model.encode, num_threads=1), "".join(separators)
        )
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(texts: list[str]) -> Iterable[list[int]]:
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    return CachedWordEncoder(encode, get_word_separators(tokenizer))


def get_word_separators(tokenizer: Tokenizer) -> str:
    """Return the whitespace and punctuation characters before which the tokenizer ends a word.

    Characters that appear in an added token are excluded.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(token.rstrip for token in added_tokens):
        return ""

    def ends_word(prev_char: str, separator: str) -> bool:
        (_, (_, end)), *_ = tokenizer.pre_tokenizer.pre_tokenize_str(
            prev_char + separator + prev_char
        )
        return end == 1 and not any(
            separator in token.content for token in added_tokens
        )

    whitespace = [
        char
        for char in _WHITESPACE
        if all(ends_word(prev_char, char) for prev_char in "a1.")
    ]
    return "".join(whitespace + [char for char in _PUNCTUATION if ends_word("a", char)])
