"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus are repeats, so texts are split on whitespace, each distinct fragment is
tokenized once per worker and cached, and ids are gathered without a Python loop.
"""

from __future__ import annotations

import hashlib
import os
import re
import string
import struct
import zlib
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tablewright.llm.tasks import (
    to_binary_array,
    get_worker_cached,
    to_bytes_and_offsets,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_TYPE = np.dtype("<u4")

MAX_REMEMBERED = 600_000
MAX_CACHED_FRAGMENT_BYTES = 48

_BYTES = np.arange(256)
_IS_WHITESPACE = np.isin(_BYTES, list(b" \t\n\r"))
_IS_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?#$%&*"))
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
# In UTF-8, no whitespace starts with one of these bytes, and no combining mark starts with a byte
# below _FIRST_MARK_BYTE.
_IS_NON_WHITESPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_FIRST_MARK_BYTE = 0xCC
_PLAIN_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïñòóôõöøùúûü"
_PLAIN_WORD = re.compile(f" ?[{_PLAIN_LETTERS}]+")
_PROBE_TEXT = (
    f" It's 10 o'clock,  isn't\tit? {_PLAIN_LETTERS}\nΟΔΟΣ J\u030c"
    "\r\n\r\nOf the (a)  b.\n\n  c.com etc... \n"
)


def vocabulary_path(file_name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer JSON file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR]) / file_name


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with tasks so that executors need no copy of the file.

    Attributes:
        version: The file name and a hash of its content.
    """

    version: str
    definition: bytes = field(repr=False, compare=False)

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> Vocabulary:
        path = vocabulary_path(file_name, folder)
        content = path.read_bytes()
        version = f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        return cls(version, zlib.compress(content, 1))

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts and each text's offsets into them.

        The only special token added is ``end_id``, after every text. Texts must not be null.
        """
        ids, offsets = get_worker_cached(_CachingEncoder, self).encode(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _CachingEncoder:
    """A tokenizer with a bounded cache of encoded fragments."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(zlib.decompress(vocabulary.definition))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._model, self._spelling = self._tokenizer.model, _spelling(self._tokenizer)

        # Enable an optimization only if it leaves the probe text's ids unchanged. A tokenizer that
        # merges across whitespace, or marks the start of a text, receives unsplit texts.
        expected = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._shortcuts: set[str] = set()
        for optimization in ("cut", "fold", "respell"):
            self._shortcuts.add(optimization)
            if not np.array_equal(self.encode(pa.array([_PROBE_TEXT]))[0], expected):
                self._shortcuts.remove(optimization)
            self._known.clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes_and_offsets(texts)
        fragment_offsets = (
            _fragment_bounds(data, text_offsets)
            if "cut" in self._shortcuts
            else text_offsets
        )
        data = _lowercase_initials(data) if "fold" in self._shortcuts else data
        fragments = to_binary_array(data, fragment_offsets).dictionary_encode()
        distinct = fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._ids_of(distinct), pa.large_binary())
        ids, id_offsets = to_bytes_and_offsets(encoded.take(fragments.indices))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(fragment_offsets, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def _ids_of(self, fragments: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, fragments))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        # Frequent fragments appear early, so evict from a full cache only when its hit rate drops.
        if (
            len(self._known) >= MAX_REMEMBERED
            and len(cache_misses) > len(fragments) / 2
        ):
            self._known = {
                text: ids for text, ids in zip(fragments, encoded) if ids is not None
            }
        for index in cache_misses:
            fragment = fragments[index]
            ids = self._tokenize(fragment.decode())
            encoded[index] = struct.pack(f"<{len(ids)}I", *ids)
            if (
                len(self._known) < MAX_REMEMBERED
                and len(fragment) <= MAX_CACHED_FRAGMENT_BYTES
            ):
                self._known[fragment] = encoded[index]
        return encoded

    def _tokenize(self, text: str) -> list[int]:
        # Plain words can skip normalization and pre-tokenization, which dominate the runtime.
        if (
            "respell" in self._shortcuts
            and self._spelling
            and _PLAIN_WORD.fullmatch(text)
        ):
            return [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from plain-word characters to their pre-tokenized form.

    The table is empty if there is no pre-tokenizer or a plain word could contain an added token.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.pre_tokenizer or any(
        _PLAIN_WORD.fullmatch(f"{t.content}a") for t in added_tokens
    ):
        return {}

    def pre_tokenize(text: str) -> str:
        return "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )

    letter_map = {ord(letter): pre_tokenize(letter) for letter in _PLAIN_LETTERS}
    return letter_map | {ord(" "): pre_tokenize(" a").removesuffix(pre_tokenize("a"))}


def _fragment_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets at which to split texts into fragments.

    Splits fall between a letter and punctuation, and before the last whitespace character preceding
    a word. A space stays attached to that word; any other whitespace becomes its own fragment.
    """
    candidates = np.flatnonzero(data[:-1] < ord("A"))
    whitespace = candidates[
        _IS_WHITESPACE[data[candidates]] & _IS_NON_WHITESPACE[data[candidates + 1]]
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[
        candidates[_IS_PUNCTUATION[data[candidates]] & _IS_LETTER[data[candidates - 1]]]
    ] = True
    is_boundary[whitespace] = True
    is_boundary[whitespace[data[whitespace] != ord(" ")] + 1] = True
    return np.flatnonzero(is_boundary)


def _lowercase_initials(data: np.ndarray) -> np.ndarray:
    """Lowercase each ASCII capital after whitespace, unless a combining mark may follow it."""
    inner = data[1:-1]
    capitals = np.flatnonzero((inner >= ord("A")) & (inner <= ord("Z"))) + 1
    lowercased = data.copy()
    lowercased[
        capitals[
            _IS_WHITESPACE[data[capitals - 1]] & (data[capitals + 1] < _FIRST_MARK_BYTE)
        ]
    ] |= 0x20
    return lowercased
