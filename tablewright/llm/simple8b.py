"""Encode frames of token ids with Simple-8b, a word-aligned codec (Anh and Moffat, 2010).

The top four bits of each 64-bit word select how many values are packed into the other sixty. Small
values pack tighter, so recurring ids are dictionary-encoded in descending order of frequency, with
codes starting at 1. Code 0 is the escape: rare ids are stored uncompressed in a separate section so
they do not increase the bit width of adjacent values. Words never span blocks, and a directory
stores each block's offsets, so any range can be decoded without reading the preceding blocks.

Frame layout (little-endian):

==========  =================================================================================
header      ``S8B1``; CRC-32 of the rest of the frame; counts of ids, ids per block, blocks,
            words, dictionary entries and escapes, 32 bits each
words       64 bits each, with the first value in the lowest bits
directory   word and escape offsets for each block and for the end, 32 bits each
dictionary  32 bits per id
escapes     32 bits per id
==========  =================================================================================
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa

from tablewright.llm.tasks import lengths_to_offsets

BLOCK_IDS = 1024

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)

_MAGIC = b"S8B1"
_PREFIX = struct.Struct("<4sI")
_SIZES = struct.Struct("<6I")
_ESCAPE = 0
_MIN_DICTIONARY_FREQUENCY = 3
_SELECTOR_SHIFT = np.uint64(60)
_MASKS = (np.uint64(1) << WIDTHS) - np.uint64(1)


def encode(ids: np.ndarray, block_size: int = BLOCK_IDS) -> bytes:
    """Encode any number of unsigned 32-bit ids as one frame."""
    dictionary, codes = _dictionary_encode(ids)
    escape_idx = np.flatnonzero(codes == _ESCAPE)
    starts, selectors = _choose_selectors(codes, block_size)
    block_offsets = np.append(np.arange(0, len(ids), block_size), len(ids))
    directory = np.stack(
        [np.searchsorted(idx, block_offsets) for idx in (starts, escape_idx)], axis=1
    )

    sizes = (
        len(ids),
        block_size,
        len(block_offsets) - 1,
        len(starts),
        len(dictionary),
        len(escape_idx),
    )
    sections = (
        part.astype("<u4").tobytes()
        for part in (directory, dictionary, ids[escape_idx])
    )
    body = b"".join(
        [_SIZES.pack(*sizes), _pack(codes, starts, selectors).tobytes(), *sections]
    )
    return _PREFIX.pack(_MAGIC, zlib.crc32(body)) + body


def verify(frame: bytes) -> None:
    """Raise ``ValueError`` if the frame's magic bytes or checksum do not match."""
    checksum = zlib.crc32(memoryview(frame)[_PREFIX.size :])
    if frame[: _PREFIX.size] != _PREFIX.pack(_MAGIC, checksum):
        raise ValueError("this is not an intact frame of token ids")


def decode(frame: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids in ``[start, stop)``, reading only the blocks that contain them."""
    n_ids, block_size, n_blocks, n_words, dict_size, _ = _SIZES.unpack_from(
        frame, _PREFIX.size
    )
    header_size = _PREFIX.size + _SIZES.size
    words = np.frombuffer(frame, "<u8", n_words, header_size)
    sections = np.frombuffer(frame, "<u4", offset=header_size + words.nbytes)
    directory, dictionary, escapes = np.split(
        sections, np.cumsum([2 * (n_blocks + 1), dict_size])
    )

    start, stop, _ = slice(start, stop).indices(n_ids)
    block_start = start // block_size
    block_stop = -(-stop // block_size)
    (word_start, escape_start), (word_stop, escape_stop) = directory.reshape(-1, 2)[
        [block_start, block_stop]
    ]
    codes = _unpack(words[word_start:word_stop])
    ids = np.insert(dictionary, _ESCAPE, 0)[codes]
    ids[codes == _ESCAPE] = escapes[escape_start:escape_stop]
    return ids[start - block_start * block_size : stop - block_start * block_size]


def _dictionary_encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dictionary of recurring ids and the code for each input id."""
    encoded = pa.array(ids, pa.uint32()).dictionary_encode()
    indices = encoded.indices.to_numpy()
    counts = np.bincount(indices)
    frequent_idx = np.argsort(-counts, kind="stable")[
        : np.count_nonzero(counts >= _MIN_DICTIONARY_FREQUENCY)
    ]
    code_lookup = np.full(len(counts), _ESCAPE, np.uint32)
    code_lookup[frequent_idx] = np.arange(1, len(frequent_idx) + 1)
    return encoded.dictionary.to_numpy()[frequent_idx], code_lookup[indices]


def _choose_selectors(
    codes: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index and selector, greedily packing as many values as fit."""
    padding_width = 255
    widths = np.full(
        (-(-len(codes) // block_size), block_size), padding_width, np.uint8
    )
    widths.reshape(-1)[: len(codes)] = np.frexp(codes)[1]

    # If a selector fits at a position, so do all later ones, so counting the fits finds the first.
    best_selectors = np.full(widths.shape, len(COUNTS), np.uint8)
    max_widths, window_size = widths, 1
    for count, width in zip(COUNTS[::-1].tolist(), WIDTHS[::-1].tolist()):
        if count > window_size:
            max_widths = np.maximum(
                max_widths[:, : window_size - count],
                max_widths[:, count - window_size :],
            )
            window_size = count
        best_selectors[:, : max_widths.shape[1]] -= max_widths <= width
    best_selectors = best_selectors.reshape(-1)

    # Each word starts where the previous one ends, so scan sequentially, vectorized across blocks.
    is_start = np.zeros(len(codes), bool)
    positions = np.arange(0, len(codes), block_size)
    block_ends = np.minimum(positions + block_size, len(codes))
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[best_selectors[positions]]
        is_active = positions < block_ends
        positions = positions[is_active]
        block_ends = block_ends[is_active]
    starts = np.flatnonzero(is_start)
    return starts, best_selectors[starts]


def _pack(codes: np.ndarray, starts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    words = selectors.astype("<u8") << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        slots, shifts = _slot_layout(selector)
        words[word_idx] |= np.bitwise_or.reduce(
            codes[starts[word_idx] + slots] << shifts
        )
    return words


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    codes = np.empty(starts[-1], np.int64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        slots, shifts = _slot_layout(selector)
        codes[starts[word_idx] + slots] = (words[word_idx] >> shifts) & _MASKS[selector]
    return codes


def _slot_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a selector's slot indices and their bit offsets within a word, as column vectors."""
    slots = np.arange(COUNTS[selector])[:, None]
    return slots, slots.astype(np.uint64) * WIDTHS[selector]
