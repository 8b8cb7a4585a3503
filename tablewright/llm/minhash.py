"""Weighted word shingles, ProbMinHash signatures (Ertl, 2020) and exact similarity.

Each text is modelled as a probability distribution over its shingles. The probability that two
signatures match in a given register equals the texts' *probability Jaccard similarity*, which
reduces to ordinary Jaccard similarity when no shingle is repeated.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tablewright.llm.tasks import TokenizedWords, lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Compute signatures in small batches so that shingles and registers stay in the CPU cache.
_TEXT_BATCH_SIZE = 64
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ShingleProfiles:
    """The distinct shingle hashes of a batch of texts, sorted within each text.

    Attributes:
        masses: Shingle weights, normalized per text. A shingle that occurs n times has raw weight
            1 + ln n, so a repeated line counts for more without dominating the text.
        bounds: The start offset of each text's shingles, followed by the final end offset.
    """

    shingles: np.ndarray
    masses: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleProfiles:
        """Build profiles from lower-cased words, padding short or empty texts to one shingle."""
        words = TokenizedWords.of(texts)
        encoded = map(str.encode, words.distinct)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)[
            words.codes
        ]
        padding = np.maximum(shingle_words - np.diff(words.bounds), 0)
        hashes = np.insert(hashes, np.repeat(words.bounds[1:], padding), 0)
        ends = words.bounds[1:] + np.cumsum(padding)

        window_hashes = hashes.copy()
        for shift in range(1, shingle_words):
            window_hashes *= _SPLITMIX_GAMMA
            window_hashes[:-shift] += hashes[shift:]
        shingles = _mix64(
            np.delete(window_hashes, ends[:, None] - np.arange(1, shingle_words))
        )
        offsets = lengths_to_offsets(
            np.diff(words.bounds) + padding - shingle_words + 1
        )
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()

        is_run_start = np.append(True, shingles[1:] != shingles[:-1])
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        weights = 1 + np.log(np.diff(run_starts, append=len(shingles)))
        offsets = np.searchsorted(run_starts, offsets)
        totals = np.repeat(np.add.reduceat(weights, offsets[:-1]), np.diff(offsets))
        return cls(shingles[run_starts], weights / totals, offsets)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def between(self, start: int, stop: int) -> ShingleProfiles:
        offsets = self.bounds[start : stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return ShingleProfiles(
            self.shingles[entries], self.masses[entries], offsets - offsets[0]
        )

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per text. Texts with similarity 1 have the same digest."""
        return [
            xxhash.xxh3_128_digest(
                self.shingles[span].tobytes() + self.masses[span].tobytes()
            )
            for span in map(slice, self.bounds[:-1], self.bounds[1:])
        ]

    def signatures(self, num_registers: int) -> np.ndarray:
        """Compute each text's ProbMinHash signature: the earliest-arriving shingle per register."""
        starts = range(0, len(self), _TEXT_BATCH_SIZE)
        batches = (self.between(start, start + _TEXT_BATCH_SIZE) for start in starts)
        return np.concatenate(
            [_sample_first_arrivals(batch, num_registers) for batch in batches]
        )

    def similarity(self, left_idx: int, right_idx: int) -> float:
        """Compute the exact probability Jaccard similarity of the texts at two indices.

        This is the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i). Sorting by
        x / y splits each inner sum into two cumulative sums.
        """
        left = self.between(left_idx, left_idx + 1)
        right = self.between(right_idx, right_idx + 1)
        positions = np.searchsorted(right.shingles[:-1], left.shingles)
        is_shared = right.shingles[positions] == left.shingles
        x = left.masses[is_shared]
        y = right.masses[positions[is_shared]]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sum = 1 - np.cumsum(x)
        y_prefix_sum = 1 - y.sum() + np.cumsum(y)
        return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute an LSH key per text and band. Signatures that match in a band share its key."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for registers in signatures.reshape(len(signatures), num_bands, -1).transpose(
        2, 0, 1
    ):
        keys = _mix64(keys * _SPLITMIX_GAMMA + registers)
    return keys.view(np.int64)


def compute_similarity_bounds(
    left: ShingleProfiles, right: ShingleProfiles
) -> np.ndarray:
    """Compute an upper bound on the similarity of every pair of left and right texts.

    The bound is 1 / (1/a + 1/b - 1), where a and b are the two texts' total masses on their shared
    shingles. It is exact when the weights are equal.
    """
    shared = np.intersect1d(left.shingles, right.shingles)
    entries = [
        _get_shared_shingle_entries(profiles, shared) for profiles in (left, right)
    ]
    a, b = np.zeros((2, len(left), len(right)))
    for start in range(0, len(shared), _SHINGLE_BATCH_SIZE):
        width = min(_SHINGLE_BATCH_SIZE, len(shared) - start)
        x = np.zeros((len(left), width))
        y = np.zeros((len(right), width))
        for matrix, (columns, text_indices, masses) in zip((x, y), entries):
            batch = slice(*np.searchsorted(columns, [start, start + width]))
            matrix[text_indices[batch], columns[batch] - start] = masses[batch]
        a += x @ np.sign(y).T
        b += np.sign(x) @ y.T
    return np.divide(a * b, a + b - a * b, out=np.zeros_like(a), where=a > 0)


def _get_shared_shingle_entries(
    profiles: ShingleProfiles, shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index in ``shared``, text index and mass of matching entries, in shingle order."""
    matches = np.flatnonzero(np.isin(profiles.shingles, shared))
    matches = matches[np.argsort(profiles.shingles[matches])]
    columns = np.searchsorted(shared, profiles.shingles[matches])
    return columns, profiles.owners()[matches], profiles.masses[matches]


def _sample_first_arrivals(profiles: ShingleProfiles, num_registers: int) -> np.ndarray:
    """Simulate a Poisson process per shingle and return the first shingle to hit each register.

    Arrivals hit random registers at a rate equal to the shingle's mass. The seed depends only on
    the shingle, so all texts share the same process up to a time scale. A shingle is dropped once
    its arrival time exceeds that of every register of its text, which takes one arrival in a long
    text. The remaining shingles are sampled in progressively larger batches.
    """
    min_times = np.full(len(profiles) * num_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    shingles = profiles.shingles
    masses = profiles.masses
    text_indices = profiles.owners()
    last_arrivals = np.zeros(len(shingles))
    num_draws = 0
    while len(shingles):
        counters = np.arange(
            num_draws, num_draws + max(num_draws // 2, 1), dtype=np.uint64
        )
        bits = _mix64(shingles + (counters[:, None] + 1) * _SPLITMIX_GAMMA)
        intervals = -np.log(((bits >> 32).view(np.int64) + 0.5) / 2**32)
        arrivals = last_arrivals + np.cumsum(intervals, axis=0) / masses
        slots = text_indices * num_registers + (
            (bits & 0xFFFFFFFF) * num_registers >> 32
        ).view(np.int64)

        np.minimum.at(min_times, slots.ravel(), arrivals.ravel())
        draw_idx, shingle_idx = np.nonzero(arrivals == min_times[slots])
        signatures[slots[draw_idx, shingle_idx]] = shingles[shingle_idx]

        cutoffs = min_times.reshape(-1, num_registers).max(axis=1)
        active = np.flatnonzero(arrivals[-1] < cutoffs[text_indices])
        shingles = shingles[active]
        masses = masses[active]
        text_indices = text_indices[active]
        last_arrivals = arrivals[-1, active]
        num_draws = num_draws + len(counters)
    return signatures.reshape(-1, num_registers)


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
