"""Parse plain-text transcripts into turns and render them in a canonical chat format.

A hidden Markov model (HMM) labels a transcript line by line. Each state encodes a role and whether
the line starts or continues that role's turn. Observations are the features from
:mod:`~tablewright.llm.transcripts`, so quoted markers and unmarked turns are resolved from context.
Viterbi decoding finds the most likely state sequence. Parsing and rendering run in a single pass
without a shuffle.

Transcripts are never truncated. Null, empty or blank transcripts have no turns and render as an
empty string. Each input row, including duplicates, produces one output row, and ties are broken in
``ROLES`` order. Other columns pass through unless an output column of the same name replaces them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.documents import sanitized_text
from tablewright.llm.tasks import (
    lengths_to_offsets,
    map_batches,
    ship_library,
    slice_text_batches,
)
from tablewright.llm.transcripts import FEATURES, ROLES, Line, describe

# ChatML delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Turn-start states are indexed by role, followed by the continuation states in the same order.
_TURN_START_STATES = np.arange(len(ROLES))
_CONTINUATION_STATES = _TURN_START_STATES + len(ROLES)
_NUM_STATES = 2 * len(ROLES)
_INITIAL_STATE = _NUM_STATES
# The count matrix has one column per next state, followed by one per value of each feature.
_SECTION_OFFSETS = lengths_to_offsets(
    np.array([_NUM_STATES, *map(len, FEATURES.values())])
)
_COUNTS_SHAPE = (_NUM_STATES + 1, _SECTION_OFFSETS[-1])

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "content": pa.string()}))


@dataclass(frozen=True)
class TranscriptModel:
    """Hidden Markov model that segments transcripts into turns.

    Attributes:
        counts: Transition and emission counts, with one row per state and a final row for the
            initial state.
    """

    counts: np.ndarray

    @classmethod
    def untrained(cls) -> TranscriptModel:
        """Return a model with only the priors: markers are mostly reliable and roles alternate."""
        return cls(_build_prior_counts())

    @classmethod
    def fit(cls, examples: DataFrame) -> TranscriptModel:
        """Fit a model by adding the counts from labelled examples to the prior counts.

        Each example has ``text`` and ``openers``, which holds one label per line: the role whose
        turn starts on that line, or null. Examples are skipped if their labels do not align with
        their lines or contain unknown roles.
        """
        df = examples.select(sanitized_text(), "openers")
        totals = (
            map_batches(df, _count_transitions_and_emissions, "cell long, n double")
            .groupBy("cell")
            .sum("n")
        )
        counts = _build_prior_counts()
        for cell, total in totals.collect():
            counts.flat[cell] += total
        return cls(counts)

    def parse(
        self, transcripts: DataFrame, first_role: Column | None = None
    ) -> DataFrame:
        """Parse ``text`` into ``turns``, an array of structs with ``role`` and ``content``.

        Args:
            first_role: Role of the first turn, for text that starts mid-conversation. If it is not
                in ``ROLES``, the text is parsed as the start of a conversation.
        """
        ship_library(transcripts.sparkSession)
        log_probs = self.log_probabilities()

        @F.arrow_udf("array<struct<role: string, content: string>>")
        def parse_turns(texts: pa.Array, roles: pa.Array) -> pa.Array:
            rows = zip(texts, roles.to_pylist())
            return pa.array(
                [_decode_turns(text.as_py(), log_probs, role) for text, role in rows],
                _TURNS_TYPE,
            )

        roles = F.lit(first_role).cast("string")
        return transcripts.withColumn("turns", parse_turns(sanitized_text(), roles))

    def log_probabilities(self) -> np.ndarray:
        totals = np.add.reduceat(self.counts, _SECTION_OFFSETS[:-1], axis=1)
        with np.errstate(divide="ignore"):
            return np.log(
                self.counts / np.repeat(totals, np.diff(_SECTION_OFFSETS), axis=1)
            )


def render_chatml(chats: DataFrame) -> DataFrame:
    """Render ``turns`` as ChatML in ``text``, escaping embedded delimiters with a space."""

    def render_turn(turn):
        content = F.regexp_replace(
            turn["content"], r"<\|(?=im_(?:start|end)\|>)", "< |"
        )
        parts = (
            F.lit(TURN_START),
            turn["role"],
            F.lit("\n"),
            content,
            F.lit(f"{TURN_END}\n"),
        )
        return F.concat_ws("", *parts)

    return chats.withColumn("text", F.concat_ws("", F.transform("turns", render_turn)))


def viterbi(
    initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Return the most likely state sequence. All inputs are log probabilities."""
    scores = initial + emissions[0]
    backpointers = np.zeros(emissions.shape, np.int8)
    for step in range(1, len(emissions)):
        paths = scores[:, None] + transitions
        backpointers[step], scores = (
            paths.argmax(axis=0),
            paths.max(axis=0) + emissions[step],
        )
    states = [int(scores.argmax())]
    for predecessors in backpointers[:0:-1].tolist():
        states.append(predecessors[states[-1]])
    return states[::-1]


def _decode_turns(
    text: str, log_probs: np.ndarray, first_role: str | None
) -> list[tuple[str, str]]:
    lines = _split_lines(text)
    observations = describe(lines)
    if not observations:
        return []
    emissions = (
        log_probs[:_NUM_STATES, _get_feature_indices(observations)].sum(axis=2).T
    )
    initial = log_probs[_INITIAL_STATE, :_NUM_STATES]
    if first_role in ROLES:
        initial = np.where(
            np.arange(_NUM_STATES) == ROLES.index(first_role), 0, -np.inf
        )
    states = viterbi(initial, log_probs[:_NUM_STATES, :_NUM_STATES], emissions)
    turn_starts = [
        (line, ROLES[state])
        for line, state in zip(observations, states)
        if state < len(ROLES)
    ]
    turn_ends = [line.number for line, _ in turn_starts[1:]] + [len(lines)]
    return [
        (role, "\n".join(lines[line.number : end])[line.marker_length :].strip())
        for (line, role), end in zip(turn_starts, turn_ends)
    ]


def _count_transitions_and_emissions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_COUNTS_SHAPE)
    for batch in slice_text_batches(batches):
        for text, labels in zip(
            batch["text"].to_pylist(), batch["openers"].to_pylist()
        ):
            lines = _split_lines(text)
            observations = describe(lines)
            if states := _label_states(observations, labels or [], len(lines)):
                np.add.at(counts, ([_INITIAL_STATE, *states[:-1]], states), 1)
                np.add.at(
                    counts,
                    (np.array(states)[:, None], _get_feature_indices(observations)),
                    1,
                )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})


def _label_states(
    observations: list[Line], labels: list[str | None], n_lines: int
) -> list[int]:
    if len(labels) != n_lines:
        return []
    states: list[int] = []
    for line in observations:
        role = labels[line.number]
        if role in ROLES:
            states.append(ROLES.index(role))
        elif role is None and states:
            states.append(_CONTINUATION_STATES[states[-1] % len(ROLES)])
        else:
            return []
    return states


def _split_lines(text: str) -> list[str]:
    return text.replace("\r\n", "\n").split("\n")


def _get_feature_indices(observations: list[Line]) -> np.ndarray:
    return np.array([line.features for line in observations]) + _SECTION_OFFSETS[1:-1]


def _build_prior_counts() -> np.ndarray:
    system, user, assistant, tool = _TURN_START_STATES
    counts = np.full(_COUNTS_SHAPE, 0.02)

    def column_index(feature: str, value: str) -> int:
        return _SECTION_OFFSETS[1 + list(FEATURES).index(feature)] + FEATURES[
            feature
        ].index(value)

    # A continuation state is only reachable from a state of the same role.
    counts[:, _TURN_START_STATES], counts[:, _CONTINUATION_STATES] = 0.2, 0
    counts[_INITIAL_STATE, [system, user]] = 4, 8
    for states in (_TURN_START_STATES, _CONTINUATION_STATES):
        counts[states, _CONTINUATION_STATES] = 10
        for role, next_role in pairwise([system, user, assistant, user]):
            counts[states[role], next_role] = 10
        counts[states[[assistant, tool]], [tool, assistant]] = 1, 10

    counts[_TURN_START_STATES, [column_index("cue", role) for role in ROLES]] = 20
    counts[
        [user, assistant],
        [column_index("cue", "first speaker"), column_index("cue", "second speaker")],
    ] = 5
    counts[[system, user, assistant], column_index("cue", "paragraph")] = 2, 5, 5
    counts[system, column_index("cue", "text")] = 1
    for value, start_count, continuation_count in (
        ("usual", 10, 10),
        ("set off", 10, 1),
        ("cramped", 0.02, 10),
    ):
        counts[_TURN_START_STATES, column_index("spacing", value)] = start_count
        counts[_CONTINUATION_STATES, column_index("spacing", value)] = (
            continuation_count
        )
    cue_counts = {
        "text": 20,
        "code": 3,
        "stray marker": 2,
        "paragraph": 1,
    } | dict.fromkeys(ROLES, 0.1)
    for value, count in cue_counts.items():
        counts[_CONTINUATION_STATES, column_index("cue", value)] = count
    counts[:, column_index("ending", FEATURES["ending"][0]) :] = 5
    return counts
