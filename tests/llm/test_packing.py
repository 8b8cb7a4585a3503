import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import jobs
from tablewright.llm.bins import best_fit_decreasing, lower_bound
from tablewright.llm.packing import tokenize_and_split, pack
from tests.llm.corpus import documents, edge_case_rows
from tests.support import to_multiset, frame


def optimal_bin_count(lengths, capacity, free_space=()):
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    candidates = [
        (*free_space[:i], free - first, *free_space[i + 1 :])
        for i, free in enumerate(free_space)
    ]
    feasible = [state for state in candidates if min(state) >= 0] + [
        (*free_space, capacity - first)
    ]
    return min(optimal_bin_count(rest, capacity, state) for state in feasible)


def validate_and_count_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(sequences)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.integers(1, 30).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n), max_size=7))
    )
)
def test_lower_bound_is_valid_and_items_use_best_fit_bin(case):
    capacity, lengths = case
    items = np.array(lengths, np.int64)
    assert (
        sum(lengths) / capacity
        <= lower_bound(items, capacity)
        <= optimal_bin_count(lengths, capacity)
    )

    bin_loads, expected = [], []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        bin_loads = [*bin_loads, best_load + length]
        if best_load:
            bin_loads.remove(best_load)
        expected.append((length, best_load))
    assert to_multiset(
        zip(lengths, best_fit_decreasing(items, capacity)[1].tolist())
    ) == to_multiset(expected)


@pytest.mark.parametrize("lengths, bins", [([34] * 12, 6), ([60] * 4 + [45] * 4, 6)])
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert lower_bound(np.array(lengths), 100) == bins > -(-sum(lengths) // 100)


def test_repacks_only_partitions_above_lower_bound_and_reduces_sequence_count(spark):
    rng = random.Random(0)
    pieces_df = frame(
        spark,
        "row int, length int, offset int",
        *((0, rng.randint(20, 70), 9) for _ in range(3000)),
    )
    packing = pack(pieces_df, 100, partition_pieces=60)
    certificates = packing.certificates.collect()
    first_round = [row for row in certificates if row.exchange == 0]
    second_round = [row for row in certificates if row.exchange == 1]
    num_saved = sum(row.saved for row in certificates if row.exchange > 0)

    assert all(row.sequences >= row.lower_bound for row in certificates)
    num_repackable = sum(
        row.sequences for row in first_round if row.sequences > row.lower_bound
    )
    assert sum(row.sequences + row.saved for row in second_round) <= num_repackable
    assert to_multiset(packing.pieces.select("row", "length")) == to_multiset(
        pieces_df.drop("offset")
    )
    num_sequences = validate_and_count_sequences(packing.pieces.collect(), 100)
    assert (
        num_saved > 0
        and num_sequences == sum(row.sequences for row in first_round) - num_saved
    )


@pytest.mark.parametrize("length", [0, 101, None])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 100"):
        pack(frame(spark, "length int", (5,), (length,)), 100)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_packed_sequences_preserve_all_token_ids(spark, vocabulary, plain_ids, rows):
    packing = pack(
        tokenize_and_split(documents(spark, rows), vocabulary, 512, end_id=0), 512
    )
    pieces = packing.pieces.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.sequences().collect()
    }
    actual = (
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length].tolist(),
        )
        for row in pieces
    )
    expected = (
        (doc_id, start // 512, start, token_ids[start : start + 512])
        for doc_id, token_ids in ((row[0], [*plain_ids(row[1]), 0]) for row in rows)
        for start in range(0, len(token_ids), 512)
    )
    assert to_multiset(actual) == to_multiset(expected)
    assert validate_and_count_sequences(pieces, 512) == len(sequences)


def test_packing_job_is_within_one_sequence_of_lower_bound(spark, corpus_dir):
    pieces = jobs.sequence_packing(spark, corpus_dir).collect()
    bound = lower_bound(np.array([piece.length for piece in pieces]), 2048)
    assert validate_and_count_sequences(pieces, 2048) <= bound + 1
