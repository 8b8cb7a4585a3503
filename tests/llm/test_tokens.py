"""Tests for tokenization, Simple-8b encoding and token files."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tablewright.llm import jobs, simple8b, tasks, tokens
from tablewright.llm.token_files import read_token_files, write_token_files
from tablewright.llm.tokens import Vocabulary, vocabulary_path
from tests.llm.corpus import documents, null_last, edge_case_rows, random_prose
from tests.support import to_multiset

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85  　.,!*'sAJ9éΣİ́̌😀",
    *("'ll", " The", "<|endoftext|>", "<|Endoftext|>"),
]


def assert_encoding_matches_tokenizer(vocabulary, tokenizer, texts):
    ids, offsets = vocabulary.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_fragment_encoding_matches_tokenizer(file):
    vocabulary = Vocabulary.load(file)
    tokenizer = Tokenizer.from_file(str(vocabulary_path(file)))

    @settings(max_examples=400, deadline=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def check(texts):
        assert_encoding_matches_tokenizer(vocabulary, tokenizer, texts)

    check()


def test_tokenizer_with_prepend_normalizer_encodes_whole_texts(tmp_path):
    tokenizer = Tokenizer.from_file(str(vocabulary_path("byte_bpe_50k.json")))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(str(tmp_path / "marking.json"))
    assert_encoding_matches_tokenizer(
        Vocabulary.load("marking.json", tmp_path), tokenizer, ["A b. C\nd", ""]
    )


def test_full_cache_does_not_change_token_ids(monkeypatch, vocabulary, plain_ids):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED", 10)
    for text in (random_prose(2000, 1), random_prose(2000, 2), random_prose(2000, 1)):
        assert vocabulary.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_slices_are_bounded_and_cover_all_texts(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 4)
    texts = pa.array(["ab", None, "cd", "too long", "", "e"])
    assert [(span.start, span.stop) for span in tasks.slice_bounds(texts)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


token_runs = st.tuples(
    st.integers(0, 9) | st.integers(0, 2**32 - 1), st.sampled_from([1, 1, 2, 3, 70])
)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(token_runs), st.sampled_from([1, 7, 64, 1024]), st.data())
def test_simple8b_round_trips_any_range(runs, block_size, data):
    ids = [value for value, count in runs for _ in range(count)]
    frame = simple8b.encode(np.array(ids, np.uint32), block_size)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert simple8b.decode(frame).tolist() == ids
    assert simple8b.decode(frame, start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize(
    "ids, most_bytes_per_id",
    [
        (np.random.default_rng(0).zipf(1.3, 200_000) % 50_000, 1.9),
        (np.full(200_000, 49_000), 0.16),
        (np.arange(200_000), 4.1),
    ],
    ids=["skewed", "constant", "all_escaped"],
)
def test_simple8b_meets_compression_targets(ids, most_bytes_per_id):
    frame = simple8b.encode(ids.astype(np.uint32))
    assert np.array_equal(simple8b.decode(frame), ids)
    assert len(frame) / len(ids) < most_bytes_per_id


def test_simple8b_detects_corrupted_frames():
    frame = simple8b.encode(np.arange(9, dtype=np.uint32))
    simple8b.verify(frame)
    for corrupted in (frame[:-1], frame[:-1] + b"x", b""):
        with pytest.raises(ValueError, match="intact"):
            simple8b.verify(corrupted)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_token_files_round_trip_in_order(
    spark, tmp_path, as_if_large, vocabulary, plain_ids, rows
):
    write_token_files(documents(spark, rows), str(tmp_path), vocabulary, end_id=1)
    results = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    sorted_doc_ids = sorted((row[0] for row in rows), key=null_last)

    actual = ((row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in results)
    assert to_multiset(actual) == to_multiset(
        (row[0], [*plain_ids(row[1]), 1]) for row in rows
    )
    assert [row.doc_id for row in results] == sorted_doc_ids
    assert [row.start for row in results] == [
        0,
        *accumulate(row.n_tokens for row in results),
    ][:-1]
    shards = (pq.read_table(file) for file in sorted(tmp_path.glob("frames/*.parquet")))
    assert (
        sum((sum(shard["doc_ids"].to_pylist(), []) for shard in shards), [])
        == sorted_doc_ids
    )


def test_token_files_job_reports_offset_and_checksum_per_document(
    spark, corpus_dir, plain_ids
):
    expected, offset = [], 0
    for row in (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = [*plain_ids(row["text"]), 1]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((row["doc_id"], offset, len(ids), checksum))
        offset += len(ids)
    assert to_multiset(jobs.token_files(spark, corpus_dir)) == to_multiset(expected)
