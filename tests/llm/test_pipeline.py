"""Pipeline tests on a synthetic corpus seeded with toxic and duplicate documents."""

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tablewright.cluster import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, edge_case_rows, random_prose
from tests.support import make_arrow_table, to_multiset

CLEAN_DOCS = [
    (i, random_prose(120, i), "en", f"source {i % 3}") for i in range(100, 250)
]
TOXIC_DOCS = [
    (i, random_prose(120, i) + " nitwit dolt", "en", "source 0")
    for i in range(300, 330)
]
DUPLICATE_DOCS = [
    (400 + i, row[1].replace(" ", "\n"), *row[2:])
    for i, row in enumerate(CLEAN_DOCS[:9])
]
NEAR_DUPLICATE_DOCS = [
    (500 + i, row[1] + " The end.", *row[2:]) for i, row in enumerate(CLEAN_DOCS[:9])
]


@pytest.fixture
def folder(tmp_path):
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS]
    pq.write_table(
        make_arrow_table("doc_id long, toxic int", labels), tmp_path / "labels.parquet"
    )
    return tmp_path


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs_df = documents(
        spark,
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + NEAR_DUPLICATE_DOCS
        + edge_case_rows(),
    )
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(folder))))
    *stage_dfs, packed_df = results
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        to_multiset(df.select("doc_id")) for df in stage_dfs
    )

    assert all(df.columns == docs_df.columns for df in stage_dfs)
    assert raw - non_toxic == to_multiset(row[:1] for row in TOXIC_DOCS)
    assert non_toxic - exact_deduped == to_multiset(
        [*(row[:1] for row in DUPLICATE_DOCS), (7,), (None,), (11,), (20,)]
    )
    assert exact_deduped - near_deduped == to_multiset(
        [*(row[:1] for row in NEAR_DUPLICATE_DOCS), (12,), (2**62,)]
    )
    assert (
        set(mixed) < set(near_deduped)
        and max(mixed[key] / near_deduped[key] for key in mixed) == 3
    )
    assert to_multiset(packed_df.filter("piece = 0").select("doc_id")) == mixed


def test_written_sequences_contain_token_ids_of_retained_documents(
    spark, folder, plain_ids
):
    rows = [
        (*row[:3], "one source") for row in CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), folder / "documents.parquet"
    )
    corpus_pipeline.write_sequences(spark, str(folder), str(folder / "sequences"))

    actual = []
    for sequence in pq.read_table(folder / "sequences").to_pylist():
        token_ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(token_ids) <= 2048
        actual += zip(
            sequence["doc_ids"],
            map(tuple, np.split(token_ids, sequence["offsets"][1:])),
        )
    assert to_multiset(actual) == to_multiset(
        (row[0], [*plain_ids(row[1]), 0]) for row in CLEAN_DOCS
    )


def test_empty_input_produces_no_sequences(spark, folder):
    pq.write_table(make_arrow_table(DOCUMENTS_SCHEMA, []), folder / "documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(folder)).isEmpty()
