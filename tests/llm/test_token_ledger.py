from collections import Counter
from dataclasses import replace

import pytest

from tablewright.cluster import Folder
from tablewright.llm.token_ledger import TokenLedger
from tests.llm.corpus import documents, edge_case_rows
from tests.support import to_multiset, frame, work_done


@pytest.fixture
def recount(plain_ids):
    def compute_expected_totals(rows, version):
        doc_counts, token_counts = Counter(), Counter()
        for _, text, lang, source in rows:
            doc_counts[source, lang] += 1
            token_counts[source, lang] += len(plain_ids(text))
        return to_multiset(
            (*key, version, doc_counts[key], token_counts[key]) for key in doc_counts
        )

    return compute_expected_totals


def test_totals_match_recount_after_each_change_type(
    spark, tmp_path, vocabulary, recount
):
    def commit(batch_id, rows, vocabulary, deleted=()):
        ledger = TokenLedger(spark, f"{tmp_path}/ledger")
        deleted_df = frame(spark, "doc_id int", *zip(deleted))
        assert ledger.commit(batch_id, documents(spark, rows), vocabulary, deleted_df)
        return to_multiset(ledger.totals())

    old_version = vocabulary.version
    new_vocabulary = replace(vocabulary, version="newer")
    assert commit(0, [], vocabulary) == to_multiset([])
    assert commit(1, edge_case_rows(), vocabulary) == recount(
        edge_case_rows(), old_version
    )

    upserts = [
        (3, "Moved and shortened.", "fr", None),
        (99, "New.", "en", "web"),
        (None, "x", "", ""),
    ]
    rows = [row for row in edge_case_rows() if row[0] not in (3, 12, 20)] + upserts
    assert commit(
        9, upserts, vocabulary, deleted=[12, 20, 20, 99, 404, None]
    ) == recount(rows, old_version)
    assert commit(10, rows, new_vocabulary) == recount(rows, old_version) + recount(
        rows, "newer"
    )

    rows = [row for row in rows if row[0] != 14]
    assert commit(11, [], new_vocabulary, deleted=[14]) == recount(
        rows, old_version
    ) + recount(rows, "newer")


def test_inserts_do_not_shuffle_existing_entries(
    spark, tmp_path, vocabulary, as_if_large
):
    rows = [(doc_id, "Some words.", "en", "web") for doc_id in range(3005)]
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit(1, documents(spark, rows[:3000]), vocabulary)
    with work_done(spark) as metrics:
        ledger.commit(2, documents(spark, rows[3000:]), vocabulary)
    assert metrics.shuffled < 50 and ledger.totals().first().n_docs == len(rows)


def test_batches_after_balance_snapshot_do_not_read_earlier_entries(
    spark, tmp_path, vocabulary, recount
):
    def commit(batch_id, doc_ids):
        rows = {
            i: (i, "word " * (i + batch_id), "en", f"source {batch_id}")
            for i in doc_ids
        }
        latest_rows.update(rows)
        ledger.commit(batch_id, documents(spark, rows.values()), vocabulary)
        assert to_multiset(ledger.totals()) == recount(
            latest_rows.values(), vocabulary.version
        )

    ledger = TokenLedger(spark, str(tmp_path), balance_every=2)
    latest_rows = {}
    commit(1, [1, 2, 3])
    commit(2, [2, 4])
    # Corrupt the existing entry files so that any later batch that reads them fails.
    for entry_file in tmp_path.glob("batch-*/entries/*.parquet"):
        entry_file.write_bytes(b"unreadable")
    commit(3, [1, 2, 5])
    commit(4, [1, 4])


def test_commit_is_idempotent_across_retries(
    spark, tmp_path, monkeypatch, vocabulary, recount
):
    def fail_move(*_):
        raise OSError("stopped before the commit")

    rows = [(None, "Counted once.", "en", "web")]
    ledger = TokenLedger(spark, str(tmp_path))
    docs_df = documents(spark, rows)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", fail_move)
        ledger.commit(5, docs_df, vocabulary)
    assert ledger.totals().isEmpty()

    assert [ledger.commit(5, docs_df, vocabulary) for _ in range(2)] == [True, False]
    assert to_multiset(ledger.totals()) == recount(rows, vocabulary.version)
    with pytest.raises(ValueError, match="older"):
        ledger.commit(4, docs_df, vocabulary)
