"""Build packed training sequences from documents: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``documents``
and ``labels`` tables, and processes the full output of the previous stage. All stages but the last
return unmodified rows of ``docs`` and preserve its schema. Every stage treats null text as empty,
never truncates text, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewright.cluster import materialize, start_session
from tablewright.llm import jobs
from tablewright.llm.exact_dedup import drop_exact_duplicates
from tablewright.llm.near_dedup import drop_near_duplicates


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels. Without labels, keep all rows."""
    return jobs.train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id (nulls last)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights. Null counts as a source."""
    return jobs.build_standard_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Repeated documents are packed once per row."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result before the next stage."""
    return _apply_stages(STAGES, spark, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, output_path: str) -> None:
    """Like :func:`run_pipeline`, but write sequences with token ids to a new ``output_path``."""
    jobs.build_training_sequences(
        _apply_stages(STAGES[:-1], spark, sf_dir)
    ).write.parquet(output_path)


def _apply_stages(
    stages: list[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack documents."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the training sequences")
    parser.add_argument(
        "--plan",
        action="store_true",
        help="write each piece's place and checksum, without ids",
    )
    args = parser.parse_args()
    spark = start_session("corpus-pipeline")
    if args.plan:
        run_pipeline(spark, args.data_dir).write.parquet(args.output)
    else:
        write_sequences(spark, args.data_dir, args.output)


if __name__ == "__main__":
    main()
