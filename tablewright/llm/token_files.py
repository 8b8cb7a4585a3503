"""Read and write a corpus as files of token ids, sorted by ascending ``doc_id``.

Ids are encoded as :mod:`~tablewright.llm.simple8b` frames of about a million ids each. Frames are
stored as rows of uncompressed Parquet files, one file per shard, so that Spark can commit them on
any file system and task retries leave no duplicates. An output folder contains:

``frames``
    ``shard``, ``start`` (token offset within the shard), ``doc_ids``, ``lengths`` and ``frame``.
``shards``
    ``shard``, ``start`` (global token offset), ``n_docs`` and ``n_tokens``. This index is written
    last, so a folder without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm import simple8b
from tablewright.llm.documents import doc_id, sanitized_text
from tablewright.llm.tasks import (
    LARGE_ROW_WRITE_OPTIONS,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
    slice_text_batches,
)
from tablewright.llm.tokens import Vocabulary

_FRAMES_SCHEMA = (
    "shard long, start long, doc_ids array<long>, lengths array<long>, frame binary"
)
_SHARDS_SCHEMA = "shard long, start long, n_docs long, n_tokens long"
_DOCUMENTS_SCHEMA = "shard long, doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, end_id: int
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to a new ``folder``.

    Texts are range-partitioned by ``doc_id`` in one shuffle. A null or empty text yields only
    ``end_id``, and an oversized text gets its own frame. Duplicate rows are all written, ties on
    ``doc_id`` are broken by a hash of the text, and null ids sort last. Other columns are ignored.
    Empty input produces a folder that reads back as empty.
    """
    spark = docs.sparkSession
    sort_keys = (F.col("doc_id").asc_nulls_last(), "tie")
    texts_df = docs.select(doc_id(), sanitized_text()).withColumn(
        "tie", F.xxhash64("text")
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in slice_text_batches(batches):
            ids, doc_offsets = vocabulary.encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "start": [start],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [np.diff(doc_offsets)],
                    "frame": [simple8b.encode(ids)],
                }
            )
            start += len(ids)

    map_batches(sorted_df, encode_frames, _FRAMES_SCHEMA).write.options(
        **LARGE_ROW_WRITE_OPTIONS
    ).parquet(f"{folder}/frames")

    lengths_df = _read_frames(spark, folder).select(
        "shard", F.explode("lengths").alias("length")
    )
    shards_df = lengths_df.groupBy("shard").agg(
        F.count("*").alias("n_docs"), F.sum("length").alias("n_tokens")
    )
    # There is only one row per write task, so an unpartitioned window is safe.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    index_df = shards_df.select("shard", start.alias("start"), "n_docs", "n_tokens")
    index_df.write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` are little-endian unsigned
    32-bit integers. A corrupt frame fails the read.
    """
    decoded_df = map_batches(
        _read_frames(spark, folder), _decode_documents, _DOCUMENTS_SCHEMA
    )
    shards_df = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
    offsets_df = F.broadcast(shards_df.selectExpr("shard", "start AS before"))
    return decoded_df.join(offsets_df, "shard").selectExpr(
        "doc_id", "before + start AS start", "n_tokens", "ids"
    )


def _read_frames(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_FRAMES_SCHEMA).parquet(f"{folder}/frames")


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, start, doc_ids, lengths, frame_scalar in zip(*batch.columns):
            frame = frame_scalar.as_py()
            doc_offsets = lengths_to_offsets(lengths.values.to_numpy())
            simple8b.verify(frame)
            yield pa.record_batch(
                {
                    "shard": pa.repeat(shard, len(lengths)),
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + doc_offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": to_binary_array(simple8b.decode(frame), doc_offsets),
                }
            )
