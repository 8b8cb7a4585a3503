"""Exact deduplication with content-defined chunking, using only built-in Spark expressions.

Chunk boundaries depend on content, so a passage produces the same chunks at any position. Each task
shuffles its distinct chunks once to check for fingerprint collisions. A document is then
represented by its *recipe*, the ordered list of its chunk identifiers, and only recipes are grouped
and joined. Hash collisions cannot cause false matches: a chunk with a colliding fingerprint is
identified by its full text.

Texts are compared after collapsing each run of ASCII whitespace to one space. Null is treated as
empty. Each duplicate group keeps exactly one row, even among identical rows: the one with the
smallest ``doc_id``, nulls last. Chunk size is bounded regardless of text length, other columns are
ignored, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.cluster import materialize
from tablewright.llm.documents import (
    select_representatives,
    document_key,
    materialize_with_row_ids,
    filter_kept_documents,
)

MEAN_CHUNK_SENTENCES = 16
MAX_CHUNK_SENTENCES = 64

# Whitespace that is not already a single space.
_IRREGULAR_WHITESPACE = r"\s{2,}|[\x09-\x0D]"
# Text up to the next full stop, capped at 256 characters.
_SENTENCE = r"(?s)[^.。]{0,255}."


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    The digest is computed on the normalised text. Lowering ``fingerprint_bits`` causes more
    collisions but does not change the result.
    """
    marked_df = _mark_duplicates(docs, fingerprint_bits)
    return marked_df.select(
        "identity.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Drop exact duplicates, returning the remaining documents with all columns unchanged."""
    return filter_kept_documents(docs, _mark_duplicates(docs, fingerprint_bits))


def chunk_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``identity``, normalised ``text`` and that text split into ``chunks``.

    A chunk starts at a sentence whose hash is divisible by ``MEAN_CHUNK_SENTENCES``, or after
    ``MAX_CHUNK_SENTENCES`` sentences without a boundary.
    """
    text = F.regexp_replace(
        F.coalesce(F.col("text").cast("string"), F.lit("")), _IRREGULAR_WHITESPACE, " "
    )
    sentences = F.regexp_extract_all("text", F.lit(_SENTENCE), 0)
    boundaries_sql = f"""filter(
        sequence(0, size(sentences)),
        at -> at IN (0, size(sentences)) OR xxhash64(get(sentences, at)) % {MEAN_CHUNK_SENTENCES} = 0)"""
    chunks_sql = f"""flatten(transform(
        slice(cuts, 2, size(cuts) - 1),
        (stop, n) -> transform(
            sequence(cuts[n], stop - 1, {MAX_CHUNK_SENTENCES}),
            at -> array_join(slice(sentences, at + 1, least(stop - at, {MAX_CHUNK_SENTENCES})), ''))))"""
    return (
        docs.select(document_key(), text.alias("text"))
        .withColumn("sentences", sentences)
        .withColumn("cuts", F.expr(boundaries_sql))
        .select("identity", "text", F.expr(chunks_sql).alias("chunks"))
    )


def _mark_duplicates(docs: DataFrame, fingerprint_bits: int) -> DataFrame:
    if not 1 <= fingerprint_bits <= 64:
        raise ValueError("a fingerprint has from 1 to 64 bits")

    def fingerprint(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - fingerprint_bits)

    chunked_docs = chunk_documents(docs)
    # An outer explode stops Spark from chunking each text a second time to filter out empty arrays.
    chunks = chunked_docs.select(
        "identity", F.posexplode_outer("chunks").alias("place", "chunk")
    )
    chunks = chunks.withColumn("fingerprint", fingerprint(F.col("chunk")))
    chunk_counts = (
        chunks.select("fingerprint", "chunk").distinct().groupBy("fingerprint").count()
    )
    collisions = materialize(chunk_counts.filter("count > 1").select("fingerprint"))

    recipes = chunked_docs.select(
        "identity",
        F.transform("chunks", fingerprint).alias("recipe"),
        F.sha2("text", 256).alias("text_sha256"),
    )
    if collisions.isEmpty():
        return select_representatives(materialize_with_row_ids(recipes), ["recipe"])
    chunk_texts = F.array_sort(F.collect_set(F.struct("place", "chunk"))).alias(
        "spelled_out"
    )
    colliding_chunks = (
        chunks.join(collisions, "fingerprint", "semi")
        .groupBy("identity")
        .agg(chunk_texts)
    )
    recipes = recipes.join(colliding_chunks, "identity", "left")
    recipes = recipes.withColumn("spelled_out", F.coalesce("spelled_out", F.array()))
    return select_representatives(
        materialize_with_row_ids(recipes), ["recipe", "spelled_out"]
    )
