"""Predefined jobs over a directory of Parquet ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import logging
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.cluster import Folder
from tablewright.llm.exact_dedup import find_exact_duplicates
from tablewright.llm.mixing import CorpusStats, SourceMix
from tablewright.llm.near_dedup import find_near_duplicates
from tablewright.llm.neighbours import QuantizedIndex
from tablewright.llm.packing import tokenize_and_split, pack
from tablewright.llm.surrogates import replace_personal_data
from tablewright.llm.tasks import create_small_df
from tablewright.llm.token_files import read_token_files, write_token_files
from tablewright.llm.tokens import Vocabulary
from tablewright.llm.toxicity import ToxicityModel, fit_toxicity

VOCABULARY_FILE = "word_bpe_49k.json"
FILE_END_ID = 1
SEQUENCE_END_ID = 0
SEQUENCE_LENGTH = 2048
SOURCE_WEIGHTS = (5, 2, 1)
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20

# Hold out a fifth of the documents from training for model evaluation.
HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS string)) % 5 = 0"

SURROGATE_KEY_CONF = "spark.tablewright.surrogates.secret"
PUBLIC_SURROGATE_KEY = "for trials only"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's location and checksum."""
    output_dir = Folder.scratch(spark).uri
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, Vocabulary.load(VOCABULARY_FILE), FILE_END_ID)
    return _replace_ids_with_checksum(read_token_files(spark, output_dir))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its prediction and whether it was held out."""
    docs = read_table(spark, data_dir, "documents")
    scored_docs = train_toxicity_model(docs, data_dir).score(docs)
    return scored_docs.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replacement spans.

    The secret key is read from the Spark config entry named by ``SURROGATE_KEY_CONF``.
    """
    secret_key = spark.conf.get(SURROGATE_KEY_CONF, PUBLIC_SURROGATE_KEY)
    if secret_key == PUBLIC_SURROGATE_KEY:
        log.warning(
            "%s is not set, so anyone can recompute the surrogates", SURROGATE_KEY_CONF
        )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, secret_key).withColumn(
        "n_entities", F.size("entities")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size and sampled word count, with its source's size and target."""
    mix = build_standard_mix(read_table(spark, data_dir, "documents"))
    totals = [
        ([name], size, mix.targets[name])
        for name, size in mix.census.source_sizes.items()
    ]
    sources = create_small_df(
        spark, totals, "sources array<string>, source_size long, target double"
    )
    decisions = mix.decisions().join(F.broadcast(sources), "sources")
    return decisions.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "sources[0] AS source",
        "size(drawn_for) AS copies",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the representative of its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return QuantizedIndex.build(vectors).search(queries, NUM_NEIGHBOURS)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(f"NOT ({HOLDOUT_PREDICATE})"))


def build_standard_mix(docs: DataFrame) -> SourceMix:
    """Build a corpus-sized mix, assigning ``SOURCE_WEIGHTS`` round-robin in source name order."""
    stats = CorpusStats.of(docs)
    return stats.mix(dict(zip(stats.source_sizes, cycle(SOURCE_WEIGHTS))))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the packed segments of ``docs``, each with a checksum in place of its token ids."""
    return pack(
        _replace_ids_with_checksum(_tokenize_and_split(docs)), SEQUENCE_LENGTH
    ).pieces


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` and pack the token ids into sequences ready for training."""
    return pack(_tokenize_and_split(docs), SEQUENCE_LENGTH).sequences()


def _tokenize_and_split(docs: DataFrame) -> DataFrame:
    return tokenize_and_split(
        docs, Vocabulary.load(VOCABULARY_FILE), SEQUENCE_LENGTH, SEQUENCE_END_ID
    )


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
