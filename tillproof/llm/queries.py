"""Queries that run each operator on its full input table in a folder, with the standard corpus build settings.

Results contain checksums instead of token ids, so that two builds can be compared cheaply.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillproof.llm.exact_dedup import find_exact_duplicates
from tillproof.llm.mixing import assign_cyclic_weights, plan_mix
from tillproof.llm.near_duplicates import find_near_duplicate_groups
from tillproof.llm.neighbours import Vectors, find_nearest_neighbours
from tillproof.llm.packing import chunk_documents, pack_chunks
from tillproof.llm.personal_data import CORE_RECOGNISERS, detect_pii
from tillproof.llm.quality import train_quality
from tillproof.llm.token_files import read_token_files, write_token_files
from tillproof.llm.tokens import DocumentEncoder
from tillproof.llm.toxicity import ToxicityModel, train_toxicity
from tillproof.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tillproof.storage.filesystem import TempDirectory
from tillproof.storage.scratch import get_checkpoint_dir

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
PACKED_END_ID, STORED_END_ID = 1, 2
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
DECISION_THRESHOLD = 0.7
# The number of folds, and the fold held out from training.
TOXICITY_FOLDS, QUALITY_FOLDS = (3, 1), (4, 2)
URL_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)
QUERY_STRIDE, NEIGHBOURS = 20, 20


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2048-token sequences."""
    return build_packing_layout(read(spark, folder, "documents"))


def stored_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's position and checksum."""
    corpus_path = TempDirectory(spark, get_checkpoint_dir(spark)).path
    encoder = DocumentEncoder.from_file(spark, VOCABULARY, STORED_END_ID)
    write_token_files(read(spark, folder, "documents"), encoder, corpus_path)
    return read_token_files(spark, corpus_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to its near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read(spark, folder, "documents"))


def sample_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the same size as the corpus."""
    docs = read(spark, folder, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    return _predict_labels(
        read(spark, folder, "documents"),
        train_toxicity_model(spark, folder).score(spark),
        TOXICITY_FOLDS,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read(spark, folder, "documents")
    model = train_quality(
        docs, read(spark, folder, "labels").filter(~_is_held_out(*QUALITY_FOLDS))
    )
    return _predict_labels(docs, model.score(spark), QUALITY_FOLDS)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed or blocked. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    return apply_url_rules(read(spark, folder, "pages"), rules)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all embeddings, of each embedding whose id is divisible by 20."""
    embeddings = read(spark, folder, "embeddings")
    queries = Vectors.of(embeddings.filter(col("vec_id") % QUERY_STRIDE == 0))
    return find_nearest_neighbours(queries, Vectors.of(embeddings), NEIGHBOURS)


def summarize_pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and digest of e-mail, IP, card and phone spans, and a list of all its spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [recogniser.kind for recogniser in CORE_RECOGNISERS]
    return detect_pii(read(spark, folder, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's documents and labels, excluding the held-out fold."""
    labels = read(spark, folder, "labels").filter(~_is_held_out(*TOXICITY_FOLDS))
    return train_toxicity(read(spark, folder, "documents"), labels)


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Chunk and pack the documents, replacing token ids with checksums before the shuffle."""
    chunks = chunk_documents(
        docs,
        DocumentEncoder.from_file(docs.sparkSession, VOCABULARY, PACKED_END_ID),
        SEQUENCE_TOKENS,
    )
    with_checksums = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(with_checksums, SEQUENCE_TOKENS)


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    """Check whether a document is in the held-out fold. False for a null id, which has no label anyway."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(held_out_fold)


def _predict_labels(
    docs: DataFrame, score: Column, folds: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_held_out(*folds).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )
