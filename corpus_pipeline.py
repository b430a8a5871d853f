"""The standard corpus pipeline: filter toxic documents, deduplicate, mix sources, and pack sequences.

Each stage takes the Spark session, the previous stage's output and the input data directory. All
but the last return rows of ``documents`` with every column unchanged. Null text is treated as empty,
rows with null or duplicate ids get no special handling, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillproof.llm import queries
from tillproof.llm.exact_dedup import drop_exact_duplicates
from tillproof.llm.mixing import assign_cyclic_weights, mix_documents
from tillproof.llm.near_duplicates import drop_near_duplicates
from tillproof.storage.filesystem import TempDirectory
from tillproof.storage.scratch import get_checkpoint_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return docs.filter(
        queries.train_toxicity_model(spark, sf_dir).score(spark)
        < queries.DECISION_THRESHOLD
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times, preserving its id, to match the target source weights."""
    return mix_documents(docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHT_CYCLE))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into sequences."""
    return queries.build_packing_layout(docs)


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("ngram_jaccard", without_near_copies),
    ("source_mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each to Parquet and then deleting the previous checkpoint."""
    docs = queries.read(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in PIPELINE_STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_dir = TempDirectory(spark, get_checkpoint_dir(spark))
        stage_df.write.parquet(f"{stage_dir.path}/{name}")
        if previous_dir is not None:
            previous_dir.remove()
        docs = spark.read.schema(stage_df.schema).parquet(f"{stage_dir.path}/{name}")
        previous_dir = stage_dir
    return docs
