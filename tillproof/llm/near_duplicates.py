"""Near-duplicate detection using an exact Jaccard similarity join on word shingles and connected components.

A document's shingle set contains its distinct ``width``-word n-grams, with A-Z lowercased. A shorter
text is a single shingle. A text that is null or has no words has an empty set and matches nothing.
Two documents share an edge if their Jaccard similarity is at least ``min_percent`` percent.

Documents with identical sets form an equivalence class, and only classes are joined. Candidate pairs
come from :mod:`tillproof.llm.overlap_join` and are verified against the full sets.

Every row counts as a document, even with a null or duplicate id. Each group is identified by its
smallest id, which is null only if all its ids are null. Empty input returns no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    explode,
    first,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillproof.llm.batches import select_id_and_text, text_or_empty
from tillproof.llm.forests import find_component_roots
from tillproof.llm.groups import (
    SALT_COLUMN,
    join_summary,
    collect_salts,
    with_group_aggregates,
    with_salt,
)
from tillproof.llm.overlap_join import find_candidate_pairs
from tillproof.llm.selection import replicate_documents, dedup_sort_key
from tillproof.llm.shingles import build_ordered_shingle_sets
from tillproof.storage.scratch import materialize

_HUBS_PER_SET = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria, plus two tuning parameters that affect performance but never the result.

    A shingle in more than ``crowd`` documents is frequent and may indicate a large near-duplicate cluster.
    Sets smaller than ``boundary`` use subset enumeration; by default this threshold is chosen by cost.
    """

    width: int = 5
    min_percent: int = 80
    crowd: int = 16
    boundary: int | None = None

    def __post_init__(self) -> None:
        if self.width < 1 or self.crowd < 1 or not 50 < self.min_percent <= 100:
            raise ValueError(
                "width and crowd must be positive, and min_percent above 50 and at most 100"
            )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id``, ``class_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and ``class_id`` the smallest id with
    an identical shingle set. ``kept`` flags exactly one row per component, the one with the smallest id.
    """
    return _cluster_documents(
        select_id_and_text(docs, id_column, text_column), similarity
    ).drop("mark")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with all original columns unchanged."""
    groups = _cluster_documents(
        select_id_and_text(docs, id_column, text_column), similarity
    )
    return replicate_documents(
        docs,
        id_column,
        xxhash64(text_or_empty(text_column)),
        groups,
        col("kept").cast("int"),
    )


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return all similar class pairs as ``class_a`` and ``class_b``, with their ``intersection`` and ``union`` sizes.

    A cluster of n near duplicates yields O(n^2) pairs. :func:`find_near_duplicate_groups` avoids enumerating them.
    """
    _, classes = _build_equivalence_classes(
        select_id_and_text(docs, id_column, text_column), similarity
    )
    unclustered = classes.withColumn("root", lit(None).cast("long"))
    edges = _links(
        find_candidate_pairs(unclustered, similarity.min_percent, similarity.boundary),
        classes,
        similarity,
    )
    ids = sort_array(array("id_a", "id_b"))
    return edges.select(
        ids[0].alias("class_a"), ids[1].alias("class_b"), "intersection", "union"
    )


def _cluster_documents(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pre-cluster large groups around hubs, then run the similarity join, skipping only already connected pairs."""
    shingle_sets, classes = _build_equivalence_classes(texts, similarity)
    hub_roots = find_component_roots(
        _links(_find_hub_pairs(classes, similarity), classes, similarity)
    )
    candidates = find_candidate_pairs(
        classes.join(hub_roots, "node", "left"),
        similarity.min_percent,
        similarity.boundary,
    )
    roots = find_component_roots(
        _links(candidates, classes, similarity).select("a", "b").union(hub_roots)
    )

    class_roots = classes.join(roots, "node", "left").select(
        "node",
        "digest",
        "senior",
        col(SALT_COLUMN).alias("slices"),
        coalesce("root", "node").alias("root"),
    )
    class_summary = with_group_aggregates(
        class_roots, ["root"], "node", keeper=F.min("senior")
    ).withColumnRenamed("slices", SALT_COLUMN)
    members = shingle_sets.select("doc_id", "mark", "row", "size", "digest")
    clustered = join_summary(
        with_salt(members.filter(col("digest").isNotNull()), "row"),
        class_summary,
        ["digest"],
    )
    singletons = members.filter(col("digest").isNull()).withColumns(
        {"senior": dedup_sort_key(), "keeper": dedup_sort_key()}
    )
    return singletons.unionByName(clustered.select(*singletons.columns)).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("keeper.doc_id").alias("component_id"),
        col("senior.doc_id").alias("class_id"),
        (col("keeper.row") == col("row")).alias("kept"),
        "mark",
    )


def _build_equivalence_classes(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's shingle set, and one ``node`` per distinct set that could have a match."""
    shingle_sets = build_ordered_shingle_sets(
        texts, similarity.width, similarity.min_percent, similarity.crowd
    )
    classes = (
        with_salt(shingle_sets.filter(col("digest").isNotNull()), "row")
        .groupBy("digest")
        .agg(
            collect_salts(),
            F.min(dedup_sort_key()).alias("senior"),
            *(
                first(column).alias(column)
                for column in ("size", "shared", "uncrowded")
            ),
        )
    )
    return shingle_sets, materialize(classes.withColumn("node", col("senior.row")))


def _find_hub_pairs(classes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each set dominated by frequent shingles with the hubs of its rarest frequent shingles.

    A shingle's hub is the set with the fewest infrequent shingles, which is closest to the cluster's shared content.
    """
    num_frequent = size("shared") - col("uncrowded")
    postings = classes.filter(
        100 * num_frequent >= similarity.min_percent * col("size")
    ).select(
        "node",
        (col("size") - num_frequent).alias("own"),
        explode(
            F.slice("shared", (col("uncrowded") + 1).cast("int"), _HUBS_PER_SET)
        ).alias("shingle"),
    )
    postings = with_group_aggregates(
        postings, ["shingle"], "node", hub=F.min(struct("own", "node"))
    )
    return (
        postings.select(col("node").alias("a"), col("hub.node").alias("b"))
        .filter("a != b")
        .distinct()
    )


def _links(
    pairs: DataFrame, classes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold. Both joins shuffle both sides, so AQE can split skewed keys."""
    for side in ("a", "b"):
        nodes = classes.select("node", "senior.doc_id", "size", "shared")
        pairs = pairs.join(
            nodes.toDF(side, f"id_{side}", f"size_{side}", f"shared_{side}"), side
        )
    intersection = size(array_intersect("shared_a", "shared_b")).cast("long")
    union = col("size_a") + col("size_b") - col("intersection")
    overlaps = pairs.withColumn(
        "intersection", explode(array(intersection))
    ).withColumn("union", union)
    matches = overlaps.filter(
        100 * col("intersection") >= similarity.min_percent * col("union")
    )
    return materialize(
        matches.select("a", "b", "id_a", "id_b", "intersection", "union")
    )
