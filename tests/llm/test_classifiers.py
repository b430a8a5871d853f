"""Tests for the toxicity and quality classifiers, evaluated on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit

from tests.llm.corpus import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillproof.llm import queries
from tillproof.llm.additive_model import AdditiveModel, BoostingConfig
from tillproof.llm.classifiers import (
    sample_deduplicated_training_texts,
    sample_training_texts,
)
from tillproof.llm.quality import train_quality
from tillproof.llm.text_statistics import FEATURES, text_statistics
from tillproof.llm.toxicity import train_toxicity

# Synthetic stand-ins for toxic words.
TOXIC_WORDS = ["grobnax", "Fyzzjeck", "quäldorp"]
SCORERS = [
    (queries.toxicity_scores, "toxic", 3, 1),
    (queries.quality_scores, "quality", 4, 2),
]


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        create_df(
            spark,
            [(*row, row[1]) for row in rows],
            "doc_id long, toxic int, quality int",
        )
    )


@pytest.mark.parametrize(("query", "label", "folds", "fold"), SCORERS)
def test_held_out_accuracy_meets_per_class_thresholds(
    spark, test_data, query, label, folds, fold
):
    data_dir = str(test_data / "sf0.1")
    scores = query(spark, data_dir).collect()
    labels = dict(
        queries.read(spark, data_dir, "labels").select("doc_id", label).collect()
    )
    assert len(scores) == queries.read(spark, data_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    for value, min_recall in ((0, 0.97), (1, 0.88)):
        is_correct = [
            row.predicted == value
            for row in scores
            if row.held_out and labels.get(row.doc_id) == value
        ]
        assert np.mean(is_correct) >= min_recall


@pytest.mark.parametrize(("query", "label", "folds", "fold"), SCORERS)
def test_scores_ignore_held_out_labels_and_other_columns(
    spark, test_data, tmp_path, query, label, folds, fold
):
    data_dir = str(test_data / "sf0.001")
    is_held_out = crc32(col("doc_id").cast("string")) % folds == fold
    labels_df = queries.read(spark, data_dir, "labels").withColumn(
        label, F.abs(col(label) - is_held_out.cast("int"))
    )
    docs_df = queries.read(spark, data_dir, "documents").withColumns(
        {"lang": lit("xx"), "source": lit("xx")}
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(query(spark, str(tmp_path)).collect()) == sorted(
        query(spark, data_dir).collect()
    )


def test_toxicity_model_is_robust_to_heavily_duplicated_text(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    labelled_df = queries.read(spark, data_dir, "documents").join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    rows = sorted(map(tuple, labelled_df.select("doc_id", "text", "toxic").collect()))
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 3 != 1]
    _, texts, labels = zip(*sorted(set(rows) - set(train_rows)))
    duplicate_text = next(
        text for doc_id, text, is_toxic in rows if doc_id == 9112 and is_toxic
    )
    # Synthetic duplicates make up a third of the training rows: half are exact, half end in a unique word.
    train_rows += [
        (10**9 + n, f"{duplicate_text} {n}" if n % 2 else duplicate_text, 1)
        for n in range(len(train_rows) // 2)
    ]
    train_df = create_df(spark, train_rows, "doc_id long, text string, toxic int")
    flagged = train_toxicity(train_df, train_df).score_texts(pa.array(texts)) >= 0.7
    is_toxic = np.array(labels) == 1
    assert flagged[is_toxic].mean() >= 0.88 and flagged[~is_toxic].mean() <= 0.03


def test_training_sample_is_deduplicated_per_label(spark):
    rng = random.Random(3)
    duplicate_text = generate_text(rng, 80)
    rows = [(n, generate_text(rng, 30), n % 2) for n in range(10)]
    rows += [
        (n, f"{duplicate_text} {n}" if n % 2 else duplicate_text, int(n < 190))
        for n in range(100, 200)
    ]
    rows += [(n, (None, "", " ")[n % 3], 0) for n in range(200, 230)]
    labelled_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, toxic int")
    )
    sample_df = sample_deduplicated_training_texts(
        labelled_df, labelled_df, "toxic", 13, "doc_id", "text"
    )
    assert sorted(row.doc_id for row in sample_df.collect()) == [
        *range(10),
        100,
        190,
        200,
    ]


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    rng = random.Random(4)
    # Synthetic toxic words that together contain thousands of n-grams.
    toxic_words = ["".join(rng.choices("cdfghjpqxyz", k=24)) for _ in range(120)]
    rows = [
        (
            n,
            f"{generate_text(rng, 20)} {toxic_words[n // 4 % 120] if n % 4 == 0 else ''}",
        )
        for n in range(3840)
    ]
    model = train_toxicity(
        create_documents_df(spark, rows),
        create_labels_df(spark, [(n, int(n % 4 == 0)) for n, _ in rows]),
    )
    assert (
        np.mean(
            model.score_texts(
                pa.array([f"{generate_text(rng, 20)} {word}" for word in toxic_words])
            )
            >= 0.7
        )
        == 1
    )
    assert model.score_texts(pa.array([generate_text(rng, 200)]))[0] < 0.7
    assert len(model.features.grams) > 5000


def test_detects_toxic_word_at_end_of_long_text(spark):
    rng = random.Random(8)
    rows = [
        (
            n,
            f"{generate_text(rng, 40)} {rng.choice(TOXIC_WORDS) if n % 4 == 0 else ''} {generate_text(rng, 9)}",
        )
        for n in range(400)
    ]
    model = train_toxicity(
        create_documents_df(spark, rows),
        create_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)]),
    )
    long_text = generate_text(rng, 100_000)
    texts = [long_text, f"{long_text} GROBNAX", "", "grob", "nax", "quäldorp"]
    scores = model.score_texts(pa.array(texts))
    assert list(scores[[0, 1, 2, 5]] >= 0.7) == [False, True, False, True]
    assert list(scores) == [model.score_texts(pa.array([text]))[0] for text in texts]


@pytest.mark.parametrize("train", [train_toxicity, train_quality])
def test_scores_every_row_with_edge_case_documents_and_labels(spark, train):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    labels = [(1, 0), (2, 0), (3, 1), (5, 1), (5, 1), (2**63 - 1, 0)]
    labels += [(6, 0), (6, 1), (7, 1), (8, None), (None, 1), (99, 1)]
    sample_df = sample_training_texts(
        docs_df, create_labels_df(spark, labels), "toxic", 100, "doc_id", "text"
    )
    assert sorted(row.doc_id for row in sample_df.collect()) == [1, 2, 3, 5, 2**63 - 1]
    scores = [
        row[0]
        for row in docs_df.select(
            train(docs_df, create_labels_df(spark, labels)).score(spark)
        ).collect()
    ]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1]


@pytest.mark.parametrize("train", [train_toxicity, train_quality])
def test_scores_default_to_one_half_without_training_data(spark, train):
    score_col = train(
        create_documents_df(spark, []), create_labels_df(spark, [])
    ).score(spark)
    assert create_documents_df(spark, []).select(score_col).collect() == []
    assert [
        row[0]
        for row in create_documents_df(spark, [(1, "text"), (2, None)])
        .select(score_col)
        .collect()
    ] == [0.5, 0.5]


def test_learns_xor_only_with_pairwise_interactions():
    features = np.random.default_rng(0).random((4000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def accuracy(model):
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    pairwise_model = AdditiveModel.fit(
        features[:3000], labels[:3000], BoostingConfig(cycles=10, pairs=1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(pairwise_model) > 0.95
    assert (
        accuracy(
            AdditiveModel.fit(
                features[:3000], labels[:3000], BoostingConfig(cycles=10, pairs=0)
            )
        )
        < 0.6
    )


def test_text_statistics_match_expected_values():
    texts = ["", "Go on now.\n\n Go on now. \nA | 42", " \n", "Go on now."]
    empty_stats, stats, blank_stats, _ = (
        dict(zip(FEATURES, row)) for row in text_statistics(pa.array(texts))
    )
    expected = {
        "upper_case_share": 3 / 31,
        "digit_share": 2 / 31,
        "separator_share": 1 / 31,
        "words": 9,
        "letter_last_share": 5 / 9,
        "distinct_word_share": 6 / 9,
        "distinct_word_triple_share": 8 / 9,
        "words_per_line": 3,
        "sentence_line_share": 2 / 3,
        "distinct_line_share": 2 / 3,
    }
    assert {name: stats[name] for name in expected} == pytest.approx(expected)
    assert (
        not any(empty_stats.values())
        and blank_stats["words"] == blank_stats["words_per_line"] == 0
    )
