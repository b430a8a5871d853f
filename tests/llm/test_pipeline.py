"""Test that every stage of the corpus pipeline is applied and handles edge-case rows."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    generate_text,
    encode_text,
    split_words,
)
from tillproof.storage.scratch import materialize

CLEAN = range(100, 250)
TOXIC = range(300, 360)
EXACT_COPIES = range(400, 420)
NEAR_COPIES = range(500, 520)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = {doc_id: generate_text(rng, rng.randrange(60, 900)) for doc_id in CLEAN}
    # "grobnax" is a synthetic stand-in for a toxic word.
    texts |= {
        doc_id: f"{generate_text(rng, 50)} grobnax {generate_text(rng, 50)}"
        for doc_id in TOXIC
    }
    texts |= {
        doc_id: texts[doc_id - 300].replace(" ", "\n", 3) for doc_id in EXACT_COPIES
    }
    texts |= {doc_id: f"{texts[doc_id - 350]} and more" for doc_id in NEAR_COPIES}
    return [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in texts.items()]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in (*CLEAN, *TOXIC)]
    create_documents_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_packs_only_clean_deduplicated_documents_in_target_proportions(
    spark, rows, folder
):
    texts = {doc_id: text for doc_id, text, _ in rows}
    chunks = corpus_pipeline.run(spark, folder).collect()
    copy_counts = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    words_by_source = Counter()
    assert set(copy_counts) <= set(CLEAN) and {
        doc_id for doc_id in CLEAN if doc_id % 3 == 2
    } <= set(copy_counts)
    for doc_id, count in copy_counts.items():
        words_by_source[doc_id % 3] += count * len(split_words(texts[doc_id]))
    total_words = sum(len(split_words(texts[doc_id])) for doc_id in CLEAN)
    assert words_by_source == pytest.approx(
        {source: total_words * (source + 1) / 6 for source in range(3)}, rel=0.01
    )

    token_ids = {doc_id: encode_text(texts[doc_id], 1) for doc_id in copy_counts}
    assert sum(chunk.length for chunk in chunks) == sum(
        len(token_ids[doc_id]) * count for doc_id, count in copy_counts.items()
    )
    for chunk in chunks:
        assert chunk.doc_tokens == len(token_ids[chunk.doc_id])
        chunk_token_ids = token_ids[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(np.array(chunk_token_ids, "<u4"))


@pytest.mark.parametrize(
    "unusual_rows", [make_edge_case_rows(), []], ids=["odd", "empty"]
)
def test_stages_preserve_schema_and_row_values(spark, folder, unusual_rows):
    docs_df = create_documents_df(spark, unusual_rows)
    *filter_stages, (_, pack_stage) = corpus_pipeline.PIPELINE_STAGES
    for _, stage in filter_stages:
        result_df = materialize(stage(spark, docs_df, folder))
        assert result_df.dtypes == docs_df.dtypes
        assert set(result_df.collect()) <= set(docs_df.collect())
        docs_df = result_df
    assert (
        pack_stage(spark, docs_df, folder).filter("start = 0").count()
        == docs_df.count()
    )
    assert docs_df.isEmpty() == (not unusual_rows)
