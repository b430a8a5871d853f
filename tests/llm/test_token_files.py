"""Token files round-trip the tokenizer's output exactly, for both bulk reads and random access."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    encode_text,
)
from tillproof.llm import tokens
from tillproof.llm.addressable_codes import AddressableCodes
from tillproof.llm.queries import VOCABULARY
from tillproof.llm.token_files import TokenFile, read_token_files, write_token_files
from tillproof.llm.tokens import DocumentEncoder


def encode_locally(encoder: DocumentEncoder, texts: list[str]) -> list[list[int]]:
    batch = pa.record_batch(
        {"doc_id": list(range(len(texts))), "text": pa.array(texts, pa.string())}
    )
    encoded_batches = encoder.encode([batch])
    return [
        doc.tolist()
        for _, ids, lengths in encoded_batches
        for doc in np.split(ids, np.cumsum(lengths)[:-1])
    ]


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder.from_file(spark, VOCABULARY, 2)


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \t\n'sΣ.1\u0301")),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_locally(encoder, texts) == [encode_text(text, 2) for text in texts]


def test_word_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    monkeypatch.setattr(tokens, "_BATCH_BYTES", 1000)
    texts = [
        generate_text(random.Random(seed), 100, vocabulary=400) for seed in range(20)
    ]
    assert encode_locally(encoder, texts) == [encode_text(text, 2) for text in texts]


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    vocab_file = "byte_bpe_50k.json"
    texts = ["two  spaces\nand a line", ""]
    actual = encode_locally(DocumentEncoder.from_file(spark, vocab_file, 0), texts)
    assert actual == [encode_text(text, 0, vocab_file) for text in texts]


@pytest.mark.parametrize("count", [1, 63, 64, 512, 513, 50_000])
def test_codes_support_bulk_decoding_and_random_access(count):
    rng = np.random.default_rng(count)
    ids = rng.permutation(200_000)[rng.zipf(1.2, count) % 200_000].astype(np.uint32)
    codes = AddressableCodes.encode(ids)
    positions = rng.permutation(count)
    assert np.array_equal(codes.decode(), ids)
    assert np.array_equal(codes.take(positions), ids[positions])
    with pytest.raises(IndexError):
        codes.take([count])


def test_frequent_tokens_get_short_codes():
    ids = (49_000 - np.random.default_rng(0).zipf(1.3, 100_000) % 49_000).astype(
        np.uint32
    )
    levels = AddressableCodes.encode(ids).levels
    assert len(levels) > 1
    arrays = [
        array
        for level in levels
        for array in (level.chunks, level.marks, level.marks_before_block)
    ]
    assert sum(array.nbytes for array in arrays) < len(ids)


def test_edge_case_documents_round_trip_in_id_order(spark, encoder, tmp_path):
    rng = random.Random(3)
    output_dir = tmp_path / "a folder 100%"
    rows = make_edge_case_rows() + [
        (rng.randrange(100, 10**12), generate_text(rng, rng.randrange(40)), None)
        for _ in range(200)
    ]
    write_token_files(
        create_documents_df(spark, rows).repartition(4),
        encoder,
        str(output_dir),
        tokens_per_file=100,
    )
    # Simulate an orphaned partial file from a task whose executor was lost.
    (output_dir / "tokens-0000000-00000-abandoned.dac").write_bytes(b"TOKDAC01")

    expected, offset = [], 0
    for doc_id, text, _ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    ):
        ids = encode_text(text, 2)
        expected.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == expected

    last_file = (
        spark.read.parquet(str(output_dir / "manifest"))
        .orderBy("start")
        .collect()[-1]
        .file
    )
    token_file = TokenFile.open(str(output_dir / last_file))
    assert token_file.document(len(token_file.doc_ids) - 1).tolist() == expected[-1][3]


def test_rejects_truncated_file_and_corpus_overwrite(spark, encoder, tmp_path):
    write_token_files(
        create_documents_df(spark, [(1, "some text")]), encoder, str(tmp_path)
    )
    (path,) = Path(tmp_path).glob("*.dac")
    path.write_bytes(path.read_bytes()[:-8])
    with pytest.raises(ValueError, match="bytes instead of"):
        TokenFile.open(str(path))
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, []), encoder, str(tmp_path))


def test_empty_input_writes_empty_corpus(spark, encoder, tmp_path):
    write_token_files(create_documents_df(spark, []), encoder, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
