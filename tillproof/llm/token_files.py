"""Binary storage for a tokenised corpus, with random access to individual tokens.

A corpus is a folder of ``.dac`` files and a Parquet ``manifest`` that lists them in document id
order. Each task attempt writes uniquely named files. Spark commits the manifest last, and it
references only files from successful attempts, so readers never see partial output from a lost
executor.

The file format is little-endian: eight magic bytes, the section count and each section's byte length
as unsigned 64-bit integers, and then the sections, each padded to a multiple of eight bytes:

1. the non-null document ids (i64); documents with null ids are stored first;
2. the start offset of each document, followed by the end offset of the last (i64);
3. the distinct token ids, most frequent first (u32);
4. the chunk width and chunk count of each level (i64);
5. three sections per level: chunks, continuation bitmap and rank directory (u64).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillproof.llm.addressable_codes import WORD_DTYPE, AddressableCodes, Level
from tillproof.llm.batches import (
    to_binary_array,
    select_id_and_text,
    map_batches,
    lengths_to_offsets,
)
from tillproof.llm.groups import get_shuffle_partitions
from tillproof.llm.tokens import DocumentEncoder
from tillproof.storage.filesystem import Location, to_arrow_uri
from tillproof.storage.scratch import materialized

_MAGIC = b"TOKDAC01"
_WRITTEN_FILES_SCHEMA = "part long, number long, file string, first_id long, last_id long, documents long, tokens long"


@dataclass(frozen=True)
class TokenFile:
    """A corpus shard. Document ``i`` has id ``doc_ids[i]`` and the token range ``offsets[i]:offsets[i + 1]``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: AddressableCodes

    @classmethod
    def open(cls, uri: str) -> TokenFile:
        """Open a token file. Local files are memory-mapped, so pages are read only on access."""
        filesystem, path = _resolve_uri(uri)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as source:
            content = np.frombuffer(source.read_buffer(), np.uint8)
        non_null_ids, offsets, symbols, level_shapes, *level_sections = _split_sections(
            content, uri
        )
        non_null_ids = pa.array(non_null_ids.view("<i8"))
        offsets = offsets.view("<i8")
        levels = [
            Level(
                width,
                count,
                *(
                    section.view(WORD_DTYPE)
                    for section in level_sections[3 * index : 3 * index + 3]
                ),
            )
            for index, (width, count) in enumerate(
                level_shapes.view("<i8").reshape(-1, 2).tolist()
            )
        ]
        doc_ids = pa.concat_arrays(
            [pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64()), non_null_ids]
        )
        return cls(doc_ids, offsets, AddressableCodes(symbols.view("<u4"), levels))

    def write(self, uri: str) -> None:
        levels = self.tokens.levels
        sections = [
            self.doc_ids.drop_null().to_numpy().astype("<i8"),
            self.offsets.astype("<i8"),
            self.tokens.symbols,
            np.array([(level.width, level.count) for level in levels], "<i8"),
            *(
                section
                for level in levels
                for section in (level.chunks, level.marks, level.marks_before_block)
            ),
        ]
        filesystem, path = _resolve_uri(uri)
        with filesystem.open_output_stream(path) as sink:
            sink.write(
                _MAGIC
                + np.array(
                    [len(sections), *(section.nbytes for section in sections)],
                    WORD_DTYPE,
                ).tobytes()
            )
            for section in sections:
                sink.write(section.tobytes() + bytes(-section.nbytes % 8))

    def document(self, index: int) -> np.ndarray:
        return self.tokens.take(np.arange(self.offsets[index], self.offsets[index + 1]))


def write_token_files(
    docs: DataFrame,
    encoder: DocumentEncoder,
    folder: str,
    tokens_per_file: int = 2**22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenise all documents and write them in ascending id order. ``folder`` must not already contain a corpus.

    Files roll over at the first batch boundary at or past ``tokens_per_file``. A null or empty text
    is encoded as just the end-of-document token. Null ids sort first, rows with duplicate ids are
    ordered by text, and empty input produces an empty manifest. Executors access the folder
    through ``pyarrow.fs``.
    """
    spark = docs.sparkSession
    output_path = Location(spark, folder)
    if (output_path / "manifest").exists():
        raise FileExistsError(f"{folder} already holds a corpus")
    output_path.make_folder()
    root_uri = output_path.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        for file_index, file in enumerate(
            _files(encoder.encode(batches), tokens_per_file)
        ):
            file_name = f"tokens-{partition_id:07d}-{file_index:05d}-{attempt_id}.dac"
            file.write(f"{root_uri}/{file_name}")
            entry = {
                "part": [partition_id],
                "number": [file_index],
                "file": [file_name],
            }
            entry |= {"first_id": file.doc_ids[:1], "last_id": file.doc_ids[-1:]}
            yield pa.record_batch(
                entry | {"documents": [len(file.doc_ids)], "tokens": [len(file.tokens)]}
            )

    texts = select_id_and_text(docs, id_column, text_column)
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with materialized(
        spark, map_batches(sorted_texts, write_partition, _WRITTEN_FILES_SCHEMA)
    ) as files:
        _with_start_offsets(files).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers.
    """
    root_uri = Location(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            file = TokenFile.open(f"{root_uri}/{entry['file']}")
            token_ids = to_binary_array(file.tokens.decode(), file.offsets)
            columns = [
                file.doc_ids,
                entry["start"] + file.offsets[:-1],
                np.diff(file.offsets),
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    manifest = spark.read.schema("file string, start long").parquet(
        f"{folder}/manifest"
    )
    repartitioned = manifest.repartition(get_shuffle_partitions(spark))
    return map_batches(
        repartitioned,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _files(
    encoded_batches: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]],
    tokens_per_file: int,
) -> Iterator[TokenFile]:
    def merge_batches(batches: list) -> TokenFile:
        doc_ids, token_ids, lengths = zip(*batches)
        codes = AddressableCodes.encode(np.concatenate(token_ids))
        return TokenFile(
            pa.concat_arrays(doc_ids),
            lengths_to_offsets(np.concatenate(lengths)),
            codes,
        )

    pending = []
    for batch in encoded_batches:
        pending.append(batch)
        if sum(len(token_ids) for _, token_ids, _ in pending) >= tokens_per_file:
            yield merge_batches(pending)
            pending = []
    if pending:
        yield merge_batches(pending)


def _with_start_offsets(files: DataFrame) -> DataFrame:
    """Add each file's global token offset. The unpartitioned window processes only one row per write task."""
    partitions = files.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    partitions = partitions.select(
        "part",
        (F.sum("tokens").over(Window.orderBy("part")) - col("tokens")).alias("start"),
    )
    local_offset = F.sum("tokens").over(
        Window.partitionBy("part").orderBy("number")
    ) - col("tokens")
    return (
        files.join(partitions, "part")
        .withColumn("start", col("start") + local_offset)
        .drop("part", "number")
    )


def _split_sections(content: np.ndarray, uri: str) -> list[np.ndarray]:
    if content[:8].tobytes() != _MAGIC:
        raise ValueError(f"{uri} is not a token file")
    header_end = 16 + 8 * int(content[8:16].view(WORD_DTYPE)[0])
    sizes = content[16:header_end].view("<i8")
    starts = header_end + lengths_to_offsets(sizes + -sizes % 8)
    if starts[-1] != len(content):
        raise ValueError(f"{uri} has {len(content)} bytes instead of {starts[-1]}")
    return [content[start : start + size] for start, size in zip(starts, sizes)]


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute local path or a Hadoop-style URI to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(uri if uri.startswith("/") else to_arrow_uri(uri))
