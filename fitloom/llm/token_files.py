"""Store a corpus as binary files of token ids with random access to any token.

A corpus folder contains subfolders of ``.dac`` files and an ``index`` table that lists each file with its ``start``
offset in the global token stream. Every task attempt writes to unique file names and only a complete index commits
them, so a lost executor or a failed run can leave orphaned files but never a corrupt corpus. Tasks access the folder
through PyArrow file systems.

A file consists of little-endian 64-bit words: ``MAGIC``, the section count, the section lengths in words, and the
sections. The sections are the document ids, the indices of null ids, the document offsets in tokens, the level widths,
and each level's chunks, continuation bitmap and rank directory.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.addressable_codes import Level, encode, take
from fitloom.llm.documents import row_key
from fitloom.llm.text_arrays import (
    ROW_BYTES,
    limit_arrow_batch_size,
    byte_slices,
    lengths_to_offsets,
    run_starts,
)
from fitloom.llm.tokenizing import TextEncoder, read_tokenizer
from fitloom.operators.batches import register_pickle_by_value
from fitloom.operators.ordering import with_running_totals
from fitloom.runtime import materialize
from fitloom.sources.tables import (
    exists,
    locate_table,
    qualify_path,
    read_table,
    write_table,
)

MAGIC = b"TOKDAC01"
END_ID = 2
ID_BYTES = 4
# Give each task enough text to amortize the cost of warming its word cache.
BYTES_PER_TASK = 256 * 2**20
TOKENS_PER_FILE = 2**22
TOKENS_PER_BATCH = 2**16
TOKENS_PER_LOOKUP = 2**20
FILES_PER_TASK = 4
# A large corpus has millions of files, and HDFS limits a directory to about one million entries by default.
TASKS_PER_SUBFOLDER = 256

FILES_SCHEMA = "range BIGINT, number BIGINT, file STRING, n_docs BIGINT, n_tokens BIGINT, n_bytes BIGINT"
DOCUMENTS_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"


class TokenFile(NamedTuple):
    """The contents of one token file. Document ``d`` covers the token positions ``offsets[d]:offsets[d + 1]``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    levels: list[Level]

    @classmethod
    def open(cls, uri: str) -> "TokenFile":
        """Open a token file. Local files are memory-mapped, so only the bytes that are accessed get read."""
        file_system, path = _resolve_filesystem(uri)
        with file_system.open_input_file(path) as source:
            words = np.frombuffer(source.read_buffer(), "<u8")
        if words[:1].tobytes() != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        body_start = 2 + int(words[1])
        bounds = body_start + lengths_to_offsets(words[2:body_start].view("<i8"))
        if bounds[-1] != len(words):
            raise ValueError(
                f"{uri} has {len(words)} words where its header promises {bounds[-1]}"
            )
        doc_ids, null_indices, offsets, widths, *parts = (
            words[start:end] for start, end in pairwise(bounds)
        )
        levels = [
            Level(width, *arrays)
            for width, arrays in zip(widths.tolist(), batched(parts, 3), strict=True)
        ]
        is_null = np.isin(np.arange(len(doc_ids)), null_indices.view("<i8"))
        return cls(
            pa.array(doc_ids.view("<i8"), mask=is_null), offsets.view("<i8"), levels
        )

    def write(self, uri: str) -> int:
        """Write the file and return its size in bytes."""
        null_indices = np.flatnonzero(
            self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        )
        widths = np.array([level.width for level in self.levels])
        sections = [
            self.doc_ids.fill_null(0).to_numpy(),
            null_indices,
            self.offsets,
            widths,
        ]
        sections += [part for _, *parts in self.levels for part in parts]
        header = np.array([len(sections), *map(len, sections)])
        file_system, path = _resolve_filesystem(uri)
        file_system.create_dir(path.rpartition("/")[0])
        with file_system.open_output_stream(path) as sink:
            return sink.write(MAGIC) + sum(
                sink.write(words.tobytes()) for words in [header, *sections]
            )

    def tokens(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions within this file."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self.offsets[-1])).any():
            raise IndexError(f"the file holds {self.offsets[-1]} tokens")
        return take(self.levels, positions).astype("<u4")

    def documents(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield the documents in small batches. ``base_offset`` is the file's start in the global token stream."""
        batch_starts = run_starts(self.offsets[:-1] // TOKENS_PER_BATCH).tolist()
        for start, end in pairwise([*batch_starts, len(self.doc_ids)]):
            offsets = self.offsets[start : end + 1]
            ids = (
                take(self.levels, np.arange(offsets[0], offsets[-1]), consecutive=True)
                .astype("<u4")
                .tobytes()
            )
            ids_per_doc = [
                ids[low:high]
                for low, high in pairwise((ID_BYTES * (offsets - offsets[0])).tolist())
            ]
            columns = [
                self.doc_ids[start:end],
                base_offset + offsets[:-1],
                np.diff(offsets),
                ids_per_doc,
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``write_tokens`` has completed in ``folder``. A failed write can be retried in the same folder."""
    return exists(spark, locate_table(spark, folder, "index"))


def write_tokens(
    docs: DataFrame,
    folder: str,
    *,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Write the token ids of each ``text`` followed by ``end_id``, in ascending ``doc_id`` order, and return the index.

    Files roll over after the document that reaches ``tokens_per_file``, so a document is never split. A null or empty
    text produces only ``end_id``. Duplicate rows are preserved, ties on ``doc_id`` are broken by a hash of the text,
    and null ids sort last. Other columns are ignored. Empty input produces an empty index.

    Raises ``FileExistsError`` if ``folder`` already contains a completed write (see ``is_write_complete``).
    """
    spark = docs.sparkSession
    if is_write_complete(spark, folder):
        raise FileExistsError(f"{folder} already holds token files")
    limit_arrow_batch_size(spark)
    root = qualify_path(spark, folder)
    tokenizer_json = read_tokenizer(tokenizer_file)
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")

    def build_files(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenFile]:
        encoder, doc_ids, offsets, ids = (
            TextEncoder(tokenizer_json),
            [],
            [0],
            bytearray(),
        )

        def finalize_file() -> TokenFile:
            return TokenFile(
                pa.array(doc_ids, pa.int64()),
                np.array(offsets),
                encode(np.frombuffer(ids, "<u4")),
            )

        for batch in batches:
            for row_slice, (texts,) in byte_slices(batch["text"]):
                for doc_id, encoded in zip(
                    batch["doc_id"][row_slice].to_pylist(), encoder(texts), strict=True
                ):
                    ids += encoded.tobytes() + end_id_bytes
                    doc_ids.append(doc_id)
                    offsets.append(len(ids) // ID_BYTES)
                    if offsets[-1] >= tokens_per_file:
                        yield finalize_file()
                        doc_ids, offsets, ids = [], [0], bytearray()
        if doc_ids:
            yield finalize_file()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_number, token_file in enumerate(build_files(batches)):
            name = f"part-{partition_id // TASKS_PER_SUBFOLDER:04}/tokens-{partition_id:06}-{file_number:04}-{uuid.uuid4().hex}.dac"
            stats = {
                "n_docs": len(token_file.doc_ids),
                "n_tokens": token_file.offsets[-1],
            }
            stats["n_bytes"] = token_file.write(f"{root}/{name}")
            yield pa.RecordBatch.from_pylist(
                [{"range": partition_id, "number": file_number, "file": name, **stats}]
            )

    # Salt with the source partition id so that heavily duplicated rows are spread across range partitions.
    keyed_df = docs.select(row_key(), F.spark_partition_id().alias("origin"), "text")
    n_bytes = (
        docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)
        ).first()[0]
        or 0
    )
    n_partitions = max(
        1 + n_bytes // BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    sorted_df = keyed_df.repartitionByRange(
        n_partitions, "key", "origin"
    ).sortWithinPartitions("key")
    files_df = materialize(
        sorted_df.select("key.doc_id", "text").mapInArrow(write_partition, FILES_SCHEMA)
    )
    totals_df = with_running_totals(files_df, ["n_tokens"], ["range", "number"])
    index_df = totals_df.selectExpr(
        "file", "n_tokens_so_far - n_tokens AS start", "n_tokens", "n_docs", "n_bytes"
    )
    return write_table(index_df, folder, "index")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as one row per document, with columns ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the offset in the global token stream. ``ids`` packs the token ids as 4-byte little-endian integers.
    """
    root = qualify_path(spark, folder)
    index_df = read_table(spark, folder, "index")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from TokenFile.open(f"{root}/{entry['file']}").documents(
                    entry["start"]
                )

    n_tasks = max(
        index_df.count() // FILES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return index_df.repartitionByRange(n_tasks, "start").mapInArrow(
        read_files, DOCUMENTS_SCHEMA
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` at each distinct stream ``position``. Null and out-of-range positions are dropped."""
    spark = positions.sparkSession
    root = qualify_path(spark, folder)
    index_df = read_table(spark, folder, "index")

    def lookup_in_file(group: pa.Table) -> pa.Table:
        token_file = TokenFile.open(f"{root}/{group['file'][0].as_py()}")
        ids = token_file.tokens(
            group["position"].to_numpy() - group["start"].to_numpy()
        )
        return pa.table(
            {"position": group["position"], "token_id": ids.astype(np.int64)}
        )

    file_bins = F.expr(
        f"explode(sequence(start DIV {TOKENS_PER_LOOKUP}, (start + n_tokens) DIV {TOKENS_PER_LOOKUP}))"
    )
    distinct_df = positions.select(F.col("position").cast("long")).distinct()
    binned_df = distinct_df.withColumn(
        "stretch", F.expr(f"position DIV {TOKENS_PER_LOOKUP}")
    )
    matched_df = binned_df.join(index_df.withColumn("stretch", file_bins), "stretch")
    matched_df = matched_df.filter("start <= position AND position < start + n_tokens")
    return matched_df.groupBy("file", "stretch").applyInArrow(
        lookup_in_file, "position BIGINT, token_id BIGINT"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri):
        return fs.LocalFileSystem(use_mmap=True), local_match[1]
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


register_pickle_by_value(__name__)
