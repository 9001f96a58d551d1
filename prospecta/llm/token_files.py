"""Encodes a corpus into token files, each a wavelet matrix, in the order of document ids."""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prospecta.llm import task_files
from prospecta.llm.tables import stored, table
from prospecta.llm.tokens import encoder
from prospecta.llm.wavelet_matrix import WaveletMatrix
from prospecta.session import scratch_path

END = 2
FILE_TOKENS = 1 << 22
TOKENIZER = "word_bpe_49k.json"


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end: int = END, key: str = "doc_id") -> DataFrame:
    """Write the ids of ``text``, each document ending with ``end``, to files in ``folder``.

    Returns a row for each file: its ``path``, the documents' ``keys``, and ``start``, the
    number of ids in all files before it. Documents are in ascending order of ``key``, nulls
    first, and of a checksum of the text where keys repeat. Null texts only have the end id.
    A task that runs again writes new files; those of the attempt that counted are returned.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        keys, ids, size = [], [], 0

        def file() -> pa.RecordBatch:
            path = f"{folder}/{part:06d}-{number:04d}-{uuid.uuid4().hex}.wavm"
            matrix = WaveletMatrix.of(np.concatenate(ids), np.array([len(i) for i in ids]))
            with task_files.create(path) as out:
                out.write(matrix.to_bytes())
            row = [path], pa.array([part], pa.int32()), pa.array([number], pa.int32()), [size], pa.array([keys], pa.list_(pa.int64()))
            return pa.RecordBatch.from_pydict(dict(zip(("path", "part", "number", "n_ids", "keys"), row)))

        for rows in batches:
            for name, own in zip(rows["key"].to_pylist(), encode(rows["text"].to_pylist())):
                keys.append(name)
                ids.append(np.append(own, np.uint32(end)))
                size += len(ids[-1])
                if size >= FILE_TOKENS:
                    yield file()
                    keys, ids, size, number = [], [], 0, number + 1
        if ids:
            yield file()

    ordered = docs.select(F.col(key).alias("key"), F.col("text").cast("binary").alias("text")).withColumn("sum", F.xxhash64("text"))
    ordered = ordered.repartitionByRange("key", "sum").sortWithinPartitions("key", "sum").select("key", "text")
    files = stored(ordered.mapInArrow(write, "path string, part int, number int, n_ids long, keys array<bigint>"), "token-files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return files.select("path", "keys").join(starts, "path")


def read_token_files(files: DataFrame) -> DataFrame:
    """From each file, its documents: ``key``, ``start`` among the ids of the whole corpus,
    ``n_tokens``, and the CRC-32 of the ids as little-endian 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (r for b in batches for r in b.to_pylist()):
            matrix = WaveletMatrix.from_bytes(task_files.read(file["path"]))
            ids, ends = matrix.ids().astype("<u4"), np.cumsum(matrix.lengths, dtype=np.int64)
            starts = ends - matrix.lengths
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
            columns = pa.array(file["keys"], pa.int64()), file["start"] + starts, matrix.lengths.astype(np.int64), sums
            yield pa.RecordBatch.from_pydict(dict(zip(("key", "start", "n_tokens", "ids_crc32"), map(pa.array, columns))))

    return files.repartition(files.count() or 1).mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents into token files and list what the files hold. The tokenizer
    file is the word-level one in the folder that TOKENIZER_DIR names, unless given."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    files = write_token_files(table(spark, folder, "documents"), tokenizer, scratch_path(spark, "tokens"))
    return read_token_files(files).withColumnRenamed("key", "doc_id")
