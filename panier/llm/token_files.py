"""Token ids as Parquet files that can be read selectively.

Each row is one document: its id, chosen metadata, its position in the
corpus and its token ids as a list column. Documents lie in ascending order
of `doc_id`, over the files and within them, so page indexes let a reader of
an id range skip all other pages, and a reader of the metadata never touches
the tokens. Token ids are dictionary-encoded (a vocabulary of 50,000 takes 16
bits an id before compression); ids and positions are delta-encoded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from .tokens import encoder

ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1000


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, metadata: tuple[str, ...] = (), special_tokens: bool = False
) -> None:
    """Encodes every whole text of `docs` and writes the files to `path`.

    tokenizer: content of a `tokenizers` file. end_id: appended to every
    document. metadata: further columns of `docs` to keep beside the ids.
    special_tokens: whether their strings within texts become special tokens,
    as the tokenizer reads them by default, or stay text.
    Null or empty text gives the end id alone. Null ids come first; rows that
    share an id stand next to each other, ordered by text.
    """
    kept = docs.select("doc_id", *metadata, "text")
    by_id = kept.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = StructType(
        [*(f for f in kept.schema.fields if f.name != "text")]
        + [StructField("part", IntegerType()), StructField("part_start", LongType()), StructField("n_tokens", LongType())]
        + [StructField("tokens", ArrayType(IntegerType(), False))]
    )
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, part, at = encoder(tokenizer, special_tokens).ids, TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in _slices(batch):
                encoded = [ids(text) + end for text in rows.column("text").to_pylist()]
                sizes = np.array([len(x) // 4 for x in encoded], np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
                columns = [rows.column(c) for c in rows.schema.names if c != "text"]
                own = [pa.array(np.full(len(sizes), part, np.int32)), pa.array(at + offsets[:-1]), pa.array(sizes), tokens]
                yield pa.RecordBatch.from_arrays(columns + own, names=schema.names)
                at += int(offsets[-1])

    writer = by_id.mapInArrow(encode, schema).write
    options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.row.count.limit": PAGE_ROWS,
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.enable.dictionary": "true",
        "parquet.enable.dictionary#doc_id": "false",
        "parquet.enable.dictionary#part_start": "false",
        "parquet.enable.dictionary#n_tokens": "false",
    }
    writer.options(**options).parquet(path)


def _slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Short runs of a batch, which bound the memory of what is made from them."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents at `path`; `start` counts the ids of all documents before."""
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("base"))
    columns = [c for c in files.columns if c not in ("part", "part_start", "n_tokens", "tokens")]
    # One row per writing task, so small at any size of the corpus.
    return files.join(F.broadcast(bases), "part").select(*columns, (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "tokens")


def with_checksums(documents: DataFrame) -> DataFrame:
    """Replaces `tokens` by `ids_crc32`, the CRC-32 of the ids as little-endian
    unsigned 32-bit integers."""
    schema = StructType([*(f for f in documents.schema.fields if f.name != "tokens"), StructField("ids_crc32", LongType())])

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ids = memoryview(tokens.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
            ends = tokens.offsets.to_numpy().astype(np.int64) * 4
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            columns = [batch.column(c) for c in batch.schema.names if c != "tokens"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(crc, pa.int64())], names=schema.names)

    return documents.mapInArrow(checksums, schema)
