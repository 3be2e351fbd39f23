"""Searching a table of vectors with a set of query vectors, in blocks.

Vectors and queries are packed into blocks of bounded size. Every block of
queries meets every block of vectors in some task, and only the best of each
meeting go on, so no task holds more than two blocks and no pairs are listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTRY_ROWS = 1024
QUERY_ROWS = 1024
_BLOCK = "size int, ids binary, vectors binary, extra binary"


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vector): rows of `table` (vec_id, embedding) that can be
    compared. Left out are null ids and vectors that are null, empty or hold
    null or non-finite components, and vectors of another length than most.
    Of rows that share a vec_id, that with the least vector stands for all.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(sound & (F.size("embedding") > 0) & F.col("vec_id").isNotNull())
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    rows = rows.where(F.size("embedding") == (lengths[0]["n"] if lengths else 0))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("vector"))


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """(vector, ids): every distinct vector once, with its `k` smallest ids.
    Equal vectors score alike and ties go to smaller ids, so no others can be
    among the best `k`."""
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    first = vectors.withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= k)
    return first.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as rows of float64."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(column), -1)


def pack(rows: DataFrame, most: int, describe: Callable[[np.ndarray], tuple[np.ndarray, bytes]]) -> DataFrame:
    """Packs rows (ids: array<long>, vector) of each task into blocks.

    describe: gets a block's vectors; returns the order in which to store
    them, and bytes to store beside them. `ids` are padded with -1.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, most):
                part = batch.slice(lo, most)
                vectors, lists = matrix(part.column("vector")), part.column("ids").to_pylist()
                width = max(map(len, lists))
                ids = np.array([x + [-1] * (width - len(x)) for x in lists], np.int64)
                order, extra = describe(vectors)
                values = [[len(lists)], [ids[order].tobytes()], [vectors[order].tobytes()], [extra]]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, (pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)], names=["size", "ids", "vectors", "extra"])

    return rows.select("ids", "vector").mapInArrow(packed, _BLOCK)


Search = Callable[[np.ndarray, bytes, np.ndarray, bytes], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def search(entries: DataFrame, queries: DataFrame, k: int, best_of: Search, score: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` best ids of every query, ties
    to the smaller id, the query's own id left out.

    entries, queries: packed blocks. best_of: gets the vectors and extra bytes
    of a query block and of an entry block; yields for each query its number,
    at least its `k + 1` best entries there if so many may count, and their
    scores. score: the type of the scores.
    """
    # Every group gets a copy of the queries, so there are no more of them than
    # keep all cores busy, whatever the number of shuffle partitions.
    spark = entries.sparkSession
    groups = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    left = entries.select(*(F.col(c).alias(f"e_{c}") for c in entries.columns), F.pmod(F.xxhash64("ids"), F.lit(groups)).alias("met"))
    right = queries.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    kind = pa.int64() if score == "long" else pa.float64()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                asked = np.frombuffer(x["ids"], np.int64)
                ids = np.frombuffer(x["e_ids"], np.int64).reshape(x["e_size"], -1)
                q, e = (np.frombuffer(x[c]).reshape(x[n], -1) for c, n in (("vectors", "size"), ("e_vectors", "e_size")))
                found: list[tuple[np.ndarray, ...]] = []
                for query, entry, scores in best_of(q, x["extra"], e, x["e_extra"]):
                    who, value = ids[entry].ravel(), np.repeat(scores, ids.shape[1])
                    real = (who >= 0) & (who != asked[query])
                    who, value = who[real], value[real]
                    top = np.lexsort((who, -value))[:k]
                    found.append((np.full(len(top), asked[query]), who[top], value[top]))
                if found:
                    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), kind), strict=True)], names=["query_id", "vec_id", "score"])

    # The copies are many times larger than the table they come from, by which
    # Spark would judge whether they can be broadcast through the driver.
    met = left.join(right.hint("merge"), "met").drop("met").mapInArrow(meet, f"query_id long, vec_id long, score {score}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def query_rows(vectors: DataFrame, chosen: Column) -> DataFrame:
    """The chosen vectors as rows to pack, in as many tasks as they fill blocks:
    every block of entries is copied for each block of queries it meets."""
    asking = vectors.where(chosen).select(F.array("vec_id").alias("ids"), "vector")
    return asking.repartition(1 + asking.count() * 10 // (9 * QUERY_ROWS))


def top_entries(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the `k` highest scores and of all that tie with the last."""
    if len(scores) <= k:
        return np.arange(len(scores))
    return np.flatnonzero(scores >= np.partition(scores, -k)[-k])
