"""Hard negatives of anchor vectors, by exact integer scores from subset-sum tables (the method of Four Russians).

Vectors have integer components. For every eight dimensions, an anchor has a table of the sums of all 256 subsets of its
components. A candidate's components are kept as bit planes: one byte holds the same bit of eight dimensions, and picks a
sum from the table. Adding the sums plane by plane, doubled from each plane to the next, gives the full inner product.

Anchors are the queries and meet every row, in blocks: chunks of ``ANCHORS`` anchors are sent to the tasks that read the
rows. A task returns the first rows it found for each anchor, so no scores are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.workspace import store

ANCHORS = 4_096  # in one chunk, about
ROW_BLOCK, ANCHOR_BLOCK = 4_096, 256
LEAST, MOST = -(1 << 62), 1 << 62


def integer_vector(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; NULL if the vector or one of its components is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row for each list of integers; shorter lists are filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    filled = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    filled[np.arange(filled.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return filled


def _eights(vectors: np.ndarray, groups: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, 8 * groups - vectors.shape[1]))).reshape(len(vectors), groups, 8)


def subset_sums(anchors: np.ndarray, groups: int, kind: type = np.int64) -> np.ndarray:
    """``[group, subset, anchor]``: the sum of the anchor's components in each subset of a group's eight dimensions."""
    parts = _eights(anchors, groups).transpose(1, 2, 0).astype(kind)
    sums = np.zeros((groups, 256, len(anchors)), kind)
    for k in range(8):
        sums[:, 1 << k:2 << k] = sums[:, :1 << k] + parts[:, k, None]
    return sums


def bit_planes(vectors: np.ndarray, groups: int) -> np.ndarray:
    """``[plane, group, row]``: bytes with one bit of eight components each, the sign plane (two's complement) last."""
    planes = int(max(vectors.max(initial=0), -1 - vectors.min(initial=0))).bit_length() + 1
    parts = _eights(vectors, groups)
    return np.stack([np.packbits((parts >> p & 1).astype(np.uint8), axis=2, bitorder="little")[:, :, 0].T for p in range(planes)])


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """``[row, anchor]``: exact inner products, by shifting and adding looked-up sums."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for place, plane in enumerate(planes[::-1]):
        total <<= 1
        for group, byte in enumerate(plane):
            if place:
                total += sums[group][byte]
            else:
                total -= sums[group][byte]
    return total


def first_rows(found: np.ndarray, k: int) -> np.ndarray:
    """Of ``[query, score, id]`` columns, the first ``k`` of each query: higher scores, then smaller ids; repeats once."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    found = found[:, np.r_[True, (found[:, 1:] != found[:, :-1]).any(axis=0)]] if found.shape[1] else found
    start = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - start < k]


def search(rows: DataFrame, anchors: pa.Table, low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """``query, score, id``: for each query the first ``k`` rows that a task finds, over all tasks of ``rows``.

    ``low`` and ``high`` bound the scores: ``[slot, anchor]``, and query ``slot * len(anchors) + anchor``. Rows are of the
    anchor's label, or of others. An anchor never finds itself.
    """
    own = tuple(anchors[c].to_numpy() for c in ("id", "label"))
    shared = rows.sparkSession.sparkContext.broadcast((*own, matrix(anchors["vector"]), low, high))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, low, high = shared.value
        least = low.copy()  # rises to the k-th score found
        held = np.zeros((3, 0), np.int64)
        largest = int(np.abs(vectors).max(initial=0))
        for batch in batches:
            for at in range(0, batch.num_rows, ROW_BLOCK):
                part = batch.slice(at, ROW_BLOCK)
                row_ids, row_labels = (part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                values = matrix(part.column("vector"))
                groups = -(-max(values.shape[1], vectors.shape[1], 1) // 8)
                bound = 16 * groups * largest * (int(np.abs(values).max(initial=0)) + 1)
                planes = bit_planes(values, groups)
                new = [held]
                for a in range(0, len(ids), ANCHOR_BLOCK):
                    b = slice(a, a + ANCHOR_BLOCK)
                    score = scores(planes, subset_sums(vectors[b], groups, np.int32 if bound < 1 << 31 else np.int64))
                    fits = ((row_labels[:, None] == labels[b]) == same_label) & (row_ids[:, None] != ids[b])
                    for slot in range(len(low)):
                        row, anchor = np.nonzero(fits & (score >= least[slot, b]) & (score <= high[slot, b]))
                        new.append(np.stack([slot * len(ids) + a + anchor, score[row, anchor], row_ids[row]]))
                held = first_rows(np.concatenate(new, axis=1), k)
                full = held[:, k - 1:][:, held[0, k - 1:] == held[0, :held.shape[1] - k + 1]] if held.shape[1] >= k else held[:, :0]
                least.reshape(-1)[full[0]] = full[1]
        yield pa.record_batch([pa.array(c) for c in held], ["query", "score", "id"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(find, "query bigint, score bigint, id bigint").distinct()
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``id, label, vector`` rows.

    An anchor's positives are the first other rows of its label. For each, the negatives are the first rows of other
    labels that score between ``percent`` of the positive's score and that score. Vectors hold integers whose products
    fit 64 bits; a shorter vector counts as filled up with zeros. Rows with a NULL take no part, and repeated rows count
    once. Where an anchor's id stands on several rows, its smallest label and vector are used.
    """
    rows = rows.select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<bigint>")).dropna()
    anchors = store(rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own"))
                    .select("id", "own.label", "own.vector"), "anchors")
    chunks = max(1, -(-anchors.count() // ANCHORS))
    found = []
    for chunk in range(chunks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(chunks)) == chunk).toArrow()
        n = own.num_rows
        near = search(rows, own, np.full((1, n), LEAST), np.full((1, n), MOST), True, positives).toArrow()
        anchor, slot = near["query"].to_numpy(), near["rank"].to_numpy() - 1
        score, ids = np.full((positives, n), LEAST), np.zeros((positives, n), np.int64)
        score[slot, anchor], ids[slot, anchor] = near["score"].to_numpy(), near["id"].to_numpy()
        known = score > LEAST
        low = np.where(known, -(np.where(known, -score, 0) * percent // 100), MOST)
        hard = search(rows, own, low, score, False, negatives)
        queries = rows.sparkSession.createDataFrame(pa.table({
            "query": slot * n + anchor, "anchor_id": own["id"].to_numpy()[anchor], "positive_id": ids[slot, anchor],
            "positive_score": score[slot, anchor]}))
        found.append(store(hard.join(queries, "query").select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "hard-negatives"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives in ``embeddings`` for every hundredth row; every seventh row first moves to the next of ten labels."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(rows.select(F.col("vec_id").alias("id"), label.alias("label"), integer_vector(F.col("embedding"), 256).alias("vector")),
                          F.col("id") % 100 == 0)
