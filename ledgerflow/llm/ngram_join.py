"""Documents linked by shingle overlap: a parity-sketch join.

A document's set is its distinct shingles (runs of ``size`` words, ASCII letters lower-cased). Two documents link when
their sets' Jaccard similarity reaches ``percent`` hundredths. Each shingle flips one bit of a long parity sketch, so
the number of bits in which two sketches differ never exceeds the symmetric difference of the sets. Similar documents
of one size band differ in at most ``d`` bits; cut into more than ``d`` segments, their sketches agree in one. Documents
meet by the content of their segments, are filtered by the distance of short sketches, and then compared exactly.

Segments with few set bits match by chance, so a document emits the ``d + 1`` that hold most shingles, the first of equals.
Segments that two documents share stand in the same order in both, so the first of these is among them. Segments without a
set bit are left out. Where a document has fewer others, it emits all and goes on with another cut; two documents can miss each other in one cut only if both lack segments
there, and then both are in the next. After the last cut such documents also meet by their empty segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.linking import Forest, IdFilter, components, star_groups, verified_links
from ledgerflow.llm.text_hash import blocks, mix, shingle_sets
from ledgerflow.workspace import store

CUTS = 6
SKETCH_BITS = 2048


def similar(common: int, union: int, percent: int) -> bool:
    return 100 * common >= percent * union


class Bands:
    """Size bands, the largest symmetric difference of a similar pair in each, and the segments that gives."""

    def __init__(self, percent: int):
        self.percent = percent
        self.growth = max(1.25, 100 / percent)
        self.first = [1]

    def of(self, n: int) -> int:
        while self.first[-1] <= n:
            self.first.append(max(self.first[-1] + 1, int(self.first[-1] * self.growth)))
        return int(np.searchsorted(self.first, n, side="right")) - 1

    def holding(self, n: int) -> range:
        """Bands of the smaller documents that one with ``n`` shingles can link with, its own band included."""
        return range(self.of(-(-n * self.percent // 100)), self.of(n) + 1)

    def difference(self, band: int) -> int:
        self.of(self.first[band])
        return (self.first[band + 1] - 1) * (100 - self.percent) // self.percent


def segment_keys(shingles: np.ndarray, bands: Bands) -> np.ndarray:
    """The keys of one sorted shingle set: contents of its sketch segments, for each band and cut it belongs to."""
    keys = []
    for band in bands.holding(len(shingles)):
        enough = bands.difference(band) + 1
        segments = np.uint64(enough + enough // 7 + 1 if enough > 1 else 1)
        for cut in range(CUTS):
            bits = shingles if cut == 0 else np.sort(mix(shingles + np.uint64(cut)))
            segment = ((bits >> np.uint64(32)) * segments) >> np.uint64(32)
            start = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
            salt = np.uint64((band * CUTS + cut) << 40)
            found = mix(np.bitwise_xor.reduceat(bits, start) + mix(segment[start] + salt))
            fullest = np.argsort(-np.diff(np.r_[start, len(bits)]), kind="stable")
            keys.append(found[fullest[:enough]])
            if len(found) >= enough:
                break
        else:
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), segment)
            keys.append(mix(mix(empty + salt)))
    return np.concatenate(keys)


def signature(shingles: np.ndarray) -> np.uint64:
    """One value for equal sets."""
    return mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def document_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``node``: a value equal sets share (NULL for empty ones)."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column("text")):
                sets = list(shingle_sets(batch.column("text").slice(a, b - a), size))
                counts = np.array([len(s) for s in sets], np.int64)
                nodes = np.array([signature(s) for s in sets], np.uint64).view(np.int64)
                yield pa.record_batch([batch.column("doc_id").slice(a, b - a), pa.array(counts), pa.array(nodes, mask=counts == 0)],
                                      ["doc_id", "n_shingles", "node"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(describe, "doc_id bigint, n_shingles bigint, node bigint")


def document_keys(docs: DataFrame, size: int, percent: int) -> DataFrame:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in batches:
            for a, b in blocks(batch.column("text")):
                keys, nodes = {}, []
                for shingles in shingle_sets(batch.column("text").slice(a, b - a), size):
                    if len(shingles):
                        node = signature(shingles)
                        if node not in keys:
                            keys[node] = segment_keys(shingles, bands)
                if keys:
                    nodes = np.repeat(np.fromiter(keys, np.uint64), [len(k) for k in keys.values()])
                    yield pa.record_batch([_signed(np.concatenate(list(keys.values()))), _signed(nodes)], ["key", "node"])

    return docs.select("text").mapInArrow(emit, "key bigint, node bigint")


def _compare(size: int, percent: int):
    def compare(rows: pa.Table, part: np.ndarray, forest: Forest) -> None:
        texts = rows["text"].combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        sets = [s for a, b in blocks(texts) for s in shingle_sets(texts.slice(a, b - a), size)]
        n = np.array([len(s) for s in sets])
        sketches = np.stack([np.packbits(np.bincount(s & np.uint64(SKETCH_BITS - 1), minlength=SKETCH_BITS).astype(np.uint8) & 1)
                             for s in sets]).view(np.uint64)
        both = len(np.unique(part)) > 1
        for i in range(len(sets) - 1):
            least, most = np.minimum(n[i + 1:], n[i]), np.maximum(n[i + 1:], n[i])
            near = (100 * least >= percent * most) & (forest.roots()[i + 1:] != forest.find(i))
            if both:
                near &= part[i + 1:] != part[i]
            others = np.flatnonzero(near) + i + 1
            distance = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
            for j in others[distance * (100 + percent) <= (n[others] + n[i]) * (100 - percent)]:
                if forest.find(i) != forest.find(j):
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if similar(common, n[i] + n[j] - common, percent):
                        forest.join(i, j)

    return compare


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Documents with a null or blank text have no shingles and stand alone. Equal sets are one node of the join, so
    copies cost nothing more. Rows that share a ``doc_id`` may have different texts; each is then judged on its own text,
    and what links to one links to the other. A row without an id gets a NULL component. Sets are compared by 64-bit hashes of their shingles.
    """
    sets = store(document_sets(docs, size), "shingle-sets")
    first = sets.where("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("weight"))
    groups = star_groups(document_keys(docs, size, percent))
    members = store(groups.join(first, "node").select("hub", F.col("first_id").alias("node"), "weight"), "shingle-groups")
    wanted = IdFilter(members, "node")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("node"), "text").where(wanted.may_hold("node"))
    links = verified_links(members, texts, _compare(size, percent), "shingle")
    reached = components(links, "shingle").select(F.col("node").alias("first_id"), "component")
    return (sets.join(first.select("node", "first_id"), "node", "left").join(reached, "first_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
                    .alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` linked at nine tenths of their three-word shingles."""
    return link_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=3, percent=90)
