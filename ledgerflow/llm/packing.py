"""Packing documents into token sequences of near-equal length by multiway differencing.

A document's tokens end with one end token. Documents longer than a sequence fill whole sequences first; what is left
of them, and every shorter document, is a piece. A task packs its pieces in groups of ``GROUP``: Karmarkar-Karp
differencing keeps partial partitions of the pieces into ``k`` windows, and always merges the two with the largest
spread so that large sums meet small ones. ``k`` starts at the fewest windows that can hold the tokens and rises while
the fullest exceeds the capacity. No data moves between tasks, so a lost executor costs its own tasks again.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text_hash import blocks

GROUP = 1_000
CACHED_CHUNKS = 400_000
KEPT_CHUNKS = 100_000  # from one task to the worker's next


def spread_evenly(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each size, so that the windows' sums are as equal as differencing makes them."""
    heap = [(-int(s), i) for i, s in enumerate(sizes)]
    sums: dict[int, np.ndarray] = {}
    heapq.heapify(heap)
    merged = []
    following = len(sizes)

    def take() -> tuple[int, np.ndarray]:
        _, i = heapq.heappop(heap)
        if i < len(sizes):
            alone = np.zeros(windows, np.int64)
            alone[0] = sizes[i]
            return i, alone
        return i, sums.pop(i)

    while len(heap) > 1:
        (a, left), (b, right) = take(), take()
        total = left + right[::-1]
        order = np.argsort(-total, kind="stable")
        total = total[order]
        sums[following] = total - total[-1]
        heapq.heappush(heap, (-int(sums[following][0]), following))
        merged.append((a, b, order))
        following += 1
    place: dict[int, np.ndarray] = {following - 1: np.arange(windows)}
    for made, (a, b, order) in zip(range(following - 1, len(sizes) - 1, -1), reversed(merged)):
        slots = np.empty(windows, np.int64)
        slots[order] = place.pop(made)
        place[a], place[b] = slots, slots[::-1]
    return np.array([place[i][0] for i in range(len(sizes))], np.int64)


def fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size (none above ``capacity``), with as few windows as differencing needs."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = spread_evenly(sizes, windows)
        if np.bincount(window, weights=sizes).max() <= capacity:
            return window
        windows += 1


class ChunkTokenizer:
    """Token ids of whole texts from cached ids of their chunks between spaces.

    The vocabulary's words never span white space, so a text's ids are those of its chunks in order. It has small
    letters only, so texts are lower-cased first, except where that depends on the neighbours (a final sigma) or could
    make a special token. A word and the stop or comma after it are separate words of the vocabulary.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core for each task
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[str, bytes] = {"": b""}
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._learn([".", ","])

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks; those of letters only many at a time, as each ends with its only word-end token."""
        words = [c for c in chunks if c.isalpha()]
        groups = [words[i:i + 200] for i in range(0, len(words), 200)]
        others = [c for c in chunks if not c.isalpha()]
        for group, found in zip(groups, self._tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = (4 * (np.flatnonzero(self._ends_word[ids]) + 1)).tolist()
            if len(ends) != len(group):
                others += group
                continue
            data = ids.tobytes()
            self._known.update(zip(group, (data[a:b] for a, b in zip([0, *ends], ends))))
        for chunk, found in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self._known[chunk] = array("I", found.ids).tobytes()

    def _missing(self, chunks: list[list[str]]) -> tuple[list[str], list[str]]:
        """Chunks to encode, and words with a stop or comma after them, which follow from those."""
        missing = set().union(*chunks).difference(self._known)
        closed = [c for c in missing if c[-1] in ".," and c[:-1].isalpha()]
        return list(missing.difference(closed).union(c[:-1] for c in closed).difference(self._known)), closed

    def shrink(self, chunks: int) -> None:
        """Keep this many of the known chunks; frequent ones were met first."""
        self._known = dict(islice(self._known.items(), chunks))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        chunks = [(t if "\u03a3" in t or "<|" in t else t.lower()).replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
                  for t in texts]
        words, closed = self._missing(chunks)
        if len(self._known) + len(words) + len(closed) > CACHED_CHUNKS:
            self.shrink(CACHED_CHUNKS // 2)
            words, closed = self._missing(chunks)
        self._learn(words)
        for c in closed:
            self._known[c] = self._known[c[:-1]] + self._known[c[-1]]
        return [b"".join(map(self._known.__getitem__, c)) for c in chunks]


_tokenizers: dict[int, ChunkTokenizer] = {}  # a worker serves many tasks


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """One row for each piece: ``doc_id, start, length, doc_tokens, sequence_id, offset`` and ``ids``.

    ``start`` counts the document's ids before the piece, ``offset`` the sequence's. ``ids`` holds little-endian 32-bit
    ids. A null or empty text has the end token only. Every row of ``docs`` is packed, also repeated ones and those
    without an id. The file is read once, on the driver, and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.get(key := hash(definition.value)) or _tokenizers.setdefault(key, ChunkTokenizer(definition.value))
        following = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []

        def rows(pieces: list[tuple], window: np.ndarray) -> pa.RecordBatch:
            nonlocal following
            order = np.argsort(window, kind="stable")
            length = np.array([len(pieces[i][3]) // 4 for i in order], np.int64)
            window = window[order]
            first = np.r_[True, window[1:] != window[:-1]]
            before = np.cumsum(length) - length
            offset = before - np.maximum.accumulate(np.where(first, before, 0))
            sequence = following + np.cumsum(first) - 1
            following = int(sequence[-1]) + 1
            ids, starts, totals, tokens = zip(*(pieces[i] for i in order))
            return pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(length), pa.array(totals, pa.int64()),
                 pa.array(sequence), pa.array(offset), pa.array(tokens, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for a, b in blocks(batch.column("text")):
                whole = []
                ids = batch.column("doc_id").slice(a, b - a).to_pylist()
                for doc_id, tokens in zip(ids, tokenizer.encode(batch.column("text").slice(a, b - a).to_pylist())):
                    tokens += end
                    n = len(tokens) // 4
                    full = n - n % capacity
                    whole += [(doc_id, k, n, tokens[4 * k:4 * (k + capacity)]) for k in range(0, full, capacity)]
                    if n > full:
                        waiting.append((doc_id, full, n, tokens[4 * full:]))
                if whole:
                    yield rows(whole, np.arange(len(whole)))
                while len(waiting) >= GROUP:
                    group, waiting = waiting[:GROUP], waiting[GROUP:]
                    yield rows(group, fit(np.array([len(p[3]) // 4 for p in group]), capacity))
        tokenizer.shrink(KEPT_CHUNKS)
        if waiting:
            yield rows(waiting, fit(np.array([len(p[3]) // 4 for p in waiting]), capacity))

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        pack, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` packed into sequences of 4096 tokens; pieces carry the checksum of their ids."""
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
