"""Aligning the tokens of two tokenizers over the same bytes.

Both token lists of a text end at the same byte now and then. An index from end to token for each list, and the
intersection of their keys, gives these places; in order, they cut both lists into groups. Inside a group, tokens whose
bytes overlap are linked.

A token of either vocabulary never spans the end of a word and the blank after it, so texts are cut there, and each
distinct chunk is encoded and aligned once. How often an id pair is linked in the whole corpus is known only after all
texts are read, so each document's links are stored as pairs with counts and looked up in a second pass.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.linking import left_join_few
from ledgerflow.llm.text_hash import blocks, encoded
from ledgerflow.workspace import store

CHUNK = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_BLANK = re.compile(r"[^\S \n]")
CACHED_CHARS = 6_000_000
SHARED_PAIRS = 1 << 20


def index_by_end(ends: np.ndarray, size: int) -> np.ndarray:
    """For each place in ``size`` bytes how many tokens have ended there, or 0 where none ends."""
    index = np.zeros(size + 1, np.int64)
    index[ends] = np.arange(1, len(ends) + 1)
    return index


def decimals(numbers: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers as ASCII digits, each followed by its mark, and where each ends (one more entry, the start)."""
    digits = np.ones(len(numbers), np.int64)
    for power in range(1, len(str(numbers.max(initial=0)))):
        digits += numbers >= 10 ** power
    ends = np.concatenate([[0], np.cumsum(digits + 1)])
    text = np.empty(ends[-1], np.uint8)
    text[ends[1:] - 1] = marks
    at, place = np.arange(len(numbers)), ends[1:] - 2
    while len(at):
        numbers, last = np.divmod(numbers, 10)
        text[place] = last + ord("0")
        more = place > ends[at]
        at, place, numbers = at[more], place[more] - 1, numbers[more]
    return text, ends


def spelled(ids: np.ndarray, sizes: np.ndarray, vocabulary: list[bytes], codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the tokens of each text, ``sizes`` of them, join to its bytes: ``lengths`` of ``codes``."""
    tokens = [vocabulary[i] for i in ids.tolist()]
    ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))])
    own = np.diff(ends[np.concatenate([[0], np.cumsum(sizes)])])
    same = own == lengths
    joined = np.frombuffer(b"".join(tokens), np.uint8)[np.repeat(same, own)]
    same[np.repeat(np.arange(len(lengths)), np.where(same, lengths, 0))[joined != codes[np.repeat(same, lengths)]]] = False
    return same


class Aligner:
    """Groups and links of whole texts, from those of their chunks; chunks met before are kept."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core for each task
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._first = Tokenizer.from_str(byte_definition)
        self._first.encode_special_tokens = True
        self._second = SentencePieceProcessor(model_proto=piece_model)
        byte_of = {c: i for i, c in enumerate(_byte_letters())}
        vocabulary = self._first.get_vocab()
        self._bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self._bytes_a[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        piece = self._second.id_to_piece
        self.second_ids = self._second.get_piece_size()
        self._bytes_b = [bytes([int(piece(i)[3:-1], 16)]) if self._second.is_byte(i) else piece(i).replace("▁", " ").encode()
                         for i in range(self.second_ids)]
        self._length_a, self._length_b = (np.array([*map(len, x)], np.int64) for x in (self._bytes_a, self._bytes_b))
        self.pair_type = "int" if len(self._bytes_a) * self.second_ids < 1 << 31 else "bigint"
        self._clear()

    def _clear(self) -> None:
        self._place: dict[str, int] = {}
        self._groups: list[bytes] = []
        self._links: list[bytes] = []
        self._sizes = array("q")  # tokens of either kind and groups; -1 where the bytes differ
        self._chars = 0

    def _align(self, chunks: list[str], a: list[list[int]], b: list[list[int]]) -> None:
        """Keep the groups and links of new chunks, from their tokens of either kind; all chunks are aligned at once."""
        codes, bounds = encoded(pa.array(chunks, pa.string()))
        lengths = np.diff(bounds)
        size_a, size_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in ((a, size_a), (b, size_b)))
        whole = spelled(ids_a, size_a, self._bytes_a, codes, lengths) & spelled(ids_b, size_b, self._bytes_b, codes, lengths)
        ids_a, ids_b = ids_a[np.repeat(whole, size_a)], ids_b[np.repeat(whole, size_b)]
        stops = np.cumsum(lengths[whole])
        ends_a, ends_b = np.cumsum(self._length_a[ids_a]), np.cumsum(self._length_b[ids_b])
        index_a, index_b = (index_by_end(ends, lengths[whole].sum()) for ends in (ends_a, ends_b))

        common = np.flatnonzero((index_a > 0) & (index_b > 0))
        to_a, to_b = index_a[common], index_b[common]
        size = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
        place_a = np.arange(len(ids_a)) + np.repeat(to_b - size[1], size[0])  # a group's first tokens, then its second ones
        place_b = np.arange(len(ids_b)) + np.repeat(to_a, size[1])
        ids, marks = np.empty(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
        ids[place_a], ids[place_b] = ids_a, ids_b
        marks[place_a[to_a - 1]], marks[place_b[to_b - 1]] = ord("|"), ord(";")
        text, written = decimals(ids, marks)
        text, cuts = text.tobytes(), [0, *written[index_a[stops] + index_b[stops]].tolist()]

        met = np.flatnonzero(index_a + index_b)  # between two of these places one token of either kind covers all bytes
        links = ids_a[np.searchsorted(ends_a, met)] * self.second_ids + ids_b[np.searchsorted(ends_b, met)]
        links = links.astype(np.int32 if self.pair_type == "int" else np.int64)
        width, links = links.itemsize, links.tobytes()
        ends = [0, *(np.searchsorted(met, stops, side="right") * width).tolist()]

        known, broken = len(self._groups), int(len(chunks) - whole.sum())
        order = chain(compress(chunks, whole), compress(chunks, ~whole))
        self._place.update(zip(order, range(known, known + len(chunks))))
        self._groups += [text[i:j - 1] for i, j in pairwise(cuts)] + [b""] * broken
        self._links += [links[i:j] for i, j in pairwise(ends)] + [b""] * broken
        groups = np.diff(np.searchsorted(common, stops, side="right"), prepend=0)
        self._sizes.frombytes(np.stack([size_a[whole], size_b[whole], groups], axis=1).tobytes())
        self._sizes.extend([-1] * (3 * broken))
        self._chars += sum(map(len, chunks))

    def _learn(self, chunks: list[str]) -> None:
        """Encode and align new chunks.

        The second tokenizer puts a blank before each text but an empty one. A chunk with its own blank leaves that to it;
        any other follows a line feed, which never joins its neighbours, and the tokens of the two are taken off again.
        """
        own_blank = [len(c) > 1 and c[0] == " " for c in chunks]
        first = self._first.encode_batch_fast(chunks, add_special_tokens=False)
        second = self._second.encode([c[1:] if own else f"\n{c}" for c, own in zip(chunks, own_blank)], num_threads=1)
        self._align(chunks, [x.ids for x in first], [x if own else x[2:] for x, own in zip(second, own_blank)])

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], list[np.ndarray]]:
        """For each text its tokens of either kind and groups, the digest of its groups, and its links as coded id pairs."""
        if self._chars > CACHED_CHARS:
            self._clear()
        chunks = [([f" {t}"] if OTHER_BLANK.search(t) else CHUNK.findall(f" {t}")) if t else [] for t in texts]
        if new := list(set().union(*chunks).difference(self._place)):
            self._learn(new)
        table = np.frombuffer(self._sizes, np.int64).reshape(-1, 3).copy()
        count = np.fromiter(map(len, chunks), np.int64, len(texts))
        places = [*map(self._place.__getitem__, chain.from_iterable(chunks))]
        bounds = np.concatenate([[0], np.cumsum(count)])
        found = table[places]
        broken = np.concatenate([[0], np.cumsum(found[:, 0] < 0)])
        sums = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(found, axis=0)])
        whole = (count > 0) & (np.diff(broken[bounds]) == 0)
        sizes = np.where(whole[:, None], np.diff(sums[bounds], axis=0), 0)
        digests, links = [""] * len(texts), [np.zeros(0, np.int64)] * len(texts)
        for i in np.flatnonzero(whole).tolist():
            at = places[bounds[i]:bounds[i + 1]]
            digests[i] = sha256(b";".join([self._groups[k] for k in at])).hexdigest()
            links[i] = np.frombuffer(b"".join([self._links[k] for k in at]), np.int32 if self.pair_type == "int" else np.int64)
        return sizes, digests, links


def _byte_letters() -> list[str]:
    """The letters that stand for the 256 bytes in byte-level vocabularies: printable ones for themselves, then from U+0100."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


_aligners: dict[int, Aligner] = {}  # a worker serves many tasks


def aligned(docs: DataFrame, byte_file: str, piece_file: str) -> tuple[DataFrame, int]:
    """``row, doc_id, n_a, n_b, n_groups, n_links, groups_sha256`` and ``links`` of each document, and the code's divisor.

    ``links`` has each linked id pair (first id times the divisor, plus second id) with the number of its links.
    """
    with open(byte_file, encoding="utf-8") as first, open(piece_file, "rb") as second:
        files = (first.read(), second.read())
    whole = Aligner(*files)
    kind = pa.int32() if whole.pair_type == "int" else pa.int64()
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligners.get(key := hash(shared.value)) or _aligners.setdefault(key, Aligner(*shared.value))
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for a, b in blocks(batch.column("text")):
                sizes, digests, links = aligner.align(batch.column("text").slice(a, b - a).to_pylist())
                pairs = [np.unique(own, return_counts=True) for own in links]
                ends = np.cumsum([0, *(len(p) for p, _ in pairs)])
                held = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate([p[0] for p in pairs]), kind), pa.array(np.concatenate([p[1] for p in pairs]), pa.int32())], ["pair", "n"])
                yield pa.record_batch(
                    [pa.array(np.arange(row, row + b - a)), batch.column("doc_id").slice(a, b - a), *map(pa.array, sizes.T),
                     pa.array([*map(len, links)], pa.int64()), pa.array(digests, pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), held)],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])
                row += b - a

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
             f"links array<struct<pair:{whole.pair_type},n:int>>"), whole.second_ids


def count_links(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """``rows`` with ``n_best`` and ``count_sum`` over their ``links``, from ``pair, count, best`` of the corpus.

    The ``SHARED_PAIRS`` most frequent pairs are sent to all tasks. Rarer ones, none of them frequent, are joined.
    """
    frequent = pairs.orderBy(F.desc("count"), "pair").limit(SHARED_PAIRS).toArrow().sort_by("pair")
    shared = rows.sparkSession.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "count", "best")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = shared.value
        for batch in batches:
            links = batch.column("links")
            pair, n = (links.flatten().field(k).to_numpy() for k in (0, 1))
            owner = np.repeat(np.arange(len(links)), links.value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            found = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            sums = [np.zeros(len(links), np.int64) for _ in range(2)]
            for total, value in zip(sums, (best, count)):
                np.add.at(total, owner[found], n[found].astype(np.int64) * value[at[found]])
            rest = np.flatnonzero(~found)
            ends = np.searchsorted(owner[rest], np.arange(len(links) + 1))
            yield pa.record_batch(
                [*(batch.column(c) for c in names), *map(pa.array, sums),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links.flatten().take(pa.array(rest)))], [*names, "n_best", "count_sum", "rare"])

    names = [c for c in rows.columns if c != "links"]
    kinds = dict(rows.dtypes)
    counted = store(rows.mapInArrow(run, ", ".join([*(f"{c} {kinds[c]}" for c in names), "n_best bigint, count_sum bigint", f"rare {kinds['links']}"])), "aligned")
    rare = counted.select("row", F.inline("rare")).join(pairs, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("rare_best"), F.sum(F.col("n") * F.col("count")).alias("rare_sum"))
    return (left_join_few(counted, store(rare, "rare-links"), "row")
            .withColumn("n_best", F.col("n_best") + F.coalesce("rare_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("rare_sum", F.lit(0)))
            .select(*names, "n_best", "count_sum"))


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> tuple[DataFrame, DataFrame]:
    """The documents' alignments, and the linked id pairs of the corpus.

    The first has ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for each row of ``docs``: the
    tokens of either kind, the groups, the links, those of them whose pair is the most frequent one of its second id, and
    the sum of the pairs' counts. The second has ``a_id, b_id, count, best``. The first file is a byte-level vocabulary, the
    second a piece model, which puts a blank before a text; the first gets one too. Null and empty texts, and texts that one
    of the tokenizers does not give back byte for byte, have no tokens.
    """
    rows, divisor = aligned(docs, byte_file, piece_file)
    rows = store(rows, "token-links")
    second = F.pmod("pair", F.lit(divisor))
    pairs = store(rows.select(F.inline("links")).groupBy("pair").agg(F.sum("n").alias("count"))
                  .withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(second))), "token-pairs")
    return (count_links(rows, pairs).drop("row"),
            pairs.select(F.expr(f"int(pair div {divisor})").alias("a_id"), second.cast("int").alias("b_id"), "count", "best"))


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``documents`` aligned between a byte-level and a piece tokenizer, both in ``tokenizer_dir`` (else ``TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents, _ = align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return documents.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
