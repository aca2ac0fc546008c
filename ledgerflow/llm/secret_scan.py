"""Credentials in texts: fixed patterns, and a character convolutional network for what they miss.

The network reads every candidate, a run of 12 or more letters, digits and key characters, together with the characters
around it. Long words, names of files and numbers are candidates too, so it learns to tell them from keys. It is trained
on the labelled candidates of all documents: those inside a pattern's finding are positive. Some positives are also shown
in the surroundings of other candidates, so the network has to judge the string itself. Its threshold keeps out the other
candidates held back for calibration, but is never so high that it would miss more than ``1 - recall`` of the findings
held back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from copy import deepcopy
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.labelled import Adam, bounded_sample, calibration, sigmoid
from ledgerflow.llm.spans import SPANS_TYPE, as_text, count_of, in_order, only, overlaps
from ledgerflow.workspace import store

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
PATTERNS = ("assign", "access", "hex")
LEARNED = "learned"
BEFORE, INSIDE, AFTER = 16, 40, 8
WIDTH, FILTERS, CODES, SYMBOLS = 4, 24, 8, 98


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Assignments with values of 12 or more characters, access keys of 18 or more and hex runs of 16 or more."""
    return ([("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 12]
            + [("access", *m.span()) for m in ACCESS_KEY.finditer(text)] + [("hex", *m.span()) for m in HEX_RUN.finditer(text)])


def windows(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Start and end of every candidate, and of each part of it: ``INSIDE`` characters, half shared with the next part."""
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        for a in range(start, max(start, end - INSIDE), INSIDE // 2):
            yield start, end, a, a + INSIDE
        yield start, end, max(start, end - INSIDE), end


def shown(text: str, start: int, end: int, a: int, b: int) -> str:
    """The part from ``a`` to ``b`` between the characters around its candidate, each padded to its own length."""
    return (text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + text[a:b].ljust(INSIDE, "\0") + text[end:end + AFTER].ljust(AFTER, "\0"))


def encode(parts: list[str]) -> np.ndarray:
    """One row of character codes for each part; 0 is padding, 97 any control or non-ASCII character."""
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(parts), -1)
    return np.where(codes == 0, 0, np.where((codes < 32) | (codes > 126), 97, codes - 31)).astype(np.uint8)


class CharacterNetwork:
    """Embedded characters, one convolution, the largest response of each filter in each part, and a logistic output."""

    parts = (slice(0, BEFORE), slice(BEFORE, BEFORE + INSIDE - WIDTH), slice(BEFORE + INSIDE - WIDTH, None))

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.embedding = random.normal(0, 0.5, (SYMBOLS, CODES))
        self.filters = random.normal(0, 0.2, (WIDTH * CODES, FILTERS))
        self.bias = np.zeros(FILTERS)
        self.output = random.normal(0, 0.1, 3 * FILTERS)
        self.offset = np.zeros(1)
        self.slope, self.shift, self.threshold = 1.0, 0.0, 1.0

    def forward(self, codes: np.ndarray) -> tuple:
        around = np.lib.stride_tricks.sliding_window_view(codes, WIDTH, axis=1)
        seen = self.embedding[around].reshape(*around.shape[:2], -1)
        response = np.maximum(seen @ self.filters + self.bias, 0)
        where = np.stack([response[:, p].argmax(axis=1) + (p.start or 0) for p in self.parts], axis=1)
        strongest = np.take_along_axis(response, where, axis=1).reshape(len(codes), -1)
        return around, seen, where, strongest, strongest @ self.output + self.offset

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.output, self.offset]

    def train(self, codes: np.ndarray, labels: np.ndarray, passes: int = 12, seed: int = 7, rate: float = 0.01) -> None:
        random = np.random.default_rng(seed)
        optimiser = Adam(self.weights, rate)
        for _ in range(passes):
            for rows in np.array_split(random.permutation(len(codes)), max(1, len(codes) // 64)):
                around, seen, where, strongest, raw = self.forward(codes[rows])
                error = (sigmoid(raw) - labels[rows]) / len(rows)
                back = (error[:, None] * self.output * (strongest > 0)).reshape(len(rows), 3, FILTERS)
                filters, embedding = np.zeros_like(self.filters), np.zeros_like(self.embedding)
                each = np.arange(len(rows))[:, None]
                for part in range(3):
                    inputs = seen[each, where[:, part]]  # row, filter, input
                    filters += np.einsum("rf,rfi->if", back[:, part], inputs)
                    to_input = (back[:, part][:, :, None] * self.filters.T).reshape(-1, CODES)
                    np.add.at(embedding, around[each, where[:, part]].reshape(-1), to_input)
                optimiser.step([embedding, filters, back.sum(axis=(0, 1)), error @ strongest, error.sum(keepdims=True)])

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """The probability that each row shows a credential."""
        return np.concatenate([sigmoid(self.slope * self.forward(codes[i:i + 512])[-1] + self.shift) for i in range(0, len(codes), 512)])


def labelled_candidates(docs: DataFrame) -> DataFrame:
    """``codes`` and ``label`` of all candidates: 1 within a pattern's finding, else 0."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, labels = [], []
            for text in batch.column("text").to_pylist():
                in_finding = overlaps(pattern_spans(text))
                for start, end, a, b in windows(text):
                    parts.append(shown(text, start, end, a, b))
                    labels.append(int(in_finding(a, b)))
            if parts:
                yield pa.record_batch([pa.array([row.tobytes() for row in encode(parts)], pa.binary()), pa.array(labels, pa.int32())], ["codes", "label"])

    return docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(find, "codes binary, label int")


def learn_secrets(docs: DataFrame, max_examples: int = 4_000, recall: float = 0.98) -> CharacterNetwork | None:
    """A network trained on the distinct candidates of all documents.

    It starts from about ``max_examples`` of each label. Where there are more, it goes on with all of them, in parallel, and
    its threshold comes from all that are held back. None if no document has a finding, or none has another candidate: then
    there is nothing to tell apart.
    """
    found = store(labelled_candidates(docs).distinct().sortWithinPartitions("codes"), "secret-candidates")
    examples = [bounded_sample(found.where(F.col("label") == k), max_examples, "codes").orderBy("codes").toArrow()["codes"].to_pylist()
                for k in (1, 0)]
    if not all(examples):
        return None
    good, bad = (_stacked(codes) for codes in examples)
    network = fitted(good, bad, recall)
    total = found.count()
    return network if total == len(good) + len(bad) else trained_on_all(network, found, good, recall, max(1, min(12, 100_000 // total)))


def _stacked(codes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)


def with_moved(good: np.ndarray, bad: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Both kinds with their labels, and findings put into the surroundings of other candidates."""
    n = max(len(good), len(bad) // 4)
    moved = bad[random.integers(0, len(bad), n)].copy()
    moved[:, BEFORE:BEFORE + INSIDE] = good[np.arange(n) % len(good), BEFORE:BEFORE + INSIDE]
    return np.concatenate([good, moved, bad]), np.repeat([1.0, 1.0, 0.0], [len(good), n, len(bad)])


def trained_on_all(network: CharacterNetwork, found: DataFrame, good: np.ndarray, recall: float, passes: int) -> CharacterNetwork:
    """``network`` trained further on three quarters of all candidates and calibrated on the rest.

    Each task trains a copy on its own candidates; the new weights are the copies' mean, weighted by candidates. Where a batch
    has no finding, those of ``good`` stand in.
    """
    held = F.pmod(F.xxhash64(F.lit("held"), "codes"), F.lit(4)) == 0
    start = found.sparkSession.sparkContext.broadcast((network, good))

    def examples(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        codes, labels = _stacked(batch.column("codes").to_pylist()), batch.column("label").to_numpy()
        if labels.all():
            return codes, labels.astype(float)
        return with_moved(codes[labels == 1] if labels.any() else start.value[1], codes[labels == 0], np.random.default_rng(7))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copy, rows = deepcopy(start.value[0]), 0
        for batch in batches:
            if batch.num_rows:
                copy.train(*examples(batch), passes=passes, rate=0.001)
                rows += batch.num_rows
        if rows:
            yield pa.record_batch([pa.array([rows]), pa.array([np.concatenate([w.ravel() for w in copy.weights])])], ["rows", "weights"])

    copies = found.where(~held).mapInArrow(train, "rows bigint, weights array<double>")
    mean = copies.select("rows", F.posexplode("weights").alias("at", "weight")).groupBy("at").agg(
        (F.sum(F.col("rows") * F.col("weight")) / F.sum("rows")).alias("weight")).orderBy("at").toArrow()["weight"].to_numpy()
    for weights, values in zip(network.weights, np.split(mean, np.cumsum([w.size for w in network.weights])[:-1])):
        weights[...] = values.reshape(weights.shape)
    final = found.sparkSession.sparkContext.broadcast(network)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, labels = examples(batch)
                raw = np.concatenate([final.value.forward(codes[i:i + 512])[-1] for i in range(0, len(codes), 512)])
                yield pa.record_batch([pa.array(np.round(raw * 64).astype(np.int64)), pa.array(labels)], ["raw", "label"])

    seen = (found.where(held).mapInArrow(judge, "raw bigint, label double").groupBy("raw", "label").count()
            .orderBy("raw", "label").toArrow())
    raw, labels, counts = seen["raw"].to_numpy() / 64, seen["label"].to_numpy(), seen["count"].to_numpy()
    network.slope, network.shift = calibration(raw, labels, counts)

    def quantile(label: int, share: float) -> float:
        of, n = raw[labels == label], np.cumsum(counts[labels == label])
        return float(sigmoid(network.slope * of[np.searchsorted(n, share * n[-1])] + network.shift))

    network.threshold = min(quantile(1, 1 - recall), max(0.5, quantile(0, 0.999)))
    return network


def fitted(good: np.ndarray, bad: np.ndarray, recall: float) -> CharacterNetwork:
    """A trained and calibrated network. A quarter of each kind is held back; a single example serves for both."""
    network, random = CharacterNetwork(), np.random.default_rng(7)
    train, held = [], []
    for rows in (good, bad):
        order = random.permutation(len(rows))
        held.append(rows[order[:-(-len(rows) // 4)]])
        train.append(rows[order[len(rows) // 4 if len(rows) > 1 else 0:]])

    network.train(*with_moved(*train, random))
    codes, labels = with_moved(*held, random)
    network.slope, network.shift = calibration(network.forward(codes)[-1], labels)
    scores = network.scores(codes)
    finds_enough = float(np.quantile(scores[labels == 1], 1 - recall))
    network.threshold = min(finds_enough, max(0.5, float(np.quantile(scores[labels == 0], 0.999))))
    return network


def judged(texts: list[str], network: CharacterNetwork) -> dict[tuple[int, int, int], float]:
    """The highest probability of any part of each candidate, by text, start and end."""
    best: dict[tuple[int, int, int], float] = {}
    every = ((i, *w) for i, text in enumerate(texts) for w in windows(text))
    while block := list(islice(every, 4096)):
        for (i, start, end, _, _), score in zip(block, network.scores(encode([shown(texts[i], *w) for i, *w in block]))):
            best[i, start, end] = max(best.get((i, start, end), 0.0), float(score))
    return best


def scan_secrets(docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """One row for each document: ``doc_id``, ``spans`` by start, and ``score``.

    ``score`` is the highest probability that the network gives any candidate of the text, so that findings can be
    reviewed in order. Candidates over the threshold are ``learned`` spans, unless a pattern's finding overlaps them. A null
    or empty text has no spans and score 0, as has every text without a network.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found, highest = [pattern_spans(t) for t in texts], [0.0] * len(texts)
            in_finding = [overlaps(f) for f in found]
            for (i, a, b), score in judged(texts, shared.value).items() if shared.value else ():
                highest[i] = max(highest[i], score)
                if score >= shared.value.threshold and not in_finding[i](a, b):
                    found[i].append((LEARNED, a, b))
            spans = pa.array([in_order(f, (*PATTERNS, LEARNED)) for f in found],
                             pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
            yield pa.record_batch([batch.column("doc_id"), spans, pa.array(highest, pa.float64())], ["doc_id", "spans", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        scan, f"doc_id bigint, spans {SPANS_TYPE}, score double")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in all ``documents``: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = scan_secrets(docs, learn_secrets(docs))
    return found.select("doc_id", *(count_of("spans", k).alias(f"n_{k}") for k in PATTERNS),
                        F.sha2(as_text(only("spans", PATTERNS)), 256).alias("base_sha256"), as_text("spans").alias("spans"), "score")
