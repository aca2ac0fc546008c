"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features are shares of character kinds, word length, repetition and how usual its
character pairs are, together with those of the lines before and after. The document's score is the mean probability
of a good line, weighted by line length and calibrated to the labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.labelled import Adam, bounded_sample, calibration, fold, sigmoid
from ledgerflow.llm.text_hash import blocks, word_hashes


def _bytes_of(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


KINDS = [_bytes_of("abcdefghijklmnopqrstuvwxyz"), _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes_of("0123456789"),
         _bytes_of("#*$%&<>!@^~=+_\\"), _bytes_of("|"), _bytes_of(".,;:?'\"()-"), _bytes_of(" \t")]
SPACE_KIND = 6
PREVIOUS_WORDS = (1, 2, 3, 4, 6, 8, 12, 20)
N_FEATURES = len(KINDS) + 5
LONGEST_TRAINING = 64


def line_features(texts: list[str], pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line, and where each text's lines begin (one more entry than texts)."""
    split = [t.split("\n") for t in texts]
    begin = np.cumsum([0, *(len(s) for s in split)])
    lines = pa.array([line + "\n" for s in split for line in s])
    ends = np.frombuffer(lines.buffers()[1], np.int32)[:len(lines) + 1]
    codes = np.frombuffer(lines.buffers()[2], np.uint8)[:ends[-1]]
    start, length = ends[:-1], np.diff(ends)
    features = np.zeros((len(lines), N_FEATURES), np.float32)
    for k, table in enumerate(KINDS):
        features[:, k] = np.add.reduceat(table[codes], start, dtype=np.int32) / length
    usual = np.zeros(len(codes), np.float32)
    usual[1:] = pairs[codes[:-1], codes[1:]]
    features[:, len(KINDS)] = np.add.reduceat(usual, start) / length / 4
    words, first = word_hashes(lines)
    n_words = np.diff(first)
    line_of = np.repeat(np.arange(len(lines)), n_words)
    again = np.zeros(len(words), bool)
    for k in PREVIOUS_WORDS:
        again[k:] |= (words[k:] == words[:-k]) & (line_of[k:] == line_of[:-k])
    features[:, -4] = np.bincount(line_of, again, len(lines)) / np.maximum(n_words, 1)
    features[:, -3] = np.minimum((length - 1) * (1 - features[:, SPACE_KIND]) / np.maximum(n_words, 1) / 10, 4)
    features[:, -2] = np.log(length) / 8
    features[:, -1] = length == 1
    return features, length - 1, begin


def with_neighbours(features: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after in its text (zeros at the ends), and a constant."""
    n, d = features.shape
    joined = np.zeros((n, 3 * d + 1), np.float32)
    joined[:, :d] = features
    joined[1:, d:2 * d] = features[:-1]
    joined[:-1, 2 * d:3 * d] = features[1:]
    joined[begin[:-1], d:2 * d] = 0
    joined[begin[1:] - 1, 2 * d:3 * d] = 0
    joined[:, -1] = 1
    return joined


def forward_backward(good: np.ndarray, stay: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of good lines, and expected numbers of the four label pairs.

    ``good[s, t]`` is the score of label good over bad for line t of sequence s, which has ``counts[s]`` lines;
    ``stay[a, b]`` scores a line labelled b after one labelled a.
    """
    n, steps = good.shape
    emit = np.stack([np.zeros_like(good), good], axis=2)
    inside = np.arange(steps) < counts[:, None]
    forward = np.zeros((steps, n, 2))
    backward = np.zeros((steps, n, 2))
    forward[0] = emit[:, 0]
    for t in range(1, steps):
        ahead = forward[t - 1][:, :, None] + stay
        forward[t] = np.where(inside[:, t, None], np.logaddexp(ahead[:, 0], ahead[:, 1]) + emit[:, t], forward[t - 1])
    total = np.logaddexp(forward[-1][:, 0], forward[-1][:, 1])
    pairs = np.zeros((2, 2))
    for t in range(steps - 2, -1, -1):
        onward = stay + (emit[:, t + 1] + backward[t + 1])[:, None, :]
        pairs += np.exp((forward[t][:, :, None] + onward - total[:, None, None])[inside[:, t + 1]]).sum(axis=0)
        backward[t] = np.where(inside[:, t + 1, None], np.logaddexp(onward[:, :, 0], onward[:, :, 1]), 0)
    return np.exp(forward[..., 1] + backward[..., 1] - total).T * inside, pairs


class LineModel:
    """Weights of the field, the usual character pairs, and the calibration of the document score."""

    def __init__(self, pairs: np.ndarray):
        self.pairs = pairs
        self.weights = np.zeros(3 * N_FEATURES + 1)
        self.stay = np.zeros((2, 2))
        self.slope, self.offset = 1.0, 0.0

    def raw_scores(self, texts: list[str]) -> np.ndarray:
        features, length, begin = line_features(texts, self.pairs)
        emission = with_neighbours(features, begin) @ self.weights
        counts = np.diff(begin)
        scores = np.zeros(len(texts))
        size = np.ceil(np.log2(counts)).astype(int)  # sequences of like length together, to pad little
        for s in np.unique(size):
            own = np.flatnonzero(size == s)
            for rows in np.array_split(own, -(-len(own) * 2 ** int(s) // 200_000)):
                at = begin[rows][:, None] + np.minimum(np.arange(counts[rows].max()), counts[rows][:, None] - 1)
                marginal, _ = forward_backward(emission[at], self.stay, counts[rows])
                weight = (length[at] + 1e-3) * (np.arange(at.shape[1]) < counts[rows][:, None])
                mean = np.clip((marginal * weight).sum(axis=1) / weight.sum(axis=1), 1e-6, 1 - 1e-6)
                scores[rows] = np.log(mean / (1 - mean))
        return scores

    def scores(self, texts: list[str]) -> np.ndarray:
        return sigmoid(self.slope * self.raw_scores(texts) + self.offset)


def usual_pairs(texts: list[str]) -> np.ndarray:
    """Log probability of each byte after another, with one count added, over at most 8 million bytes."""
    codes = np.frombuffer("\n".join(texts).encode()[:8_000_000], np.uint8).astype(np.int64)
    counts = np.bincount(codes[:-1] * 256 + codes[1:], minlength=1 << 16).reshape(256, 256) + 0.1
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def learn_quality(labelled: DataFrame, max_documents: int = 2_000, steps: int = 150) -> LineModel:
    """A model of rows with ``text`` and ``label`` (1 good, 0 bad); about ``max_documents`` are read, by ``doc_id``.

    Lines take their document's label. Of a training document the first ``LONGEST_TRAINING`` lines are used; scoring
    reads whole texts. Without rows, every document scores a half.
    """
    rows = bounded_sample(labelled.where("label IS NOT NULL"), max_documents).select(
        F.coalesce("text", F.lit("")).alias("text"), "label").toArrow().to_pydict()
    texts = [t if t.count("\n") < LONGEST_TRAINING else "\n".join(t.split("\n")[:LONGEST_TRAINING]) for t in rows["text"]]
    label = np.array(rows["label"], np.int64)
    model = LineModel(usual_pairs([t for t, good in zip(texts, label) if good] or [""] * 2))
    if not texts:
        return model
    features, _, begin = line_features(texts, model.pairs)
    features, counts = with_neighbours(features, begin), np.diff(begin)
    at = begin[:-1, None] + np.minimum(np.arange(counts.max()), counts[:, None] - 1)
    inside = np.arange(counts.max()) < counts[:, None]
    line_label = np.repeat(label, counts)
    seen = np.diag([((counts - 1) * (label == k)).sum() for k in (0, 1)])
    optimiser = Adam([model.weights, model.stay], 0.1)
    for _ in range(steps):
        marginal, pairs = forward_backward((features @ model.weights)[at], model.stay, counts)
        error = marginal[inside] - line_label
        optimiser.step([(features.T @ error) / len(error) + 1e-4 * model.weights, (pairs - seen) / len(error) + 1e-3 * model.stay])
    model.slope, model.offset = calibration(model.raw_scores(texts), label)
    return model


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """One row for each document: ``doc_id`` and ``score`` from 0 to 1. A null text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column("text")):
                scores = shared.value.scores(batch.column("text").slice(a, b - a).to_pylist())
                yield pa.record_batch([batch.column("doc_id").slice(a, b - a), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        score, "doc_id bigint, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of all ``documents``, learned from ``labels`` in four of five folds; the fifth is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    chosen = bounded_sample(labels.where("label IS NOT NULL"), 2_000)
    model = learn_quality(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return score_quality(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
