"""Language of each document: known words first, then shorter and shorter character n-grams.

A word's score in a language is its log frequency there. A word no language has is scored by its character n-grams of
the longest length of which some are known, at a penalty for each length given up. A document's score sums its words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.labelled import bounded_sample, fold
from ledgerflow.llm.text_hash import release_memory

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
BACKOFF = -0.9  # natural log of the weight kept for each step to shorter n-grams
UNDETERMINED = "und"
CACHED_WORDS = 200_000


def grams(word: str, length: int) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + length] for i in range(len(padded) - length + 1)]


def count_features(labelled: DataFrame) -> DataFrame:
    """``lang, length, feature, n``: word counts (length 0) and character n-gram counts of ``text`` by ``lang``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words[lang].update(WORD.findall((text or "").lower()))
        for lang, counts in words.items():
            found = Counter({(0, w): n for w, n in counts.items()})
            for w, n in counts.items():
                for length in range(1, LONGEST_GRAM + 1):
                    for g in grams(w, length):
                        found[length, g] += n
            rows = [(lang, length, feature, n) for (length, feature), n in found.items()]
            for i in range(0, len(rows), 50_000):
                yield pa.record_batch([pa.array(c) for c in zip(*rows[i:i + 50_000])], ["lang", "length", "feature", "n"])

    return (labelled.select("lang", "text").mapInArrow(count, "lang string, length bigint, feature string, n bigint")
            .groupBy("lang", "length", "feature").agg(F.sum("n").alias("n")))


class LanguageModel:
    """Log frequencies of words and n-grams for each language."""

    def __init__(self, counts: list[tuple[str, int, str, int]]):
        self.languages = sorted({lang for lang, *_ in counts})
        column = {lang: i for i, lang in enumerate(self.languages)}
        self.row: dict[tuple[int, str], int] = {}
        for _, length, feature, _ in counts:
            self.row.setdefault((length, feature), len(self.row))
        seen = np.zeros((len(self.row), len(column)), np.float32)
        for lang, length, feature, n in counts:
            seen[self.row[length, feature], column[lang]] = n
        lengths = np.fromiter((length for length, _ in self.row), np.int64, len(self.row))
        self.scores = np.zeros_like(seen)
        for length in range(LONGEST_GRAM + 1):
            own = seen[lengths == length]
            self.scores[lengths == length] = np.log((own + 0.5) / (own.sum(axis=0) + 1))
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._table = np.zeros((0, len(self.languages)), np.float32)

    def __copy__(self) -> LanguageModel:
        own = object.__new__(LanguageModel)
        own.languages, own.row, own.scores = self.languages, self.row, self.scores
        own._forget()
        return own

    def _rows(self, word: str) -> tuple[list[int], int]:
        """Rows of the word, else of its known n-grams of the longest length that has any; and the steps given up."""
        if (row := self.row.get((0, word))) is not None:
            return [row], 0
        for length in range(LONGEST_GRAM, 0, -1):
            found = [r for g in grams(word, length) if (r := self.row.get((length, g))) is not None]
            if found:
                return found, LONGEST_GRAM + 1 - length
        return [], 0

    def _learn(self, words: list[str]) -> None:
        """Keep the scores of new words: the mean of their rows, less the penalty; nothing known says nothing."""
        if len(self._known) + len(words) > len(self._table):
            self._table = np.resize(self._table, (max(2 * len(self._table), len(self._known) + len(words), 1024), self.scores.shape[1]))
        rows, steps = zip(*map(self._rows, words))
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        held = np.flatnonzero(sizes)
        scores = np.zeros((len(words), self.scores.shape[1]), np.float32)
        if len(held):
            flat = np.fromiter((r for own in rows for r in own), np.int64, int(sizes.sum()))
            sums = np.add.reduceat(self.scores[flat], (np.cumsum(sizes) - sizes)[held], axis=0)
            scores[held] = sums / sizes[held, None] + BACKOFF * np.array(steps)[held, None]
        first = len(self._known)
        self._table[first:first + len(words)] = scores
        self._known.update(zip(words, range(first, first + len(words))))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; undetermined without letters or without a learned language."""
        words = WORD.findall((text or "").lower())
        if not self.languages or not any(c.isalpha() for w in words for c in w):  # number signs such as ½ are no letters
            return UNDETERMINED, 0.0
        if len(self._known) > CACHED_WORDS:
            self._forget()
        if new := list(set(words).difference(self._known)):
            self._learn(new)
        total = self._table[[self._known[w] for w in words]].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())


def learn_languages(labelled: DataFrame, max_documents: int = 2_000, max_features: int = 150_000) -> LanguageModel:
    """A model of rows with ``text`` and a non-null ``lang``; about ``max_documents`` are read, by a hash of ``doc_id``.

    The driver holds the ``max_features`` most frequent features at most.
    """
    counts = count_features(bounded_sample(labelled.where("lang IS NOT NULL"), max_documents)).where("n > 1")
    rows = counts.orderBy(F.desc("n"), "lang", "length", "feature").limit(max_features).toArrow().to_pydict()
    return LanguageModel(list(zip(rows["lang"], rows["length"], rows["feature"], rows["n"])))


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row for each document: ``doc_id``, ``lang_pred`` and ``score``, its probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = copy(shared.value)  # the words it gets to know are the task's own and go with it
        for batch in batches:
            found = [model.classify(t.as_py()) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])
        del model
        release_memory()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(detect, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all ``documents``, learned from two of three folds; the third is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = detect_languages(docs, learn_languages(docs.where(fold(3) != 1)))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")
