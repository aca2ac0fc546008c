"""Benchmark items in documents, also with other numbers and names.

Both sides are turned into templates: numbers, names (capitalised words inside a sentence) and units become typed
placeholders. Windows of a template are joined by hash. Where an item's windows line up in a document, each of the
item's values must stand for one value throughout, as it does when a question is asked again with new values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.linking import IdFilter
from ledgerflow.llm.text_hash import Substrings, blocks, encoded, lowered, mix, word_hashes, word_spans
from ledgerflow.workspace import store

WINDOW = 8
FEWEST_WORDS = 4
FEWEST_PLAIN = 3
#: Units of measurement, as written after a number.
UNITS = ("mm", "cm", "m", "km", "in", "inch", "inches", "ft", "feet", "yard", "yards", "mile", "miles", "mg", "g", "kg", "lb",
         "pound", "pounds", "ounce", "ounces", "ml", "l", "litre", "litres", "liter", "liters", "gallon", "gallons", "second",
         "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
         "dollar", "dollars", "cent", "cents", "euro", "euros", "percent", "degree", "degrees", "mph", "kmh")

_letters = np.zeros(256, bool)
_letters[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_ends = np.zeros(256, bool)
_ends[list(b".!?:\n")] = True
NUMBER, NAME, UNIT = 1, 2, 3


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every word of a block: its value, its placeholder type (0 for none) and its template value; and where texts begin."""
    codes, bounds = encoded(texts)
    start, end = word_spans(codes, bounds, ~_letters)
    begin = np.searchsorted(start, bounds)
    values = Substrings(lowered(codes)).hash(start, end)
    digits = np.r_[0, np.cumsum((codes >= ord("0")) & (codes <= ord("9")))]
    ended = np.r_[0, np.cumsum(_ends[codes])]
    opens = np.ones(len(start), bool)
    opens[1:] = ended[start[1:]] > ended[end[:-1]]
    opens[begin[:-1][begin[:-1] < len(start)]] = True
    number = digits[end] > digits[start]
    capital = (codes[start] >= ord("A")) & (codes[start] <= ord("Z")) & ~opens & ~number
    after_number = np.zeros(len(start), bool)
    after_number[1:] = number[:-1]
    unit = after_number & np.isin(values, word_hashes(pa.array(UNITS))[0])
    kind = np.select([number, unit, capital], [NUMBER, UNIT, NAME], 0)
    return values, kind, np.where(kind > 0, mix(kind), values), begin


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` template values."""
    joined = words[:max(0, len(words) - size + 1)].copy()
    for k in range(1, size):
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(joined)])
    return mix(joined + np.uint64(size))


def template_windows(rows: DataFrame, key: str, sizes: list[int] | None, wanted: IdFilter | None = None) -> DataFrame:
    """``key, window, place, total`` and ``slots``, the values behind the placeholders, of each window of each text.

    Without ``sizes``, a text has windows of ``WINDOW`` words, or one of all its words if it has fewer but at least
    ``FEWEST_WORDS``. A template with under ``FEWEST_PLAIN`` words that are no placeholders says too little: such a window
    goes by its actual words (``exact``), without slots. With ``sizes``, every window is also looked up by these.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column("text")):
                values, kind, template, begin = templates(batch.column("text").slice(a, b - a))
                ids = batch.column(key).slice(a, b - a)
                plain = np.r_[0, np.cumsum(kind == 0)]
                length = np.diff(begin)
                for size in sizes or range(FEWEST_WORDS, WINDOW + 1):
                    place = np.arange(max(0, len(template) - size + 1))
                    text = np.searchsorted(begin, place, side="right") - 1
                    inside = place + size <= begin[text + 1]
                    if not sizes and size < WINDOW:
                        inside &= length[text] == size
                    telling = plain[place + size] - plain[place] >= FEWEST_PLAIN
                    for exact in (False, True):
                        found = (mix(windows(values, size) + np.uint64(1)) if exact else windows(template, size)).view(np.int64)
                        keep = inside & (telling if not exact else ~telling | bool(sizes))
                        if wanted:
                            keep &= wanted.hold(found)
                        at, own = place[keep], text[keep]
                        signed = values.view(np.int64)
                        slots = [signed[p:p + size][(kind[p:p + size] > 0) & (not exact)] for p in at]
                        yield pa.record_batch(
                            [ids.take(pa.array(own)), pa.array(found[keep]), pa.array(at - begin[own]),
                             pa.array(np.maximum(length[own] - size + 1, 1)), pa.array(np.full(len(at), size, np.int32)),
                             pa.array(slots, pa.list_(pa.int64())), pa.array(np.full(len(at), exact))],
                            [key, "window", "place", "total", "size", "slots", "exact"])

    return rows.select(F.col(key).cast("bigint"), "text").mapInArrow(
        cut, f"{key} bigint, window bigint, place bigint, total bigint, size int, slots array<bigint>, exact boolean")


def find_items(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """``doc_id, item_id, share`` and ``reworded`` for each benchmark item that a document holds.

    ``share`` is the part of the item's windows found with consistent values; at least ``min_share`` is needed.
    ``reworded`` says that some value differs. ``benchmark`` has ``item_id`` and ``text``. Items under ``FEWEST_WORDS``
    words, null texts and rows without an id match nothing. Repeated rows give one result. An item of little else than
    numbers and names is found by its actual words only.
    """
    cut = template_windows(benchmark.where("item_id IS NOT NULL"), "item_id", None)
    items = store(cut.withColumn("only_exact", F.min("exact").over(Window.partitionBy("item_id"))).where("exact = only_exact"), "benchmark-windows")
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect()) or [WINDOW]
    asked = items.groupBy("item_id").agg(F.countDistinct("place").alias("asked"))
    held = template_windows(docs.where("doc_id IS NOT NULL"), "doc_id", sizes, IdFilter(items, "window"))
    lined_up = held.select("doc_id", "window", F.col("place").alias("at"), F.col("slots").alias("found")).join(
        items.select("item_id", "window", "place", "slots"), "window").withColumn("shift", F.col("at") - F.col("place"))
    values = F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("slots", "found"))))
    runs = (lined_up.groupBy("doc_id", "item_id", "shift").agg(F.collect_set("place").alias("places"), values.alias("values"))
            .where(F.size("values") == F.size(F.array_distinct(F.transform("values", lambda v: v["slots"]))))
            .withColumn("reworded", F.exists("values", lambda v: v["slots"] != v["found"])))
    return (runs.select("doc_id", "item_id", "reworded", F.explode("places").alias("place"))
            .groupBy("doc_id", "item_id").agg(F.countDistinct("place").alias("n"), F.max("reworded").alias("reworded"))
            .join(asked, "item_id").withColumn("share", F.col("n") / F.col("asked")).where(F.col("share") >= min_share)
            .select("doc_id", "item_id", "share", "reworded"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` in all ``documents``."""
    return find_items(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
