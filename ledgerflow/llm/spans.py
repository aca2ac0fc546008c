"""Spans found in texts: their type, digests over them, and texts with spans replaced."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ``start`` and ``end`` count code points, end exclusive.
SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"


def in_order(spans: list[tuple[str, int, int]], kinds: tuple[str, ...]) -> list[dict]:
    """Spans by start, then by the order of ``kinds``."""
    return [{"kind": k, "start": a, "end": b} for k, a, b in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))]


def count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def as_text(spans: str | Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def only(spans: str, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def overlaps(spans: list[tuple[str, int, int]]) -> Callable[[int, int], bool]:
    """A test whether any of ``spans`` shares a character with a range, in logarithmic time."""
    ordered = sorted((a, b) for _, a, b in spans)
    starts, furthest = [a for a, _ in ordered], list(accumulate((b for _, b in ordered), max))

    def test(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and furthest[before - 1] > start

    return test


def replaced(text: str, spans: list[dict]) -> str:
    """The text with every span, ordered by start, replaced by its kind in angle brackets; overlapping spans become one."""
    parts, at = [], 0
    for s in spans:
        if s["start"] >= at:
            parts += [text[at:s["start"]], f"<{s['kind']}>"]
        at = max(at, s["end"])
    return "".join([*parts, text[at:]])
