"""Personal data in texts, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Each distinct value is a protected
entity. How strongly a term reveals it is estimated from the corpus: the pointwise mutual information of term and entity
over whole documents, as a share of the entity's own information. A term that reveals more than the threshold, such as
the name that goes with an address, is taken out wherever it stands in a document that holds the entity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.linking import IdFilter, left_join_few
from ledgerflow.llm.spans import SPANS_TYPE, as_text, count_of, in_order, only, overlaps, replaced
from ledgerflow.llm.text_hash import blocks, mix, word_hashes
from ledgerflow.workspace import store

PATTERNS = ("email", "ip", "card", "phone")
TERM = "term"
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number that fails where its digits begin fails at each later digit too, hence the look-behind.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A term is a run of ASCII letters, digits and any characters beyond ASCII.
_TERM = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_BREAKS = np.array([not _TERM.match(chr(b)) for b in range(256)])


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: from each ``@`` back over the characters a mailbox may have, so long runs are read once."""
    used, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > used and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
        used = match.end() if match else at + 1
        at = text.find("@", used)


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four patterns, by start."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], PATTERNS.index(s[0])))


def _hashes(words: list[str]) -> np.ndarray:
    """Hashes of all terms in some texts, in order; capitals of ASCII count as small letters."""
    return word_hashes(pa.array(words, pa.string()), separators=_BREAKS)[0].view(np.int64)


def _origin(text: str) -> int:
    """The smallest hash of three neighbouring terms: mostly equal for copies of a text, also changed ones."""
    words = _hashes([text]).view(np.uint64)
    if len(words) < 3:
        return int(np.bitwise_xor.reduce(words).view(np.int64))
    return int(mix(words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7)).min().view(np.int64))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``spans``, the distinct ``entities`` they name, and for texts with any the text's ``origin``."""
    for batch in batches:
        found, entities, origins = [], [], []
        for text in batch.column("text").to_pylist():
            spans = personal_spans(text)
            values = {f"{k}:{_digits(text[a:b]) if k in ('card', 'phone') else text[a:b]}" for k, a, b in spans}
            found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            entities.append(word_hashes(pa.array(sorted(values), pa.string()))[0].view(np.int64).tolist())
            origins.append(_origin(text) if spans else None)
        yield pa.record_batch([*batch.columns, pa.array(found, _SPANS), pa.array(entities, pa.list_(pa.int64())), pa.array(origins, pa.int64())],
                              [*batch.schema.names, "spans", "entities", "origin"])


def independent(n: str) -> Column:
    """How many texts of different origin stand behind counts by origin; one large group of copies counts as about one."""
    return F.pow(F.sum(n), F.lit(2)) / F.sum(F.col(n).cast("double") * F.col(n))


def term_documents(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``term`` and ``documents``, the number of rows of ``texts`` that hold it, for the given terms."""
    wanted = IdFilter(terms, "term")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column("text")):
                words, begin = word_hashes(batch.column("text").slice(a, b - a), separators=_BREAKS)
                words = words.view(np.int64)
                held = np.flatnonzero(wanted.hold(words))
                once = np.unique(np.stack([words[held], np.searchsorted(begin, held, side="right")]), axis=1)[0]
                term, n = np.unique(once, return_counts=True)
                yield pa.record_batch([pa.array(term), pa.array(n.astype(np.int64))], ["term", "n"])

    return (texts.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("documents"))
            .join(terms, "term", "left_semi"))


def telling_terms(found: DataFrame, reveals: float, min_texts: int) -> DataFrame:
    """Distinct ``(entity, term)``: the terms that reveal an entity.

    ``found`` has ``text``, ``spans``, ``entities`` and ``origin``. Only entities and pairs in at least ``min_texts`` texts of different
    origin count, so copies of one text prove nothing. A pair must also meet more often than chance allows among all pairs.
    """
    per_origin = found.select(F.explode("entities").alias("entity"), "origin").groupBy("entity", "origin").agg(F.count("*").alias("n"))
    entities = store(per_origin.groupBy("entity").agg(F.sum("n").alias("holders"), independent("n").alias("texts"))
                     .where(F.col("texts") >= min_texts).select("entity", "holders"), "repeated-entities")
    wanted = IdFilter(entities, "entity")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, spans, held, origin in zip(*(c.to_pylist() for c in batch.columns)):
                held = np.array(held, np.int64)
                held = held[wanted.hold(held)]
                terms = np.unique(_hashes([replaced(text, [{"kind": "", "start": s["start"], "end": s["end"]} for s in spans])])) if len(held) else ()
                for entity in held if len(terms) else ():
                    yield pa.record_batch([pa.array(np.full(len(terms), entity)), pa.array(terms), pa.array(np.full(len(terms), origin))],
                                          ["entity", "term", "origin"])

    pairs = (found.where(F.size("entities") > 0).select("text", "spans", "entities", "origin").mapInArrow(meet, "entity bigint, term bigint, origin bigint")
             .groupBy("entity", "term", "origin").agg(F.count("*").alias("n")))
    together = store(pairs.groupBy("entity", "term").agg(F.sum("n").alias("both"), independent("n").alias("texts"))
                     .where(F.col("texts") >= min_texts).join(entities, "entity"), "disclosure")
    if together.isEmpty():
        return together.select("entity", "term")
    rows = F.lit(float(max(2, found.count())))
    shared = F.log(rows * F.col("both") / F.col("holders") / F.col("documents"))
    return store(together.join(term_documents(found, together.select("term").distinct()), "term").where(F.col("holders") < rows)
                 .where((shared >= reveals * F.log(rows / F.col("holders"))) & (F.col("both") * shared >= 2 * F.log(rows)))
                 .select("entity", "term"), "telling-terms")


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_spans, texts = [], []
        for text, spans, terms in zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "terms"))):
            if terms:
                fixed = [(s["kind"], s["start"], s["end"]) for s in spans]
                taken, words = overlaps(fixed), [m.span() for m in _TERM.finditer(text)]
                telling = np.isin(_hashes([text]), terms)
                spans = in_order(fixed + [(TERM, a, b) for (a, b), t in zip(words, telling) if t and not taken(a, b)], (*PATTERNS, TERM))
            all_spans.append(spans)
            texts.append(replaced(text, spans) if spans else text)
        yield pa.record_batch([batch.column("doc_id"), pa.array(all_spans, _SPANS), pa.array(texts, pa.string())], ["doc_id", "spans", "text"])


def find_personal_data(docs: DataFrame, reveals: float = 0.8, min_texts: int = 3) -> DataFrame:
    """One row for each document: ``doc_id``, ``spans`` by start, and ``text`` without them.

    Spans are those of the four patterns and of terms that reveal at least the share ``reveals`` of the information of an
    entity the document holds. In ``text`` each is generalised to its kind, as ``<email>`` or ``<term>``. A null or empty
    text has no spans and comes back empty.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    found = store(texts.mapInArrow(_find, f"row_id bigint, doc_id bigint, text string, spans {SPANS_TYPE}, entities array<bigint>, origin bigint"),
                  "personal-data")
    telling = telling_terms(found, reveals, min_texts)
    terms = store(found.select("row_id", F.explode("entities").alias("entity")).join(telling, "entity")
                  .groupBy("row_id").agg(F.collect_set("term").alias("terms")), "terms-to-remove")
    return left_join_few(found.select("row_id", "doc_id", "text", "spans"), terms, "row_id").select("doc_id", "text", "spans", "terms").mapInArrow(
        _clean, f"doc_id bigint, spans {SPANS_TYPE}, text string")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", *(count_of("spans", k).alias(f"n_{k}") for k in PATTERNS),
                        F.sha2(as_text(only("spans", PATTERNS)), 256).alias("base_sha256"), as_text("spans").alias("spans"))
