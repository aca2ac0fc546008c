"""Lines that repeat across documents, also with a few edits: a segment-partition edit join.

Two lines within ``edits`` edits share a segment: cut into ``edits + 1`` parts, the shorter line has one part that the
edits leave alone, and the longer line holds it near the same place. So each line looks itself up, for each length it
may match, by the substrings that such a part can be. Lines that meet are compared with a banded bit-parallel distance.

In a longer line, a few changed words are a small part of it. Lines of ``LONG_WORDS`` or more distinct words also match if
they have 85% of these in common, in about the same order. They meet by parity sketches of their words, as documents do in
``ngram_join``: the number of keys follows the words that may differ, where segments would take its cube in edits.

A short line says too little to tell a repeat from a coincidence. It is judged with the lines around it: it repeats an
earlier one where a passage that holds it, long enough to tell, stands there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.linking import Forest, IdFilter, components, left_join_few, likely_groups, star_groups, verified_links
from ledgerflow.llm.ngram_join import CUTS, Bands, similar
from ledgerflow.llm.text_hash import Substrings, blocks, mix, word_hashes
from ledgerflow.workspace import store

MIN_CHARS = 40
EDITS = 2
LONG_WORDS = 13  # from here on, one replaced word leaves the shared part
SHARED_PERCENT = 85  # of all distinct words of two lines
CHARS_PER_EDIT = 10  # of lines that share their words


def common_start(a: str, b: str) -> int:
    """How many characters two lines begin with in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions and replacements of characters turn ``a`` into ``b``.

    Only the band of cells within ``edits`` of the diagonal is computed, one column of it at a time in one integer.
    """
    if a == b:
        return True
    if abs(len(a) - len(b)) > edits:
        return False
    if len(a) > len(b):
        a, b = b, a
    start = common_start(a, b)
    a, b = a[start:], b[start:]
    tail = common_start(a[::-1], b[::-1])
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    if len(b) <= edits:  # no more than replacing all that is left
        return True
    if not a:
        return False
    width = 2 * edits + 1
    band = (1 << width) - 1
    at: dict[str, int] = {}
    for i, c in enumerate(a):
        at[c] = at.get(c, 0) | 1 << (i + edits)  # bit i of a column's window is row column - edits + i
    up, down = band & ~((1 << edits) - 1), 0  # vertical steps of +1 and -1 between rows of the band
    distance = 0  # on the main diagonal
    middle = 1 << edits
    for column, c in enumerate(b):
        equal = at.get(c, 0) >> column & band
        diagonal = ((((equal & up) + up) ^ up) | equal | down) & band  # no cost along the diagonal
        right_up = (down | ~(diagonal | up)) & band
        right_down = diagonal & up
        if column < len(a):
            distance += not diagonal & middle
        else:  # past the last row: go on to the right along it
            row = 1 << (edits + len(a) - 1 - column)
            distance += bool(right_up & row) - bool(right_down & row)
        if distance - (len(b) - len(a)) > edits:
            return False
        below = diagonal >> 1
        up = (right_down | ~(below | right_up)) & band
        down = below & right_up
    return distance <= edits


def segment_keys(codes: np.ndarray, start: np.ndarray, length: np.ndarray, edits: int) -> list[np.ndarray]:
    """Arrays with one key of each line: the substrings that a segment of a line up to ``edits`` shorter can be."""
    text, keys = Substrings(codes), []
    for shorter in range(edits + 1):
        other = length - shorter
        base, longer = other // (edits + 1), edits + 1 - other % (edits + 1)
        for i in range(edits + 1):
            place = i * base + np.maximum(0, i - longer)
            size = base + (i >= longer)
            salt = mix((other * (edits + 1) + i).astype(np.uint64))
            for move in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                at = start + np.clip(place + move, 0, length - size)
                keys.append(mix(text.hash(at, at + size) + salt))
    return keys


def word_sets(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of all lines as hashes, sorted within each line, and where each line's begin (one more entry)."""
    words, begin = word_hashes(pa.array(lines, pa.string()))
    row = np.repeat(np.arange(len(lines)), np.diff(begin))
    order = np.lexsort((words, row))
    words, row = words[order], row[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (row[1:] != row[:-1])
    return words[new], np.searchsorted(row[new], np.arange(len(lines) + 1))


def met_by_words(n: np.ndarray, edits: int) -> np.ndarray:
    """Whether lines with ``n`` distinct words share a key of ``word_keys`` with every line within ``edits``.

    An edit changes at most three words of the two sets (one becomes two, or two become one), and the number of distinct
    words by two. So it is enough if the smallest such line may differ in that many words.
    """
    bands = Bands(SHARED_PERCENT)
    least = np.maximum(n - 2 * edits, 1)
    enough = {m: m >= LONG_WORDS and bands.difference(bands.of(int(m))) >= 3 * edits for m in np.unique(least)}
    return np.array([enough[m] for m in least], bool)


def word_sketches(words: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """64 bits for each line; each word of its set flips one, so two lines differ in no more bits than words."""
    bits = np.r_[np.uint64(1) << (words & np.uint64(63)), np.uint64(0)]
    return np.where(np.diff(begin) > 0, np.bitwise_xor.reduceat(bits, begin[:-1]), np.uint64(0)).view(np.int64)


def _may_be_alike(edits: int):
    """A quick test for ``alike`` by length, number of distinct words and sketch: true for all lines that are."""
    def near(of: dict[str, np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
        differ = np.bitwise_count((of["sketch"][i] ^ of["sketch"][j]).view(np.uint64)).astype(np.int64)
        longer, words = np.maximum(of["length"][i], of["length"][j]), of["words"][i] + of["words"][j]
        apart = np.abs(of["length"][i] - of["length"][j])
        return (((apart <= edits) & (differ <= 3 * edits))
                | ((apart <= np.maximum(edits, longer // CHARS_PER_EDIT)) & (differ * (100 + SHARED_PERCENT) <= words * (100 - SHARED_PERCENT))
                   & (np.minimum(of["words"][i], of["words"][j]) >= LONG_WORDS)))

    return near


def word_keys(words: np.ndarray, begin: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lines' word sets and the line of each: ``ngram_join.segment_keys`` for all lines at once."""
    bands, size = Bands(percent), np.diff(begin)
    held = {n: bands.holding(int(n)) for n in np.unique(size) if n >= LONG_WORDS}
    top = max((b.stop for b in held.values()), default=0)
    enough = np.array([bands.difference(b) + 1 for b in range(top)], np.int64)
    pairs = [(i, b) for i, n in enumerate(size.tolist()) if n >= LONG_WORDS for b in held[n]]
    line, band = np.array(pairs, np.int64).reshape(-1, 2).T
    keys, lines = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for cut in range(CUTS):
        if not len(line):
            break
        need, n = enough[band], size[line]
        segments = np.where(need > 1, need + need // 7 + 1, 1)
        salt = ((band * CUTS + cut) << 40).astype(np.uint64)
        entry = np.repeat(np.arange(len(line)), n)
        bits = words[np.arange(len(entry)) + np.repeat(begin[line] - (np.cumsum(n) - n), n)]
        bits = bits if cut == 0 else mix(bits + np.uint64(cut))
        segment = ((bits >> np.uint64(32)) * segments[entry].astype(np.uint64)) >> np.uint64(32)
        place = (entry << 32) + segment.astype(np.int64)
        order = np.argsort(place, kind="stable")
        place, bits = place[order], bits[order]
        start = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        own, segment = place[start] >> 32, (place[start] & 0xFFFFFFFF).astype(np.uint64)
        found = mix(np.bitwise_xor.reduceat(bits, start) + mix(segment + salt[own]))
        full = np.bincount(own, minlength=len(line))
        fullest = np.lexsort((-np.diff(np.r_[start, len(bits)]), own))
        first = fullest[np.arange(len(own)) - (np.cumsum(full) - full)[own] < need[own]]
        keys.append(found[first])
        lines.append(line[own[first]])
        lacking = full < need
        if cut == CUTS - 1:
            for i in np.flatnonzero(lacking):
                empty = np.setdiff1d(np.arange(segments[i], dtype=np.uint64), segment[own == i])
                keys.append(mix(mix(empty + salt[i])))
                lines.append(np.full(len(empty), line[i]))
        line, band = line[lacking], band[lacking]
    return np.concatenate(keys), np.concatenate(lines)


def _lines(texts: pa.Array, min_chars: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The lines of ``min_chars`` or more, with the row and the position of each."""
    found = [(line, i, k) for i, t in enumerate(texts.to_pylist()) if t for k, line in enumerate(t.split("\n")) if len(line) >= min_chars]
    lines, row, place = zip(*found) if found else ((), (), ())
    return list(lines), np.array(row, np.int64), np.array(place, np.int64)


def _nodes(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A value that equal lines share, and their code points, starts and lengths."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    length = np.fromiter(map(len, lines), np.int64, len(lines))
    start = np.cumsum(length) - length
    return Substrings(codes).hash(start, start + length).view(np.int64), codes, start, length


def _over_lines(docs: DataFrame, min_chars: int, schema: str, make) -> DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column("text")):
                lines, row, place = _lines(batch.column("text").slice(a, b - a), min_chars)
                if lines:
                    ids = batch.column("doc_id").slice(a, b - a).to_numpy(zero_copy_only=False)
                    yield pa.record_batch([pa.array(c) for c in make(lines, ids[row], place)], names)

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def replaced_in_place(a: str, b: str, edits: int) -> bool:
    """Whether replacing words where they stand makes the lines equal within ``edits``: enough for ``within``, and soon told."""
    own, other = a.split(" "), b.split(" ")
    return len(own) == len(other) and sum(max(len(x), len(y)) for x, y in zip(own, other) if x != y) <= edits


def alike(a: str, b: str, own: set[bytes], other: set[bytes], edits: int) -> bool:
    """Whether two lines with these word sets are one: within ``edits``, or long, with most words shared and in order."""
    if min(len(own), len(other)) >= LONG_WORDS:
        common = len(own & other)
        if similar(common, len(own) + len(other) - common, SHARED_PERCENT):
            edits = max(edits, max(len(a), len(b)) // CHARS_PER_EDIT)
            if replaced_in_place(a, b, edits):
                return True
    return within(a, b, edits)


def distinct_words(line: str) -> set[bytes]:
    """The words of a line, as ``word_sets`` tells them apart."""
    return set(line.encode("utf-8", "surrogatepass").lower().split())


def _compare(edits: int):
    def compare(rows: pa.Table, part: np.ndarray, forest: Forest) -> None:
        lines = rows["line"].to_pylist()
        words = [distinct_words(x) for x in lines]
        both = part.min() != part.max()
        if len(lines) == 2:
            if alike(*lines, *words, edits):
                forest.join(0, 1)
            return
        length = np.array([len(x) for x in lines])
        letters = np.stack([np.bincount(np.frombuffer(x.encode("utf-32-le"), np.uint32) & 63, minlength=64) for x in lines]).astype(np.int32)
        long = np.array([len(w) >= LONG_WORDS for w in words])
        for i in range(len(lines) - 1):
            most = np.where(long[i + 1:] & long[i], np.maximum(edits, np.maximum(length[i + 1:], length[i]) // CHARS_PER_EDIT), edits)
            near = (np.abs(length[i + 1:] - length[i]) <= most) & (forest.roots()[i + 1:] != forest.find(i))
            if both:
                near &= part[i + 1:] != part[i]
            others = np.flatnonzero(near) + i + 1
            if len(others):
                others = others[np.abs(letters[others] - letters[i]).sum(axis=1) <= 2 * most[others - i - 1]]
            for j in others:
                if forest.find(i) != forest.find(j) and alike(lines[i], lines[j], words[i], words[j], edits):
                    forest.join(i, j)

    return compare


def _by_document(repeated: DataFrame) -> DataFrame:
    return repeated.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct(
        "line", F.col("original.doc_id").alias("of_doc"), F.col("original.line").alias("of_line")))).alias("repeats"))


def passages(lines: list[str], names: dict[int, str], min_chars: int) -> Iterator[tuple[int, int]]:
    """The position of each short line, with a hash of the passage from it on and of the one up to it.

    A passage has ``min_chars`` or more characters without blanks at the ends of lines; where the text ends first, it
    goes on at its other side. Long lines go by their ``names``, which a line shares with its repeats.
    """
    filled = [k for k, line in enumerate(lines) if line.strip()]
    sizes = [len(lines[k].strip()) for k in filled]
    for at, k in enumerate(filled):
        if len(lines[k]) >= min_chars:
            continue
        found = set()
        for onward in (True, False):
            first = last = at
            total = sizes[at]
            while total < min_chars and last - first + 1 < len(filled):
                if first == 0 or (onward and last + 1 < len(filled)):
                    last += 1
                    total += sizes[last]
                else:
                    first -= 1
                    total += sizes[first]
            if total >= min_chars:
                held = "\n".join([str(at - first), *(names.get(i, lines[i]) for i in filled[first:last + 1])])
                found.add(int.from_bytes(blake2b(held.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True))
        for key in found:
            yield k, key


def repeated_short_lines(docs: DataFrame, long: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id``, ``line`` and ``original`` of short lines in repeated passages; ``long`` has the repeats of long lines."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, places = [], [], []
            for doc_id, text, repeats in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "repeats"))):
                lines = (text or "").split("\n")
                if min(map(len, lines)) >= min_chars:
                    continue
                names = {k: f"\n{doc_id}:{k}" for k, line in enumerate(lines) if len(line) >= min_chars}
                names |= {r["line"]: f"\n{r['of_doc']}:{r['of_line']}" for r in repeats or ()}
                for k, key in passages(lines, names, min_chars):
                    keys.append(key)
                    ids.append(doc_id)
                    places.append(k)
            yield pa.record_batch([pa.array(c, pa.int64()) for c in (keys, ids, places)], ["key", "doc_id", "line"])

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    short = store(left_join_few(texts, long, "doc_id").select("doc_id", "text", "repeats")
                  .mapInArrow(find, "key bigint, doc_id bigint, line bigint"), "short-lines")
    originals = short.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("original"), F.count("*").alias("n")).where("n > 1")
    return (short.join(originals, "key").where("doc_id != original.doc_id OR line != original.line")
            .groupBy("doc_id", "line").agg(F.min("original").alias("original")))


def repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id`` and ``repeats`` of each document with repeated lines: ``line`` (from 0), ``of_doc`` and ``of_line``.

    Lines of ``min_chars`` or more characters are one class if steps of at most ``edits`` edits connect them, or for long
    lines steps that keep 85% of the words. A class's first line, by document id and position, is its original; all others repeat it. A shorter line repeats an equal one
    if the lines beside it repeat those beside the other. Blank lines, null texts and rows without an id are left alone.
    Rows that share an id count as one document.
    """
    def keys(lines, _, __):
        distinct = list(dict.fromkeys(lines))
        nodes, codes, start, length = _nodes(distinct)
        words, begin = word_sets(distinct)
        rest = ~met_by_words(np.diff(begin), edits)
        found = segment_keys(codes, start[rest], length[rest], edits)
        by_words, line = word_keys(words, begin, SHARED_PERCENT)
        return np.concatenate([*found, by_words]).view(np.int64), np.concatenate([np.tile(nodes[rest], len(found)), nodes[line]])

    def describe(lines, ids, place):
        nodes, _, _, length = _nodes(lines)
        words, begin = word_sets(lines)
        return nodes, ids, place, length, np.diff(begin), word_sketches(words, begin)

    places = store(_over_lines(docs, min_chars, "node bigint, doc_id bigint, line bigint, length bigint, words bigint, sketch bigint", describe), "lines")
    groups = star_groups(_over_lines(docs, min_chars, "key bigint, node bigint", keys))
    nodes = store(places.groupBy("node").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"),
                                             *(F.first(c).alias(c) for c in ("length", "words", "sketch"))), "distinct-lines")
    likely = likely_groups(store(groups, "lines-by-key"), nodes.select("node", "length", "words", "sketch"), _may_be_alike(edits), "line")
    members = store(likely.join(nodes.select("node", F.col("length").alias("weight")), "node").select("hub", "node", "weight"), "line-groups")
    wanted = IdFilter(members, "node")

    def texts(lines, _, __):
        distinct = list(dict.fromkeys(lines))
        node = _nodes(distinct)[0]
        held = np.flatnonzero(wanted.hold(node))
        return node[held], pa.array([distinct[i] for i in held], pa.string())

    content = _over_lines(docs, min_chars, "node bigint, line string", texts).groupBy("node").agg(F.first("line").alias("line"))
    classes = components(verified_links(members, content, _compare(edits), "line"), "line")
    classed = nodes.join(classes, "node", "left").withColumn("class", F.coalesce("component", "node"))
    originals = classed.groupBy("class").agg(F.min("first").alias("original"), F.sum("n").alias("n")).where("n > 1")
    repeated = classed.select("node", "class").join(originals, "class").select("node", "original")
    long = store(places.select("node", "doc_id", "line").join(repeated, "node").where("doc_id != original.doc_id OR line != original.line")
                 .select("doc_id", "line", "original"), "repeated-long-lines")
    return _by_document(long.unionByName(repeated_short_lines(docs, _by_document(long), min_chars)))


def without_repeats(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with the lines of ``repeated`` taken out of ``text``, and a column ``repeats`` (NULL where none).

    A column ``repeats`` of ``docs`` itself gives way to it.
    """
    joined = left_join_few(docs.drop("repeats"), repeated, "doc_id")
    gone = F.transform("repeats", lambda r: r["line"])
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(gone, i.cast("bigint")))
    return joined.withColumn("text", F.when(F.col("repeats").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` with repeated lines removed, the number of lines removed, and what each repeats."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs, store(repeated_lines(docs), "repeated-lines")).select(
        "doc_id", F.coalesce(F.size("repeats"), F.lit(0)).alias("n_removed"), "repeats", "text")
