"""The operators against brute-force versions, exact round trips and held-out labels, on small invented tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from conftest import ODD, prose
from pyspark.sql import functions as F

from ledgerflow.llm import (decontaminate, disclosure, language, line_crf, line_dedup, line_rules, linking, ngram_join, packing,
                            secret_scan, sharding)
from ledgerflow.llm.labelled import fold

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def changed(text: str, changes: int, seed: int) -> str:
    words, r = text.split(" "), random.Random(seed)
    for _ in range(changes):
        words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
    return " ".join(words)


def grouped(pairs, n):
    forest = linking.Forest(n)
    for i, j in pairs:
        forest.join(i, j)
    return forest.roots()


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_linked_documents_equal_brute_force(table, size, percent):
    rows = [(i, changed(prose(i % 12, 20 + 15 * (i % 12)), i % 6, i)) for i in range(160)]
    sets = []
    for _, text in rows:
        w = WORD.findall(text.lower())
        sets.append({tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))})
    want = grouped([(i, j) for j in range(160) for i in range(j)
                    if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])], 160)
    got = {r.doc_id: r for r in ngram_join.link_documents(table(rows), size, percent).collect()}
    assert [got[i].component_id for i in range(160)] == list(want)
    assert [got[i].n_shingles for i in range(160)] == [len(s) for s in sets]


def test_large_groups_are_cut_into_cells(table, monkeypatch):
    monkeypatch.setattr(linking, "CELL_ITEMS", 7)
    rows = [(i, changed(prose(1, 200), 1, i)) for i in range(60)]
    got = ngram_join.link_documents(table(rows), 3, 90).collect()
    assert {r.component_id for r in got} == {0}


def test_groups_of_near_copies_are_compared_in_proportion_to_their_size(spark, monkeypatch):
    monkeypatch.setattr(linking, "CELL_ITEMS", 10)
    compared = spark.sparkContext.accumulator(0)

    def compare(rows, part, forest):
        """Links equal numbers, and 7 with 8."""
        compared.add(rows.num_rows)
        values = rows["value"].to_pylist()
        for i, a in enumerate(values):
            for j in range(i):
                if part.min() == part.max() or part[i] != part[j]:
                    if a == values[j] or {a, values[j]} == {7, 8}:
                        forest.join(i, j)

    def links(values):
        content = spark.createDataFrame(list(enumerate(values)), "node bigint, value int")
        members = content.select(F.lit(5).cast("bigint").alias("hub"), "node", F.lit(1).cast("bigint").alias("weight"))
        before = compared.value
        found = linking.components(linking.verified_links(members, content, compare, "test"), "test").collect()
        return {r.node: r.component for r in found}, compared.value - before

    near, work = links([1] * 500)
    assert near == dict.fromkeys(range(1, 500), 0) and work < 600
    mixed, work = links([1] * 480 + [7, 8] * 3 + [9, 10, 9])
    assert mixed == dict.fromkeys(range(1, 480), 0) | dict.fromkeys(range(481, 486), 480) | {488: 486} and work < 1500
    all_apart, _ = links([0, *(i // 2 + 20 for i in range(100))])
    assert all_apart == {i: i - 1 for i in range(2, 101, 2)}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "low_node bigint, high_node bigint")
    got = {r.node: r.component for r in linking.components(links, "test").collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_edit_distance_equals_the_full_table():
    def full(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    r = random.Random(5)
    for _ in range(4000):
        a = "".join(r.choices("abc", k=r.randint(0, 10)))
        b = "".join(r.choices("abc", k=r.randint(0, 10))) if r.random() < 0.3 else a[:r.randint(0, 10)] + a[r.randint(0, 10):]
        for edits in (1, 2, 3):
            assert line_dedup.within(a, b, edits) == (full(a, b) <= edits), (a, b, edits)


def test_repeated_lines_equal_brute_force(table):
    r = random.Random(3)
    base = [prose(k, 12) for k in range(30)]
    rows = []
    for i in range(60):
        lines = []
        for _ in range(5):
            line = list(r.choice(base))
            for _ in range(r.randint(0, 3)):
                line[r.randrange(len(line))] = r.choice("qwy")
            lines.append("".join(line))
        rows.append((i, "\n".join(lines)))
    lines = [(i, k, x) for i, t in rows for k, x in enumerate(t.split("\n")) if len(x) >= line_dedup.MIN_CHARS]
    roots = grouped([(a, b) for b in range(len(lines)) for a in range(b) if line_dedup.within(lines[a][2], lines[b][2], 2)], len(lines))
    want = {lines[a][:2]: lines[b][:2] for a, b in enumerate(roots) if a != b}
    got = {(d.doc_id, x.line): (x.of_doc, x.of_line) for d in line_dedup.repeated_lines(table(rows)).collect() for x in d.repeats}
    assert got == want


def test_word_keys_of_lines_equal_those_of_single_sets():
    lines = [prose(k, 15 + 4 * k) for k in range(60)]
    words, begin = line_dedup.word_sets(lines)
    keys, line = line_dedup.word_keys(words, begin, 90)
    for i, (a, b) in enumerate(zip(begin, begin[1:])):
        want = ngram_join.segment_keys(words[a:b], ngram_join.Bands(90)) if b - a >= line_dedup.LONG_WORDS else []
        assert sorted(keys[line == i]) == sorted(want)


def test_unrelated_lines_seldom_share_a_key():
    r = random.Random(11)
    words = [prose(k, 1) for k in range(400)]
    lines = [" ".join(r.choices(words, [1 / (k + 1) for k in range(400)], k=r.randint(25, 60))) for _ in range(600)]
    keys, line = line_dedup.word_keys(*line_dedup.word_sets(lines), line_dedup.SHARED_PERCENT)
    held = np.unique(keys, return_counts=True)[1]
    assert len(np.unique(line)) > 500
    assert (held * (held - 1) // 2).sum() < 900


def test_quick_test_holds_for_all_lines_that_are_alike(spark):
    r = random.Random(12)
    lines = []
    for k in range(300):
        line = prose(k, r.randint(8, 60))
        lines += [line, changed(line, r.randint(1, 5), k)]
        for _ in range(2):
            at = r.randrange(len(line))
            line = line[:at] + r.choice(["", " ", "é", "b "]) + line[at + r.randint(0, 1):]
        lines.append(line)
    words, begin = line_dedup.word_sets(lines)
    of = {"length": np.array([len(x) for x in lines]), "words": np.diff(begin), "sketch": line_dedup.word_sketches(words, begin)}
    i = np.arange(0, len(lines), 3)
    pairs = [(a, b) for a, b in [*zip(i, i + 1), *zip(i, i + 2)]
             if line_dedup.alike(lines[a], lines[b], *map(line_dedup.distinct_words, (lines[a], lines[b])), 2)]
    near = line_dedup._may_be_alike(2)
    assert len(pairs) > 300 and near(of, *np.array(pairs).T).all()
    assert near(of, i[:-1], i[1:]).mean() < 0.02
    groups = spark.createDataFrame([(0, int(k)) for k in range(len(lines))], "hub bigint, node bigint")
    features = spark.createDataFrame([(k, *(int(c[k]) for c in of.values())) for k in range(len(lines))], "node bigint, length bigint, words bigint, sketch bigint")
    together = {}
    for row in linking.likely_groups(groups, features, near, "test").collect():
        together.setdefault(row.node, set()).add(row.hub)
    assert all(together[a] & together[b] for a, b in pairs)


def test_long_lines_repeat_with_some_words_replaced(table):
    rows = [(k, prose(k, 25 * k)) for k in range(1, 8)]
    rows += [(10 + k, changed(text, k, k)) for k, text in rows] + [(20 + k, changed(text, 8 * k, k)) for k, text in rows]
    rows += [(30, " ".join(reversed(rows[3][1].split(" "))))]
    got = {r.doc_id: r.repeats[0].of_doc for r in line_dedup.repeated_lines(table(rows)).collect()}
    assert got == {10 + k: k for k in range(1, 8)}


def test_short_lines_go_with_the_passage_they_repeat(table):
    long, other = prose(1, 14), prose(2, 14)
    first = f"Heading\n{long}\n\nfirst note\nsecond note\nthird note\nlast of the notes"
    rows = [(1, first), (2, first), (3, f"Heading\n{other}\nsecond note\n{prose(3, 14)}"), (4, "one short line\nand another one\nand a third one"),
            (5, "one short line\nand another one\nand a third one"), (6, f"{prose(4, 14)}\n{long}\nnot a note"), (7, "Heading"), (8, "Heading")]
    left = {r.doc_id: r.text for r in line_dedup.without_repeats(table(rows), line_dedup.repeated_lines(table(rows))).collect()}
    assert {i for i, t in left.items() if not t.strip()} == {2, 5}
    assert left[6] == f"{prose(4, 14)}\nnot a note"
    assert all(left[i] == t for i, t in rows if i in (1, 3, 4, 7, 8))


def test_packing_round_trip(table):
    rows = [(i, prose(i, 5 + i * 7) + (" Ünd, SO!! it's <|endoftext|> 12.5" if i % 3 else "")) for i in range(120)] + [(500, prose(1, 9000)), (501, None)]
    pieces = packing.pack_documents(table(rows), packing.default_tokenizer_file(), capacity=1024).toPandas()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.default_tokenizer_file())
    for doc_id, text in rows:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == want
        assert own.start.tolist() == [0, *own.length.cumsum()][:-1]
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum()][:-1] and own.length.sum() <= 1024


def test_shards_have_the_smallest_possible_largest():
    def best(sizes, shards):
        table = [0] + [10 ** 9] * len(sizes)
        for _ in range(shards):
            table = [min(max(table[j], sum(sizes[j:i])) for j in range(i + 1)) for i in range(len(sizes) + 1)]
        return table[-1]

    r = np.random.default_rng(1)
    for _ in range(60):
        sizes, shards = r.integers(0, 30, r.integers(1, 12)), int(r.integers(1, 6))
        ends = [0, *sharding.cuts(sizes, shards), len(sizes)]
        assert ends == sorted(ends) and len(ends) == shards + 1
        assert max(int(sizes[a:b].sum()) for a, b in zip(ends, ends[1:])) == best(sizes.tolist(), shards)


def test_slots_are_gapless_and_copies_stay_together(table):
    got = sharding.shard_documents(table([(i, prose(i % 50, 20)) for i in range(200)]), 8).toPandas()
    for _, own in got.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert (got.groupby("text_crc32").shard.nunique() == 1).all()


def test_rules_equal_brute_force(table):
    common = prose(77, 15)
    rows = [(i, "\n".join([common, prose(i, 40), prose(i % 7, 9), prose(i % 7, 9) + " #1$"] + [prose(3, 10)] * (i % 4))) for i in range(40)]
    got = {r.doc_id: r for r in line_rules.apply_rules(table(rows), host="node", max_documents=20, max_removed_percent=25).collect()}
    for i, text in rows:
        w = WORD.findall(text)
        seen = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        repeated = {k + d for k in range(len(w) - 7) if seen[tuple(w[k:k + 8])] > 1 for d in range(8)}
        lines = [x for x in text.split("\n") if x.strip()]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        removed = 15 + (10 * (i % 4) if sum(j % 4 > 0 for j in range(40)) > 20 else 0)
        assert r.removed_words == removed and r.kept == (not r.base_failed and 100 * removed <= 25 * len(w))


def test_common_lines_are_a_share_of_the_host(table):
    rows = [(i, f"{prose(77, 15)}\n{prose(i, 40)}" + f"\n{prose(78, 15)}" * (i < 8)) for i in range(100)] + [(i, prose(200, 40)) for i in range(100, 120)]
    got = {r.doc_id: r for r in line_rules.apply_rules(table(rows), host="node").collect()}
    assert all(got[i].removed_words == (15 if i < 100 else 0) for i, _ in rows)
    assert all(got[i].text == text.removeprefix(f"{prose(77, 15)}\n") for i, text in rows)


def test_benchmark_items_are_found_with_other_values(spark, table):
    # An invented question, asked again with other names and numbers, and once with values that contradict each other.
    asked = "Today Anna has 12 apples and gives Boris 5 of them, then Anna buys 12 more; how many apples does Anna have now?"
    again = "Today Carla has 31 apples and gives David 8 of them, then Carla buys 31 more; how many apples does Carla have now?"
    mixed = "Today Carla has 31 apples and gives David 8 of them, then Erich buys 44 more; how many apples does Frank have now?"
    items = spark.createDataFrame([(1, asked), (2, prose(2, 30)), (3, None), (4, "one two three four five")], "item_id bigint, text string")
    rows = [(1, prose(1, 50) + ". " + asked), (2, again), (3, mixed), (4, prose(9, 40)), (5, "so one two three four five it is"), (6, prose(6, 5) + " " + prose(2, 30))]
    got = {(r.doc_id, r.item_id): r.reworded for r in decontaminate.find_items(table(rows), items).collect()}
    assert got == {(1, 1): False, (2, 1): True, (5, 4): False, (6, 2): False}


def test_items_of_numbers_are_found_as_written(spark, table):
    # An invented exercise, copied and with another number.
    items = spark.createDataFrame([(1, "Compute 12 + 7 - 3 * 4 / 2")], "item_id bigint, text string")
    rows = [(1, prose(1, 20) + ". Compute 12 + 7 - 3 * 4 / 2 " + prose(2, 20)), (2, "Compute 12 + 7 - 3 * 5 / 2"), (3, prose(3, 40))]
    assert [tuple(r) for r in decontaminate.find_items(table(rows), items).collect()] == [(1, 1, 1.0, False)]


def test_personal_data_patterns(table):
    # Invented addresses and numbers.
    text = "ask a.b@mail.example.com, 10.0.0.255 or 10.0.0.256; card 4111 1111 1111 1111 not 4111 1111 1111 1112; +1 (555) 010-9999."
    row = disclosure.find_personal_data(table([(1, text)])).first()
    assert [(s.kind, text[s.start:s.end]) for s in row.spans] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def test_terms_that_reveal_a_person_are_removed(table):
    # Invented: one nickname always occurs in the texts that hold one address, also far from it and in other spelling.
    rows = [(i, f"{prose(i, 60)} Zorblax, writes from zb@mail.example.com {prose(i + 100, 60)} said ZORBLAX.") for i in range(6)]
    rows += [(i, prose(i, 120) + " writes from said") for i in range(10, 60)]
    # Also invented: copies of one text with an address prove nothing about its other words.
    rows += [(i, f"{prose(70, 60)} uniqueword{i} other@mail.example.com") for i in range(70, 90)]
    got = {r.doc_id: r for r in disclosure.find_personal_data(table(rows)).collect()}
    texts = dict(rows)
    assert {texts[i][s.start:s.end] for i, r in got.items() for s in r.spans if s.kind == "term"} == {"Zorblax", "ZORBLAX"}
    assert got[0].text == f"{prose(0, 60)} <term>, writes from <email> {prose(100, 60)} said <term>."
    assert got[70].text == f"{prose(70, 60)} uniqueword70 <email>" and got[10].text == texts[10]


def test_fixed_personal_patterns_on_random_texts():
    """Leftmost matches that do not overlap, then the tests of digits; pieces are invented."""
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def passes(kind, text):
        digits = re.sub("[^0-9]", "", text)
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": all(int(p) <= 255 for p in text.split(".")) if kind == "ip" else None, "phone": 10 <= len(digits) <= 15,
                "card": 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0}[kind]

    r = random.Random(5)
    pieces = ["a.b", "@", "x-y", ".com", ".", "4111 1111 1111 1111", "10.0.0.1", "255", "256", "+1", " (555) ", "010-9999", "-", " ", "7", "٣", "é"]
    for _ in range(4000):
        text = "".join(r.choices(pieces, k=r.randint(1, 12)))
        want = {(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text) if passes(k, m[0])}
        assert set(disclosure.personal_spans(text)) == want, text


def credential_rows():
    """Invented credentials: hex after a keyword in each of 150 texts, and 200 texts with long names of chapters."""
    r = random.Random(2)
    rows = [(i, f"{prose(i, 20)} password={r.randbytes(9).hex()} {prose(i + 1000, 20)}") for i in range(150)]
    return rows + [(i, f"{prose(i, 20)} {prose(i, 1)}-chapter-{i}-{prose(i, 2).replace(' ', '-')} {prose(i, 9)}") for i in range(200, 400)]


def test_secrets_beyond_the_patterns(table):
    rows = credential_rows()
    network = secret_scan.learn_secrets(table(rows))
    hidden = "b7db7aa4a5f_cc78305e1c"  # invented; neither keyword nor pattern gives it away
    far = "-".join([*prose(3, 60).split(), "b7db7aa4a5f_cc78305e1c97d0"])  # the same at the end of a long name
    more = [(900, f"{prose(5, 20)} {hidden} {prose(6, 20)}"), (901, f"{prose(5, 20)} {far} {prose(6, 20)}")]
    got = {r.doc_id: r for r in secret_scan.scan_secrets(table([*rows, *more]), network).collect()}
    assert all([s.kind for s in got[i].spans][:1] == ["assign"] for i in range(150))
    assert sum(bool(got[i].spans) for i in range(200, 400)) <= 4
    assert [[s.kind for s in got[i].spans] for i in (900, 901)] == [["learned"], ["learned"]]
    assert min(got[i].score for i in range(150)) > np.median([got[i].score for i in range(200, 400)])


def test_all_candidates_train_and_calibrate_the_network(table):
    rows = credential_rows()
    started = secret_scan.learn_secrets(table(rows), max_examples=100)
    found = secret_scan.labelled_candidates(table(rows))
    assert found.where("label = 0").count() == sum(
        not secret_scan.overlaps(secret_scan.pattern_spans(t))(a, b) for _, t in rows for _, _, a, b in secret_scan.windows(t))
    got = {r.doc_id: r for r in secret_scan.scan_secrets(table(rows), started).collect()}
    assert sum(bool(got[i].spans) for i in range(200, 400)) <= 4
    assert min(got[i].score for i in range(150)) > np.median([got[i].score for i in range(200, 400)])


def test_a_network_is_trained_on_few_findings(table):
    rows = credential_rows()[145:]  # 5 findings
    network = secret_scan.learn_secrets(table(rows))
    assert network is not None and 0 < network.threshold < 1
    assert secret_scan.learn_secrets(table(rows[5:])) is None  # no finding to learn from


def test_fixed_secret_patterns_on_random_texts():
    """Leftmost matches that do not overlap, then the tests of length; pieces are invented."""
    plain = {"assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
             "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18), "hex": (re.compile("[0-9a-f]+"), 0, 16)}
    r = random.Random(4)
    pieces = ["password", "Token", "api_key", "APIKEY", "secret", "'", '"', ": ", "=", " = ", "AKIA", "AKIAAKIA", "abcdef012345", "0f", "XYZ9", "é", " ", "\n", "ſecret"]
    for _ in range(3000):
        text = "".join(r.choices(pieces, k=r.randint(1, 14)))
        want = {(kind, *m.span()) for kind, (p, group, least) in plain.items() for m in p.finditer(text) if len(m[group]) >= least}
        assert set(secret_scan.pattern_spans(text)) == want


def test_language_and_quality_on_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = language.document_languages(spark, tables).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.97
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(fold(5) == 0)
    scored = line_crf.document_quality(spark, tables).join(labels, "doc_id").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.9


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_odd_and_empty_tables(spark, table, rows):
    docs = table(rows)
    n = len(rows)
    linked = ngram_join.link_documents(docs).collect()
    assert len(linked) == n and all(r.component_id == r.doc_id for r in linked)
    model = language.learn_languages(docs.withColumnRenamed("node", "lang"))
    assert {r.doc_id: r.lang_pred for r in language.detect_languages(docs, model).collect()}.get(7, "und") == "und"
    assert secret_scan.scan_secrets(docs, secret_scan.learn_secrets(docs)).count() == n
    quality = line_crf.learn_quality(docs.selectExpr("doc_id", "text", "int(coalesce(doc_id, 0) % 2) AS label"))
    assert all(0 <= r.score <= 1 for r in line_crf.score_quality(docs, quality).collect())
    assert line_rules.apply_rules(docs, host="node").count() == n
    assert sorted(r.size for r in sharding.shard_documents(docs).collect()) == sorted(len((t or "").encode()) + 16 for _, t in rows)
    left = line_dedup.without_repeats(docs, line_dedup.repeated_lines(docs)).collect()
    assert len(left) == n and {r.text for r in left if r.doc_id == 9} <= {prose(9, 12)}
    assert decontaminate.find_items(docs, spark.createDataFrame([(1, prose(4, 30))], "item_id bigint, text string")).count() == min(n, 1)
    pieces = packing.pack_documents(docs, packing.default_tokenizer_file()).collect()
    assert sum(p.start == 0 for p in pieces) == n
    assert disclosure.find_personal_data(docs).count() == n
