"""Bank statement matching: pattern rules, detail splits and manual overrides.

A rule's pattern is either a SQL LIKE pattern over the whole reference or, when
``similar_vs_like`` is true, a regex searched anywhere in it. The rule table is
a control table that people maintain: it is collected and every rule becomes
one literal test per line. Spark compiles each pattern once per task, and a
line's hits come out as an array with no join and no shuffle. The tests are
grouped, ``RULES_PER_GROUP`` to an array, so each expression keeps its size
however many rules there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.plan import pinned_sql
from ledgerflow.functions.text import SEARCH_FLAGS

RULES_PER_GROUP = 200
LINE_KEY = ["statement_file", "rownum"]
ALLOCATION_COLUMNS = ["statement_file", "rownum", "date", "amount", "ref", "rule_id", "account", "dimension"]

_HIT = "struct<kdi:string,regex_rank:int,rule_id:int,is_regex:boolean,dim1:string>"


def sql_string(text: str | None) -> str:
    """A Spark SQL string literal (or NULL) holding exactly ``text``."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _rule_test_sql(template: str, is_regex: bool) -> str:
    if is_regex:
        return f"regexp_like(ref, {sql_string(SEARCH_FLAGS + template)})"
    # LIKE without an escape character: a backslash in the pattern is an ordinary character.
    return f"ref LIKE {sql_string(template.replace(chr(92), chr(92) * 2))}"


def _hit_sql(rule) -> str:
    is_regex = bool(rule["similar_vs_like"])
    return (f"named_struct('kdi', {sql_string(None if rule['kdi'] is None else str(rule['kdi']))}, "
            f"'regex_rank', {0 if is_regex else 1}, 'rule_id', {int(rule['id'])}, "
            f"'is_regex', {'true' if is_regex else 'false'}, 'dim1', {sql_string(rule['dim1'])})")


def validate_patterns(spark, rows) -> None:
    """Compile every regex rule with the engine that will run it; a bad pattern stops
    the job here, naming its rule, instead of failing inside a task."""
    pattern = spark.sparkContext._jvm.java.util.regex.Pattern
    bad = []
    for r in rows:
        if r["similar_vs_like"] and r["template"] is not None:
            try:
                pattern.compile(SEARCH_FLAGS + r["template"])
            except Exception as exc:
                bad.append(f"rule {r['id']}: {str(exc).splitlines()[0][:120]}")
    if bad:
        raise ValueError("invalid regex in match rules: " + "; ".join(bad))


def _rule_rows(rules: DataFrame) -> list:
    rows = rules.select("id", "kdi", "template", "similar_vs_like", "dim1").collect()
    validate_patterns(rules.sparkSession, rows)
    return [r for r in rows if r["template"] is not None]


_EMPTY = f"CAST(array() AS array<{_HIT}>)"


def _guarded(found: str) -> str:
    return pinned_sql(f"CASE WHEN ref IS NULL THEN {_EMPTY} ELSE {found} END")


def _grouped(parts: list[str], one: str, all_groups: str) -> str:
    """``parts`` as arguments of the function ``one``, a group at a time, and the groups as those of ``all_groups``."""
    groups = [f"{one}({', '.join(parts[i:i + RULES_PER_GROUP])})" for i in range(0, len(parts), RULES_PER_GROUP)]
    return groups[0] if len(groups) == 1 else f"{all_groups}({', '.join(groups)})"


def _first_of(tests: list[str]) -> str:
    return tests[0] if len(tests) == 1 else _grouped(tests, "coalesce", "coalesce")


def tag_rule_hits(lines: DataFrame, rules: DataFrame, hits: str = "hits") -> DataFrame:
    """Add an array of every rule the line's ``ref`` matches (a narrow step).

    Each element holds the rule's target (``kdi``), a rank that puts regex rules
    first, its id, its regex flag and its dimension. Sorted by target, then
    rank, then id. A NULL ``ref`` or NULL pattern never matches. The tests are
    handed to Spark as one SQL expression, so building the plan costs one call
    however many rules there are.
    """
    rows = _rule_rows(rules)
    tests = [f"CASE WHEN {_rule_test_sql(r['template'], bool(r['similar_vs_like']))} THEN {_hit_sql(r)} END" for r in rows]
    found = f"array_sort(array_compact({_grouped(tests, 'array', 'concat')}))" if tests else _EMPTY
    return lines.withColumn(hits, F.expr(_guarded(found)))


def tag_best_hits(lines: DataFrame, rules: DataFrame, best: str = "best", per: str = "target") -> DataFrame:
    """Add the surviving match of each target: a regex rule before a LIKE rule, then the lowest id.

    The preference order is known before the job runs, so each target's
    survivor is the first of its rules, in that order, whose test passes: one
    ``coalesce`` per target, and every rule is tested once per line. With
    ``per="row"`` a line keeps one match only, the matching rule with the
    lowest id, so it is never posted twice.
    """
    rows = _rule_rows(rules)
    by_target: dict[str, list] = {}
    if per == "row":
        ordered = sorted(rows, key=lambda r: int(r["id"]))
        tests = [f"CASE WHEN {_rule_test_sql(r['template'], bool(r['similar_vs_like']))} THEN {_hit_sql(r)} END"
                 for r in ordered]
        found = f"array_compact(array({_first_of(tests)}))" if tests else _EMPTY
        return lines.withColumn(best, F.expr(_guarded(found)))
    if per != "target":
        raise ValueError("per must be 'target' or 'row'")
    for r in rows:
        by_target.setdefault(str(r["kdi"]), []).append(r)
    picks = []
    for kdi in sorted(by_target):
        ranked = sorted(by_target[kdi], key=lambda r: (0 if r["similar_vs_like"] else 1, int(r["id"])))
        tests = [f"CASE WHEN {_rule_test_sql(r['template'], bool(r['similar_vs_like']))} THEN {_hit_sql(r)} END"
                 for r in ranked]
        picks.append(_first_of(tests))
    found = f"array_compact({_grouped(picks, 'array', 'concat')})" if picks else _EMPTY
    return lines.withColumn(best, F.expr(_guarded(found)))


def line_matches(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (line, matching rule)."""
    return explode_hits(tag_rule_hits(lines, rules))


def best_line_matches(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """The surviving rule per (line, target)."""
    return explode_hits(tag_best_hits(lines, rules), "best")


def flag_matched(lines: DataFrame, rules: DataFrame, name: str = "matched") -> DataFrame:
    """Add ``name``: true when some rule matches the line. A line's tests end at the first that passes."""
    tests = [f"CASE WHEN {_rule_test_sql(r['template'], bool(r['similar_vs_like']))} THEN true END" for r in _rule_rows(rules)]
    found = f"coalesce({_first_of(tests)}, false)" if tests else "false"
    return lines.withColumn(name, F.expr(pinned_sql(f"CASE WHEN ref IS NULL THEN false ELSE {found} END")))


def explode_hits(tagged: DataFrame, hits: str = "hits") -> DataFrame:
    """One row per (line, matching rule).

    ``explode_outer`` plus a filter on its output keeps the optimizer from
    adding a ``size(hits) > 0`` filter of its own, which it would push below
    the de-duplication and so test every rule twice.
    """
    return tagged.select(
        "statement_file", "rownum", "date", "amount", "ref", F.explode_outer(hits).alias("h")
    ).where(F.col("h").isNotNull()).select("statement_file", "rownum", "date", "amount", "ref",
             F.col("h.rule_id").alias("rule_id"), F.col("h.kdi").alias("kdi"),
             F.col("h.is_regex").alias("is_regex"), F.col("h.dim1").alias("dim1"))


def overridden_lines(overrides: DataFrame) -> DataFrame:
    """Distinct (statement_file, rownum) claimed by a manual override; NULL keys claim nothing."""
    return overrides.where(F.col("statement_file").isNotNull() & F.col("rownum").isNotNull()).select(*LINE_KEY).distinct()


def exclude_overridden(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    """Lines that no override claims, by file and position alone (stale ones included)."""
    return lines.join(overridden_lines(overrides), LINE_KEY, "left_anti")


def allocate(best: DataFrame, details: DataFrame) -> DataFrame:
    """One allocation per detail row of the match's target, each for the full
    amount; with no detail rows, the target is the account and the rule's
    ``dim1`` the dimension. A detail's NULL dimension stays NULL."""
    targets = details.where("kdi IS NOT NULL").groupBy("kdi").agg(F.array_sort(F.collect_set(
        F.struct(F.col("account").cast("string").alias("account"), F.col("dimension").cast("string").alias("dimension")))).alias("targets"))
    own = F.array(F.struct(F.col("kdi").alias("account"), F.col("dim1").alias("dimension")))
    return best.join(targets, "kdi", "left").select(
        "statement_file", "rownum", "date", "amount", "ref", "rule_id",
        F.explode(F.coalesce("targets", own)).alias("t"),
    ).select("statement_file", "rownum", "date", "amount", "ref", "rule_id",
             F.col("t.account").alias("account"), F.col("t.dimension").alias("dimension"))


def apply_overrides(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    """Allocations from overrides that agree with a line on file, position,
    date, reference and amount (plain equality: NULL matches nothing)."""
    o = overrides.select(
        "statement_file", "rownum", F.col("date"), "ref",
        F.col("amount").cast("decimal(18,2)").alias("amount"), "account", "dimension",
    ).dropDuplicates()
    keys = ["statement_file", "rownum", "date", "ref", "amount"]
    joined = lines.select(*keys).join(o, keys, "inner")
    return joined.select("statement_file", "rownum", "date", "amount", "ref", "account", "dimension")


def stale_overrides(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    """Overrides that claim a line but no longer agree with it.

    ``reason`` is ``no line`` when no line has the file and position, else
    ``mismatch``. Columns are the override's own.
    """
    o = overrides.where(F.col("statement_file").isNotNull() & F.col("rownum").isNotNull()).select(
        "statement_file", "rownum", "date", "ref", F.col("amount").cast("decimal(18,2)").alias("amount"),
        "account", "dimension",
    ).distinct()
    keys = ["statement_file", "rownum", "date", "ref", "amount"]
    stale = o.join(lines.select(*keys), keys, "left_anti")
    present = lines.select(*LINE_KEY, F.lit(True).alias("_present"))
    return stale.join(present, LINE_KEY, "left").select(
        "statement_file", "rownum", "date", "ref", "amount", "account", "dimension",
        F.when(F.col("_present"), F.lit("mismatch")).otherwise(F.lit("no line")).alias("reason"),
    )
