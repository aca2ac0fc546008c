"""Bank statement jobs over a folder of input tables.

Every job takes ``(spark, tables_dir)`` and reads ``bank_lines``,
``match_rules``, ``match_details`` and ``bank_overrides`` from it as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_start
from ledgerflow.functions.keys import md5_key
from ledgerflow.functions.money import TOTAL
from ledgerflow.operators import incremental as inc
from ledgerflow.operators import matching as M
from ledgerflow.operators import normalize as N
from ledgerflow.operators import posting as P
from ledgerflow.sinks import publish
from ledgerflow.workspace import new_folder, read_table


def _bank(spark: SparkSession, d: str) -> DataFrame:
    return N.normalize_bank(read_table(spark, d, "bank_lines"))


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return N.bank_lines_once(N.normalize_bank(read_table(spark, d, "bank_lines", spread=False)))


def _claimed_lines(spark: SparkSession, d: str) -> DataFrame:
    """The lines that overrides claim, few of all: they are picked before copies are removed."""
    return _bank(spark, d).join(M.overridden_lines(_overrides(spark, d)), M.LINE_KEY, "left_semi").distinct()


def _rules(spark, d):
    return read_table(spark, d, "match_rules")


def _overrides(spark, d):
    return read_table(spark, d, "bank_overrides")


def normalize_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bank rows, one per input row."""
    return _bank(spark, tables_dir)


def match_bank_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (line, rule) whose pattern matches the line's reference."""
    return M.line_matches(_lines(spark, tables_dir), _rules(spark, tables_dir))


def exclude_overridden_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines no override claims by file and position."""
    return M.exclude_overridden(_lines(spark, tables_dir), _overrides(spark, tables_dir)).select(*N.BANK_COLUMNS)


def best_bank_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rule per (line, target), regex before LIKE, then lowest id; overridden lines removed first."""
    return P.bank_rule_matches(_lines(spark, tables_dir), _rules(spark, tables_dir), _overrides(spark, tables_dir))


def allocate_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocations of the surviving rule matches, detail rows expanded."""
    best = best_bank_match(spark, tables_dir)
    return M.allocate(best, read_table(spark, tables_dir, "match_details"))


def apply_bank_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocations from overrides that agree with their line on all five keys."""
    return M.apply_overrides(_claimed_lines(spark, tables_dir), _overrides(spark, tables_dir))


def bank_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal legs of the bank feed (not stored)."""
    return P.post_bank(_lines(spark, tables_dir), _rules(spark, tables_dir),
                       read_table(spark, tables_dir, "match_details"), _overrides(spark, tables_dir),
                       override_lines=_claimed_lines(spark, tables_dir))


def post_bank_statement(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Bank legs written as a Parquet table, with the review queue and the account check beside them.

    ``legs`` holds the journal legs, ``review_queue`` the lines no rule matches
    and no override claims, and ``checks`` the number of legs without an account.
    The lines no override claims are matched once and kept for both outputs.
    Returns the stored legs.
    """
    from pyspark import StorageLevel

    from ledgerflow.operators import quality as Q

    folder = new_folder(spark, "bank_statement", out_root)
    lines, rules, overrides = _lines(spark, tables_dir), _rules(spark, tables_dir), _overrides(spark, tables_dir)
    details = read_table(spark, tables_dir, "match_details")
    open_lines = M.exclude_overridden(lines, overrides)
    tagged = M.tag_best_hits(open_lines, rules).persist(StorageLevel.MEMORY_AND_DISK)
    matches = M.explode_hits(tagged, "best")
    queue = tagged.where(F.size("best") == 0).drop("best")
    legs = publish(P.post_bank(lines, rules, details, overrides, matches, _claimed_lines(spark, tables_dir)), f"{folder}/legs")
    queue.select(*N.BANK_COLUMNS).write.mode("overwrite").parquet(f"{folder}/review_queue")
    tagged.unpersist()
    Q.null_counts(legs, [("bank_legs.account", "account")]).write.mode("overwrite").parquet(f"{folder}/checks")
    return legs


def bank_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that no rule matches and no override claims."""
    flagged = M.flag_matched(_lines(spark, tables_dir), _rules(spark, tables_dir))
    unmatched = flagged.where(~F.col("matched")).drop("matched")
    return M.exclude_overridden(unmatched, _overrides(spark, tables_dir)).select(*N.BANK_COLUMNS)


def bank_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per booking date: statement lines and their total against the vouchers posted to the
    bank account and their total, with the lines that got no voucher and the difference.

    A line matched to two targets, or split over detail rows, is posted more
    than once; an unmatched line or one with a stale override is not posted at
    all. Both show up here as a difference.
    """
    lines = _lines(spark, tables_dir)
    alloc = P.bank_allocations(lines, _rules(spark, tables_dir), read_table(spark, tables_dir, "match_details"),
                               _overrides(spark, tables_dir), override_lines=_claimed_lines(spark, tables_dir))
    daily = lines.groupBy("date").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("statement_total"))
    posted = alloc.groupBy("date").agg(F.count(F.lit(1)).alias("vouchers"), F.sum("amount").alias("posted_total"))
    unposted = lines.join(alloc.select(*M.LINE_KEY).distinct(), M.LINE_KEY, "left_anti") \
        .groupBy("date").agg(F.count(F.lit(1)).alias("unposted_lines"))
    out = daily.join(posted, "date", "left").join(unposted, "date", "left")
    posted_total = F.coalesce("posted_total", F.lit(0))
    return out.select(
        "date", "lines",
        F.coalesce("vouchers", F.lit(0)).alias("vouchers"),
        F.coalesce("unposted_lines", F.lit(0)).alias("unposted_lines"),
        F.col("statement_total").cast(TOTAL).alias("statement_total"),
        posted_total.cast(TOTAL).alias("posted_total"),
        (posted_total - F.coalesce("statement_total", F.lit(0))).cast(TOTAL).alias("difference"),
    )


def overposted_bank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules, details and overrides that post one bank line several times, and how far that moves the bank account too much.

    Lines are grouped by the rules that posted them (NULL for overrides) and their number of vouchers.
    """
    alloc = P.bank_allocations(_lines(spark, tables_dir), _rules(spark, tables_dir), read_table(spark, tables_dir, "match_details"),
                               _overrides(spark, tables_dir), override_lines=_claimed_lines(spark, tables_dir))
    ids = F.array_sort(F.collect_set("rule_id"))
    lines = alloc.groupBy(*M.LINE_KEY).agg(
        F.when(F.size(ids) > 0, F.array_join(ids.cast("array<string>"), ",")).alias("rules"), F.count(F.lit(1)).alias("vouchers"),
        F.max("amount").alias("amount"), F.sum("amount").alias("posted")).where("vouchers > 1")
    total = {c: F.coalesce(F.sum(c), F.lit(0)) for c in ("amount", "posted")}
    return lines.groupBy("rules", "vouchers").agg(
        F.count(F.lit(1)).alias("lines"), total["amount"].cast(TOTAL).alias("amount"), total["posted"].cast(TOTAL).alias("posted"),
        (total["posted"] - total["amount"]).cast(TOTAL).alias("excess"))


def stale_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overrides that claim a line but no longer agree with it."""
    return M.stale_overrides(_lines(spark, tables_dir), _overrides(spark, tables_dir))


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: lines matched, (line, target) pairs won, and the amount won."""
    rules = _rules(spark, tables_dir)
    matched = M.line_matches(_lines(spark, tables_dir), rules).groupBy("rule_id") \
        .agg(F.count(F.lit(1)).alias("matched"))
    won = P.bank_rule_matches(_lines(spark, tables_dir), rules, _overrides(spark, tables_dir)) \
        .groupBy("rule_id").agg(F.count(F.lit(1)).alias("won"), F.sum("amount").alias("amount"))
    out = rules.select(F.col("id").alias("rule_id"), "kdi").join(matched, "rule_id", "left").join(won, "rule_id", "left")
    return out.select(
        "rule_id", "kdi",
        F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
        F.coalesce("won", F.lit(0)).cast("long").alias("won"),
        F.coalesce("amount", F.lit(0)).cast(TOTAL).alias("amount"),
    )


def bank_match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly count and amount of lines by state: overridden, stale, matched, unmatched."""
    lines = _lines(spark, tables_dir).where(F.col("date").isNotNull())
    overrides = _overrides(spark, tables_dir)
    tagged = M.flag_matched(lines, _rules(spark, tables_dir))
    applied = M.apply_overrides(lines, overrides).select(*M.LINE_KEY).distinct().withColumn("_applied", F.lit(True))
    claimed = M.overridden_lines(overrides).withColumn("_claimed", F.lit(True))
    flagged = tagged.join(applied, M.LINE_KEY, "left").join(claimed, M.LINE_KEY, "left")
    state = (F.when(F.col("_applied"), F.lit("overridden"))
             .when(F.col("_claimed"), F.lit("stale"))
             .when(F.col("matched"), F.lit("matched"))
             .otherwise(F.lit("unmatched")))
    return flagged.groupBy(month_start("date").alias("month"), state.alias("state")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(TOTAL).alias("amount"))


def duplicate_bank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive codes that appear on more than one row, across exports."""
    raw = read_table(spark, tables_dir, "bank_lines")
    g = raw.where(F.col("archive_id").isNotNull()).groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("statement_file").alias("files"),
        F.min("statement_file").alias("first_file"),
        F.max("statement_file").alias("last_file"),
    )
    return g.where(F.col("copies") > 1)


def bank_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate row id: MD5 of booking date (yyyy-MM-dd), a hyphen, and the row number."""
    raw = read_table(spark, tables_dir, "bank_lines")
    return raw.select("statement_file", "rownum", "booking_date",
                      md5_key(F.col("booking_date"), F.col("rownum")).alias("row_id"))


def latest_bank_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the export with the greatest file name; an empty table is an error."""
    raw = read_table(spark, tables_dir, "bank_lines")
    newest = raw.select(F.coalesce(F.max("statement_file"), F.raise_error(F.lit("no bank statement export found")))).scalar()
    return raw.where(F.col("statement_file") == newest)


def history_rows(bank_lines: DataFrame) -> DataFrame:
    """Typed bank rows tagged with their batch and load order, both the export's name."""
    bank = N.normalize_bank(bank_lines)
    return bank.withColumn(inc.BATCH, F.col("statement_file")).withColumn(inc.ORDER, F.col("statement_file"))


HISTORY_COLUMNS = ["statement_file", "rownum", "date", "date2", "amount", "ref", "status", "row_id"]


def load_bank_history(spark: SparkSession, tables_dir: str, history_root: str | None = None) -> DataFrame:
    """Load every statement export, in file-name order, into a stored bank history.

    Strict date cursor, delete-by-reference, insert. Lines loaded before
    are not after the cursor, so a rerun or a restart after a stop changes nothing.
    """
    from ledgerflow.operators import quality as Q

    root = history_root or new_folder(spark, "bank_history")
    table = inc.HistoryTable(spark, root, key="ref", cursor="date")
    table.load(history_rows(read_table(spark, tables_dir, "bank_lines")))
    history = table.read().withColumn("row_id", md5_key(F.col("date"), F.col("rownum"))).select(*HISTORY_COLUMNS)
    Q.primary_key_problems(history, "row_id", "bank history").write.mode("overwrite").parquet(f"{root}/checks")
    return history


def append_bank_lines(spark: SparkSession, tables_dir: str, history_root: str | None = None) -> DataFrame:
    """Add the lines after the stored history's last date to it; every input row comes back with ``loaded``."""
    rows = history_rows(read_table(spark, tables_dir, "bank_lines"))
    table = inc.HistoryTable(spark, history_root or new_folder(spark, "bank_appended"), key=None, cursor="date")
    flagged = table.flagged(rows)
    table.load(rows)
    return flagged.select("statement_file", "rownum", "date", "amount", "ref", F.col("_kept").alias("loaded"))


# --- reference SQL (DuckDB; input tables registered as views under their names) ---

# Shared definitions: typed lines, rule matches, overrides, best matches and allocations.
BANK_LINES_SQL = """
WITH bank AS (
    SELECT statement_file, rownum, booking_date AS date, value_date AS date2, amount,
           replace(ref, chr(10), ' ') AS ref, status
    FROM bank_lines
),
lines AS (SELECT DISTINCT * FROM bank),
matches AS (
    SELECT l.statement_file, l.rownum, l.date, l.amount, l.ref, r.id AS rule_id, r.kdi,
           coalesce(r.similar_vs_like, false) AS is_regex, r.dim1
    FROM lines l JOIN match_rules r
      ON l.ref IS NOT NULL AND r.template IS NOT NULL
     AND CASE WHEN coalesce(r.similar_vs_like, false) THEN regexp_matches(l.ref, r.template)
              ELSE l.ref LIKE r.template END
),
claimed AS (
    SELECT DISTINCT statement_file, rownum FROM bank_overrides
    WHERE statement_file IS NOT NULL AND rownum IS NOT NULL
),
best AS (
    SELECT statement_file, rownum, date, amount, ref, rule_id, kdi, is_regex, dim1 FROM (
        SELECT m.*, row_number() OVER (PARTITION BY statement_file, rownum, kdi ORDER BY is_regex DESC, rule_id) AS rk
        FROM matches m
        WHERE NOT EXISTS (SELECT 1 FROM claimed c WHERE c.statement_file = m.statement_file AND c.rownum = m.rownum)
    ) WHERE rk = 1
),
alloc_rules AS (
    SELECT b.statement_file, b.rownum, b.date, b.amount, b.ref, b.rule_id, d.account, d.dimension
    FROM best b JOIN match_details d ON d.kdi = b.kdi
    UNION
    SELECT b.statement_file, b.rownum, b.date, b.amount, b.ref, b.rule_id, b.kdi AS account, b.dim1 AS dimension
    FROM best b WHERE NOT EXISTS (SELECT 1 FROM match_details d WHERE d.kdi = b.kdi)
),
alloc_over AS (
    SELECT DISTINCT l.statement_file, l.rownum, l.date, l.amount, l.ref, o.account, o.dimension
    FROM lines l JOIN bank_overrides o
      ON o.statement_file = l.statement_file AND o.rownum = l.rownum AND o.date = l.date
     AND o.ref = l.ref AND o.amount = l.amount
),
allocations AS (
    SELECT statement_file, rownum, date, amount, ref, rule_id, account, dimension FROM alloc_rules
    UNION
    SELECT statement_file, rownum, date, amount, ref, CAST(NULL AS INTEGER), account, dimension FROM alloc_over
)
"""

NORMALIZE_BANK_SQL = BANK_LINES_SQL + "SELECT * FROM bank"

MATCH_BANK_RULES_SQL = BANK_LINES_SQL + "SELECT * FROM matches"

BEST_BANK_MATCH_SQL = BANK_LINES_SQL + "SELECT * FROM best"

EXCLUDE_OVERRIDDEN_LINES_SQL = BANK_LINES_SQL + """
SELECT l.* FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM claimed c WHERE c.statement_file = l.statement_file AND c.rownum = l.rownum)
"""

ALLOCATE_MATCHES_SQL = BANK_LINES_SQL + "SELECT * FROM alloc_rules"

APPLY_BANK_OVERRIDES_SQL = BANK_LINES_SQL + "SELECT * FROM alloc_over"

POST_BANK_STATEMENT_SQL = BANK_LINES_SQL + """,
numbered AS (
    SELECT *, row_number() OVER (ORDER BY date, rownum DESC, statement_file, account NULLS FIRST,
                                          dimension NULLS FIRST, rule_id NULLS LAST) AS voucher_no
    FROM allocations
)
SELECT voucher_no, 1 AS leg_no, date, account, dimension, -amount AS amount, ref AS memo, statement_file, rownum, rule_id
FROM numbered
UNION ALL
SELECT voucher_no, 2 AS leg_no, date, '1910', NULL, amount, ref, statement_file, rownum, rule_id FROM numbered
"""

BANK_REVIEW_QUEUE_SQL = BANK_LINES_SQL + """
SELECT l.* FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.statement_file = l.statement_file AND m.rownum = l.rownum)
  AND NOT EXISTS (SELECT 1 FROM claimed c WHERE c.statement_file = l.statement_file AND c.rownum = l.rownum)
"""

STALE_OVERRIDES_SQL = BANK_LINES_SQL + """
SELECT o.statement_file, o.rownum, o.date, o.ref, o.amount, o.account, o.dimension,
       CASE WHEN EXISTS (SELECT 1 FROM lines l WHERE l.statement_file = o.statement_file AND l.rownum = o.rownum)
            THEN 'mismatch' ELSE 'no line' END AS reason
FROM (SELECT DISTINCT * FROM bank_overrides WHERE statement_file IS NOT NULL AND rownum IS NOT NULL) o
WHERE NOT EXISTS (
    SELECT 1 FROM lines l WHERE l.statement_file = o.statement_file AND l.rownum = o.rownum
       AND l.date = o.date AND l.ref = o.ref AND l.amount = o.amount)
"""

RULE_HIT_COUNTS_SQL = BANK_LINES_SQL + """
SELECT r.id AS rule_id, r.kdi,
       (SELECT count(*) FROM matches m WHERE m.rule_id = r.id) AS matched,
       (SELECT count(*) FROM best b WHERE b.rule_id = r.id) AS won,
       CAST(coalesce((SELECT sum(b.amount) FROM best b WHERE b.rule_id = r.id), 0) AS DECIMAL(28,2)) AS amount
FROM match_rules r
"""

BANK_MATCH_COVERAGE_SQL = BANK_LINES_SQL + """,
states AS (
    SELECT l.*, CASE
        WHEN EXISTS (SELECT 1 FROM alloc_over a WHERE a.statement_file = l.statement_file AND a.rownum = l.rownum) THEN 'overridden'
        WHEN EXISTS (SELECT 1 FROM claimed c WHERE c.statement_file = l.statement_file AND c.rownum = l.rownum) THEN 'stale'
        WHEN EXISTS (SELECT 1 FROM best b WHERE b.statement_file = l.statement_file AND b.rownum = l.rownum) THEN 'matched'
        ELSE 'unmatched' END AS state
    FROM lines l WHERE l.date IS NOT NULL
)
SELECT date_trunc('month', date)::DATE AS month, state, count(*) AS lines, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM states GROUP BY ALL
"""

BANK_RECONCILIATION_SQL = BANK_LINES_SQL + """,
daily AS (SELECT date, count(*) AS lines, sum(amount) AS statement_total FROM lines GROUP BY date),
posted AS (SELECT date, count(*) AS vouchers, sum(amount) AS posted_total FROM allocations GROUP BY date),
unposted AS (
    SELECT l.date, count(*) AS unposted_lines FROM lines l
    WHERE NOT EXISTS (SELECT 1 FROM allocations a WHERE a.statement_file = l.statement_file AND a.rownum = l.rownum)
    GROUP BY l.date
)
SELECT d.date, d.lines, coalesce(p.vouchers, 0) AS vouchers, coalesce(u.unposted_lines, 0) AS unposted_lines,
       CAST(d.statement_total AS DECIMAL(28,2)) AS statement_total,
       CAST(coalesce(p.posted_total, 0) AS DECIMAL(28,2)) AS posted_total,
       CAST(coalesce(p.posted_total, 0) - coalesce(d.statement_total, 0) AS DECIMAL(28,2)) AS difference
FROM daily d LEFT JOIN posted p USING (date) LEFT JOIN unposted u USING (date)
"""

OVERPOSTED_BANK_LINES_SQL = BANK_LINES_SQL + """,
per_line AS (
    SELECT statement_file, rownum, string_agg(DISTINCT CAST(rule_id AS VARCHAR), ',' ORDER BY rule_id) AS rules, count(*) AS vouchers,
           coalesce(max(amount), 0) AS amount, coalesce(sum(amount), 0) AS posted
    FROM (SELECT * REPLACE (lpad(CAST(rule_id AS VARCHAR), 12, '0') AS rule_id) FROM allocations)
    GROUP BY statement_file, rownum HAVING count(*) > 1
)
SELECT regexp_replace(rules, '(^|,)0+', '\\1', 'g') AS rules, vouchers, count(*) AS lines, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       CAST(sum(posted) AS DECIMAL(28,2)) AS posted, CAST(sum(posted - amount) AS DECIMAL(28,2)) AS excess
FROM per_line GROUP BY ALL
"""

DUPLICATE_BANK_LINES_SQL = """
SELECT archive_id, count(*) AS copies, count(DISTINCT statement_file) AS files,
       min(statement_file) AS first_file, max(statement_file) AS last_file
FROM bank_lines WHERE archive_id IS NOT NULL GROUP BY archive_id HAVING count(*) > 1
"""

BANK_ROW_IDS_SQL = """
SELECT statement_file, rownum, booking_date, md5(strftime(booking_date, '%Y-%m-%d') || '-' || CAST(rownum AS VARCHAR)) AS row_id
FROM bank_lines
"""

LATEST_BANK_EXPORT_SQL = """
SELECT * FROM bank_lines WHERE statement_file = (SELECT max(statement_file) FROM bank_lines)
"""

# Replay of the exports in file-name order: the cursor of a file is the greatest
# date of all earlier files; a kept row survives unless a later file keeps its ref.
LOAD_BANK_HISTORY_SQL = """
WITH bank AS (
    SELECT statement_file, rownum, booking_date AS date, value_date AS date2, amount,
           replace(ref, chr(10), ' ') AS ref, status
    FROM bank_lines
),
per_file AS (SELECT statement_file, max(date) AS file_max FROM bank GROUP BY statement_file),
cursors AS (
    SELECT statement_file,
           max(file_max) OVER (ORDER BY statement_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor
    FROM per_file
),
kept AS (
    SELECT b.* FROM bank b JOIN cursors c USING (statement_file)
    WHERE b.date IS NOT NULL AND (c.cursor IS NULL OR b.date > c.cursor)
),
latest AS (SELECT ref, max(statement_file) AS last_file FROM kept WHERE ref IS NOT NULL GROUP BY ref)
SELECT k.*, md5(strftime(k.date, '%Y-%m-%d') || '-' || CAST(k.rownum AS VARCHAR)) AS row_id
FROM kept k LEFT JOIN latest t ON t.ref = k.ref
WHERE k.ref IS NULL OR k.statement_file = t.last_file
"""

APPEND_BANK_LINES_SQL = """
WITH bank AS (
    SELECT statement_file, rownum, booking_date AS date, amount, replace(ref, chr(10), ' ') AS ref FROM bank_lines
),
per_file AS (SELECT statement_file, max(date) AS file_max FROM bank GROUP BY statement_file),
cursors AS (
    SELECT statement_file,
           max(file_max) OVER (ORDER BY statement_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor
    FROM per_file
)
SELECT b.statement_file, b.rownum, b.date, b.amount, b.ref,
       coalesce(b.date IS NOT NULL AND (c.cursor IS NULL OR b.date > c.cursor), false) AS loaded
FROM bank b JOIN cursors c USING (statement_file)
"""
