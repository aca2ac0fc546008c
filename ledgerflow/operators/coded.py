"""Coded entries: free-form key/value lines expanded into legs by posting rules.

A coded entry is a line of JSON object members without braces, written with
single quotes, e.g. ``'Type':10,'Date':'5.1.2024','Amount':100,'Tax':24``.
``Type`` picks a posting rule; each leg of the rule names the fields that hold
its amount, account and dimension.

Parsing stays in the JVM: ``try_parse_json`` decides whether a line is a valid
object (a repeated key makes it invalid). A JSON parser normalises numbers, so
the line is parsed a second time with its numbers quoted, and number members
keep the exact text of the line (``12.50`` stays ``12.50``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_entry_date
from ledgerflow.functions.plan import pinned
from ledgerflow.operators.ordering import number_rows

# Voucher series of coded entries by entry type; any other type is XX.
SERIES_BY_TYPE = {10: "ML", 21: "PLK", 30: "OL", 50: "KÄT2"}
DEFAULT_SERIES = "XX"

# The next number outside a string, and all text since the last one.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([-0-9][-+.0-9eE]*+)'
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def accept_lines(entry_lines: DataFrame) -> DataFrame:
    """Lines that contain a comma and do not start with ``#``."""
    line = F.col("line")
    return entry_lines.where(line.contains(",") & ~line.startswith("#"))


def number_entries(parsed: DataFrame) -> DataFrame:
    """Number accepted lines 1.. per file in line order (``rownum``).

    Numbering stores its rows, so parsing before it means the stored table
    already holds the parsed members and no later step parses again.
    """
    return number_rows(parsed, [F.col("line_no").asc()], name="rownum", partition_by=["file_name"])


def parse_lines(entry_lines: DataFrame) -> DataFrame:
    """Accept, parse and number coded-entry lines."""
    return number_entries(parse_members(accept_lines(entry_lines)))


def parse_members(accepted: DataFrame) -> DataFrame:
    """Add ``fields`` (map of member texts, NULL for bad JSON) and ``type`` (NULL unless an integer).

    ``try_parse_json`` decides validity and gives the values of all members but
    numbers. Those come from the same text with every number quoted, so the
    parser pairs them with their keys, whatever else the line holds.
    """
    text = F.concat(F.lit("{"), F.translate(F.col("line"), "'", '"'), F.lit("}"))
    v = F.try_parse_json(text)
    parsed = F.try_variant_get(v, "$", "map<string,string>")
    quoted = F.try_variant_get(F.try_parse_json(F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')), "$", "map<string,string>")
    exact = F.map_zip_with(quoted, parsed, lambda k, q, p: F.when(q.rlike("^-?[0-9]"), q).otherwise(p))
    fields = F.when(v.isNotNull(), exact)
    type_kind = F.schema_of_variant(F.try_variant_get(v, "$.Type", "variant"))
    type_value = F.try_variant_get(v, "$.Type", "int")
    return accepted.select(
        "*",
        pinned(fields).alias("fields"),
        F.when(type_kind.isin(*_INTEGER_TYPES), type_value).alias("type"),
    )


def parsed_entries(parsed: DataFrame) -> DataFrame:
    """Entries that read as an object: file_name, rownum, line_no, type, fields."""
    return parsed.where(F.col("fields").isNotNull()).select("file_name", "rownum", "line_no", "type", "fields")


def current_rules(posting_rules: DataFrame) -> DataFrame:
    """The newest version (greatest ``seq``) of each rule code."""
    latest = posting_rules.groupBy("code").agg(F.max_by(F.struct("seq", "name", "legs"), F.col("seq")).alias("r"))
    return latest.select(F.col("code").alias("rule_code"), F.col("r.seq").alias("rule_seq"),
                         F.col("r.name").alias("rule_name"), F.col("r.legs").alias("legs"))


def _with_rules(parsed: DataFrame, posting_rules: DataFrame) -> DataFrame:
    rules = current_rules(posting_rules)
    return parsed.join(rules, parsed["type"] == rules["rule_code"], "left")


def check_entries(parsed: DataFrame, posting_rules: DataFrame) -> DataFrame:
    """Each accepted line with ``reason``: NULL when it can be posted, else the first failing check."""
    joined = _with_rules(parsed, posting_rules)
    date_text = F.try_element_at(F.col("fields"), F.lit("Date"))
    date = parse_entry_date(date_text)
    reason = (
        F.when(F.col("fields").isNull(), F.lit("bad json"))
        .when(F.col("type").isNull(), F.lit("no type"))
        .when(F.col("rule_code").isNull(), F.lit("unknown type"))
        .when(date.isNull(), F.lit("bad date"))
    )
    return joined.withColumn("entry_date", date).withColumn("reason", reason)


def reject_rows(checked: DataFrame) -> DataFrame:
    """Lines that cannot be posted, with the reason."""
    return checked.where(F.col("reason").isNotNull()).select("file_name", "rownum", "line_no", "line", "reason")


def attach_rules(parsed: DataFrame, posting_rules: DataFrame) -> DataFrame:
    """Entries with a known type and their current rule's seq and name."""
    rules = current_rules(posting_rules)
    entries = parsed_entries(parsed)
    return entries.join(rules, entries["type"] == rules["rule_code"], "inner").select(
        "file_name", "rownum", "type", "rule_seq", "rule_name"
    )


def series_for(type_col: Column, mapping: Mapping[int, str] = SERIES_BY_TYPE, default: str = DEFAULT_SERIES) -> Column:
    """Voucher series of an entry type."""
    m = F.create_map(*[x for k, s in mapping.items() for x in (F.lit(k), F.lit(s))])
    return F.coalesce(F.try_element_at(m, type_col), F.lit(default))


def assign_series(parsed: DataFrame) -> DataFrame:
    """file_name, rownum, type and series of every parsed entry."""
    entries = parsed_entries(parsed)
    return entries.select("file_name", "rownum", "type", series_for(F.col("type")).alias("series"))


def _number(fields: Column, name: Column) -> Column:
    return F.try_element_at(fields, name).try_cast("decimal(28,8)")


def post_entries(checked: DataFrame) -> DataFrame:
    """Expand postable entries into legs.

    For the k-th leg of the rule: value = field ``varname`` (absent counts 0)
    plus field ``varname2`` when the leg names one; a zero value gives no leg.
    The account is the field the leg's ``account`` names when that field is set,
    else the text itself; a leg without an account uses the entry's ``Account``.
    ``Dr`` keeps the sign and ``Cr`` flips it.
    """
    ok = checked.where(F.col("reason").isNull())
    f = F.col("fields")
    exploded = ok.select("file_name", "rownum", "type", "entry_date", "fields", F.posexplode("legs").alias("pos", "l"))
    lg = F.col("l")
    first = F.coalesce(_number(f, lg["varname"]), F.lit(0).cast("decimal(28,8)"))
    second = F.when(lg["varname2"].isNull(), F.lit(0).cast("decimal(28,8)")).otherwise(
        F.coalesce(_number(f, lg["varname2"]), F.lit(0).cast("decimal(28,8)")))
    value = first + second
    named = F.try_element_at(f, lg["account"])
    account = F.when(lg["account"].isNull(), F.try_element_at(f, F.lit("Account"))).otherwise(
        F.coalesce(named, lg["account"]))
    signed = F.when(lg["side"] == "Cr", -value).otherwise(value)
    dimension = F.when(lg["dim"].isNotNull(), F.try_element_at(f, lg["dim"]))
    legs = exploded.select(
        "file_name",
        F.col("rownum").alias("voucher_no"),
        (F.col("pos") + 1).alias("leg_no"),
        F.col("entry_date").alias("date"),
        account.alias("account"),
        dimension.alias("dimension"),
        signed.alias("_value"),
        F.coalesce(F.try_element_at(f, F.lit("Memo")), F.lit("")).alias("memo"),
        series_for(F.col("type")).alias("series"),
        "type",
    ).where(F.col("_value") != 0)
    return legs.select("file_name", "voucher_no", "leg_no", "date", "account", "dimension",
                       F.col("_value").cast("decimal(18,2)").alias("amount"), "memo", "series", "type")
