"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation.
"""

from ledgerflow.functions.text import (
    literal_like,
    regex_search,
    squash_whitespace,
    issuer_slug,
    account_code,
    newlines_to_spaces,
    output_key,
    unicode_regex,
)
from ledgerflow.functions.dates import parse_entry_date, parse_dotted_timestamp, year_bounds, format_date, month_start
from ledgerflow.functions.money import as_money, signed_amount, minor_to_major, debit_part, credit_part, MONEY
from ledgerflow.functions.keys import surrogate_key, md5_key, field_or_default, seeded_fraction

__all__ = [
    "literal_like",
    "regex_search",
    "squash_whitespace",
    "issuer_slug",
    "account_code",
    "newlines_to_spaces",
    "output_key",
    "unicode_regex",
    "parse_entry_date",
    "parse_dotted_timestamp",
    "year_bounds",
    "format_date",
    "month_start",
    "as_money",
    "signed_amount",
    "minor_to_major",
    "debit_part",
    "credit_part",
    "MONEY",
    "surrogate_key",
    "md5_key",
    "field_or_default",
    "seeded_fraction",
]
