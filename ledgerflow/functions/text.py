"""String expressions: pattern tests, white space, account labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's regex flags that make a pattern behave like Python's or RE2's:
# d = only "\n" ends a line (so "." and "$" treat "\r" as ordinary text),
# u = case folding beyond ASCII for (?i), U = \d \s \w follow Unicode.
SEARCH_FLAGS = "(?du)"
UNICODE_FLAGS = "(?dU)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_like(s, pattern) -> Column:
    """SQL LIKE over the whole text with no escape character.

    ``%`` is any run and ``_`` one character; a backslash in the pattern is an
    ordinary character, so it is doubled before Spark's LIKE (whose default
    escape is the backslash) sees it. Case-sensitive. NULL on either side is
    NULL, which filters treat as no match.
    """
    if isinstance(pattern, str):
        pat = F.lit(pattern.replace("\\", "\\\\"))
    else:
        pat = F.replace(pattern, F.lit("\\"), F.lit("\\\\"))
    return F.like(_col(s), pat)


def regex_search(s, pattern: str) -> Column:
    """Unanchored regex search with a literal pattern (``^``/``$`` anchor the text)."""
    return F.regexp_like(_col(s), F.lit(SEARCH_FLAGS + pattern))


def unicode_regex(pattern: str) -> str:
    """A pattern whose ``.``, ``\\d``, ``\\s``, ``\\w`` behave as in Python's ``re``."""
    return UNICODE_FLAGS + pattern


def squash_whitespace(s) -> Column:
    """Every run of Unicode white space becomes one space; ends are not trimmed."""
    return F.regexp_replace(_col(s), r"(?U)\s+", " ")


def newlines_to_spaces(s) -> Column:
    """Each line feed becomes exactly one space; nothing else changes."""
    return F.replace(_col(s), F.lit("\n"), F.lit(" "))


def issuer_slug(s, suffix: str = " oyj") -> Column:
    """Lower-cased issuer with every occurrence of ``suffix`` removed."""
    return F.replace(F.lower(_col(s)), F.lit(suffix), F.lit(""))


def account_code(label) -> Column:
    """The text of an account label before its first space."""
    return F.substring_index(_col(label), " ", 1)


def output_key(path, folder_from: str = "invoices/", folder_to: str = "json/",
               suffix_from: str = ".pdf", suffix_to: str = ".json") -> Column:
    """URL-decoded base name of an object key, moved to another folder and suffix."""
    base = F.substring_index(F.url_decode(_col(path)), "/", -1)
    renamed = F.regexp_replace(base, F.lit(_quote(suffix_from) + "$"), F.lit(suffix_to))
    return F.concat(F.lit(folder_to), renamed) if folder_from is not None else renamed


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def build_memo(*parts, skip_nulls: bool = True) -> Column:
    """Concatenate memo parts: a NULL part is written as empty text, or (``skip_nulls=False``) makes the memo NULL."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    if skip_nulls:
        return F.concat(*[F.coalesce(c, F.lit("")) for c in cols])
    return F.concat(*cols)
