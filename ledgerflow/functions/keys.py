"""Keys, hashes and map look-ups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_SENTINEL = "_null_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_key(*parts) -> Column:
    """Lower-case hex MD5 of the parts as text joined by hyphens.

    Dates are written ``yyyy-MM-dd`` and integers in decimal. A NULL part is
    written as a sentinel, so the key itself is never NULL.
    """
    texts = [F.coalesce(_col(p).cast("string"), F.lit(NULL_SENTINEL)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


surrogate_key = md5_key


def field_or_default(fields, key, default=None) -> Column:
    """The map's value for a key that is itself data, or ``default`` when absent."""
    k = F.lit(key) if isinstance(key, str) else key
    value = F.try_element_at(_col(fields), k)
    return value if default is None else F.coalesce(value, default if isinstance(default, Column) else F.lit(default))


def seeded_fraction(seed: int, column_name: str, *key_parts) -> Column:
    """A repeatable number in [0, 2^60) from a seed, a column name and a row key.

    The first 15 hex digits of an MD5 are used, so the value is the same in any
    engine that offers MD5 and base conversion.
    """
    texts = [F.coalesce(_col(p).cast("string"), F.lit(NULL_SENTINEL)) for p in key_parts]
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(column_name), *texts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(20,0)")


def json_field(text, path: str, type_name: str) -> Column:
    """Typed value at a JSON path of a text column (NULL when the text is not JSON or the path is absent)."""
    return F.try_variant_get(F.try_parse_json(_col(text)), path, type_name)


def scalar_or_max(variant, path: str, type_name: str = "decimal(18,2)") -> Column:
    """The value at ``path`` when it is a scalar, or the greatest element when it is a list."""
    v = _col(variant)
    return F.coalesce(F.try_variant_get(v, path, type_name), F.array_max(F.try_variant_get(v, path, f"array<{type_name}>")))
