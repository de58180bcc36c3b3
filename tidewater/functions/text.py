"""Text expressions: sentinels, tokens, keys and delimited lists."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Text values that exports use in place of a missing value.
SENTINELS = ("None", "Na")

# A search token is a maximal run of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_sentinel(c, values=SENTINELS) -> Column:
    return col_of(c).isin(*values)


def real_value(c, values=SENTINELS) -> Column:
    """True when the value is neither null nor one of the sentinel texts."""
    c = col_of(c)
    return c.isNotNull() & ~c.isin(*values)


def sentinels_to_null(df: DataFrame, values=SENTINELS) -> DataFrame:
    """Every string column: exact sentinel text becomes null; other columns unchanged.

    One projection over all columns, so the optimizer sees a single Project.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            c = F.when(c.isin(*values), F.lit(None).cast("string")).otherwise(c)
        out.append(c.alias(field.name))
    return df.select(*out)


def tokens(c) -> Column:
    """Lower-cased text split into runs of Unicode letters or digits."""
    return F.regexp_extract_all(F.lower(col_of(c)), F.lit(TOKEN_PATTERN), 0)


def has_token(c, term: str) -> Column:
    """The text holds ``term`` as a whole token, ignoring case; null text is false.

    Written as one anchored regular expression instead of materialising the token
    array, so a scan does no per-row allocation.
    """
    pattern = r"(?:^|[^\p{L}\p{N}])" + re.escape(term.lower()) + r"(?:$|[^\p{L}\p{N}])"
    return F.coalesce(F.lower(col_of(c)).rlike(pattern), F.lit(False))


def composite_key(cols, sep: str = "_", null_token: str | None = None) -> Column:
    """Joins key parts with ``sep``; null parts are skipped, or written as ``null_token``."""
    parts = [col_of(c).cast("string") for c in cols]
    if null_token is not None:
        parts = [F.coalesce(p, F.lit(null_token)) for p in parts]
    return F.concat_ws(sep, *parts)


def trim_space(c) -> Column:
    """Strips surrounding white space (any kind, not only blanks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def split_list(c, sep: str = ",") -> Column:
    """Delimited text to an array of trimmed, non-empty pieces."""
    pieces = F.transform(F.split(col_of(c), re.escape(sep)), trim_space)
    return F.filter(pieces, lambda x: x != "")


def extract_title(name) -> Column:
    """Second comma-separated piece of a name, up to its first dot, trimmed.

    ``"Surname, Title. Given"`` gives ``"Title"``; a name without a comma gives null.
    """
    second = F.get(F.split(col_of(name), ","), 1)
    return F.trim(F.substring_index(second, ".", 1))
