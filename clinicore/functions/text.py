"""Column expressions for raw clinic text: missing-value tokens, trimming and case rules.

Every function here maps Columns to a Column built from Spark's built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tokens that source systems write for "not available". A raw value that is
# exactly one of these (case and padding matter) is treated as missing.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Java regex: leading or trailing runs of any Unicode white space
# (spaces, tabs, no-break and thin spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Zero-width split points where a letter follows a non-letter; each piece then
# starts either at the beginning of the text or at such a letter.
_WORD_START = r"(?<=\P{L})(?=\p{L})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: Column | str) -> Column:
    """Null when the value is null or exactly an NA token; otherwise unchanged."""
    c = _col(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def is_missing(c: Column | str) -> Column:
    """True when the raw value is null or exactly an NA token."""
    c = _col(c)
    return c.isNull() | c.isin(*NA_TOKENS)


def strip_unicode(c: Column | str) -> Column:
    """Remove every kind of Unicode white space from both ends."""
    c = _col(c)
    # Most texts begin and end with a visible ASCII character, and need no search.
    bare = F.substring(c, 1, 1).between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(bare, c).otherwise(F.regexp_replace(c, _EDGE_SPACE, ""))


def normalize_upper(c: Column | str) -> Column:
    """Strip Unicode white space, then upper-case (gender codes)."""
    return F.upper(strip_unicode(c))


def normalize_title(c: Column | str) -> Column:
    """Strip Unicode white space, then title-case.

    A letter that starts the text or follows a non-letter becomes upper case and
    every other letter lower case: ``' ear-nose-THROAT'`` gives
    ``'Ear-Nose-Throat'`` and ``'OB/GYN'`` gives ``'Ob/Gyn'``. Spark's ``initcap``
    only starts words after spaces, so the text is split at word starts instead.
    """
    pieces = F.split(strip_unicode(c), _WORD_START)
    titled = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(_col(c).isNotNull(), F.array_join(titled, ""))


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last``; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def recode(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace codes by labels; a code outside the mapping becomes null."""
    c = _col(c)
    out = None
    for code, label in mapping.items():
        out = F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")
