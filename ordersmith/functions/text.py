"""Text column expressions. All but the accent fold run inside the JVM as
built-in functions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: Unicode White_Space plus the
# four information separators U+001C..U+001F.
_EDGE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, newlines,
    no-break spaces included). By default Spark's trim only removes ASCII spaces."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(_EDGE_SPACE))


def null_if_token(c: Column | str, tokens) -> Column:
    """Null when the whole untrimmed text is one of ``tokens`` (exact,
    case-sensitive), else the text unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def is_ten_digits(c: Column | str) -> Column:
    """True when the text is exactly ten Unicode decimal digits (Devanagari
    and other scripts count); false for null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(r"(?U)^\d{10}$"), F.lit(False))


def fold_case_accents(c: Column | str) -> Column:
    """Compatibility decomposition, combining marks removed, lower case.

    Spark has no Unicode normalization function, so this is a vectorized
    Python helper; callers apply it to distinct values only. The helper is
    built locally so that it ships to executors by value and needs no
    installed package there.
    """

    def fold(texts: pd.Series) -> pd.Series:
        import unicodedata

        def one(text):
            if text is None:
                return None
            decomposed = unicodedata.normalize("NFKD", text)
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()

        return texts.map(one)

    col = F.col(c) if isinstance(c, str) else c
    return F.pandas_udf(fold, "string")(col)
