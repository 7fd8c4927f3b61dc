"""Text repair and byte-width fitting as native column expressions.

Sources sometimes return text their JDBC driver cannot decode.  Such a column is
read as raw bytes and repaired here: each maximal ill-formed UTF-8
subsequence becomes one U+FFFD, while valid bytes pass unchanged.  A repaired
value may then exceed the destination column's width in bytes; it is fitted
by dropping replacement characters from the right first, then trailing
characters, and becomes NULL if a single remaining character is still too
wide.  Readable values are never cut.

The fit has a closed form, so no per-row loop or Python UDF is needed: with
``b`` bytes, ``r`` replacement characters and width ``w``, dropping the last
``k = ceil((b - w) / 3)`` of them is enough when ``k <= r``; otherwise all are
dropped and the rest is cut at ``w`` bytes on a character boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# U+FFFD, the replacement character (three bytes in UTF-8).
REPLACEMENT = "�"


def as_text(raw: Column) -> Column:
    """Binary -> string without validation (bytes kept as they are)."""
    return raw.cast("string")


def is_readable(raw: Column) -> Column:
    """True when the raw bytes are valid UTF-8 (NULL for NULL)."""
    return F.is_valid_utf8(as_text(raw))


def repair_text(raw: Column, charset: str = "UTF-8") -> Column:
    """Decode raw bytes, one U+FFFD per maximal ill-formed UTF-8 subsequence.

    Other charsets go through ``decode``; Spark rejects malformed input there
    unless ``spark.sql.legacy.codingErrorAction`` is set, and accepts only the
    charsets it lists unless ``spark.sql.legacy.javaCharsets`` is set.
    """
    if charset.upper().replace("_", "-") in ("UTF-8", "UTF8"):
        return F.make_valid_utf8(as_text(raw))
    return F.decode(raw, charset)


def prefix_bytes(text: Column, width: Column) -> Column:
    """Longest prefix of valid ``text`` within ``width`` bytes.

    The byte cut may end inside a multi-byte character; that partial sequence
    decodes to a single trailing U+FFFD, which is removed.
    """
    cut = F.call_function("substr", text.cast("binary"), F.lit(1), width)
    return F.regexp_replace(F.make_valid_utf8(cut.cast("string")), REPLACEMENT + "$", "")


def fit_width(text: Column, width) -> Column:
    """Fit a repaired string into ``width`` UTF-8 bytes by the rules above."""
    w = width if isinstance(width, Column) else F.lit(int(width))
    b = F.octet_length(text)
    r = F.regexp_count(text, F.lit(REPLACEMENT))
    k = F.ceil((b - w) / F.lit(3)).cast("int")
    parts = F.split(text, REPLACEMENT, -1)
    keep = F.greatest(r - k + 1, F.lit(1))
    fewer_marks = F.concat(
        F.array_join(F.slice(parts, F.lit(1), keep), REPLACEMENT),
        F.array_join(F.slice(parts, keep + 1, F.greatest(k, F.lit(0))), ""),
    )
    cut = prefix_bytes(F.regexp_replace(text, REPLACEMENT, ""), w)
    return (
        F.when(text.isNull() | (b <= w), text)
        .when(k <= r, fewer_marks)
        .when(cut == "", F.lit(None).cast("string"))
        .otherwise(cut)
    )


def fit_text_width(raw: Column, width, only_repaired: bool = True, charset: str = "UTF-8") -> Column:
    """Text of a raw column in ``charset`` fitted to ``width`` bytes.

    Readable values pass unchanged whatever their length unless
    ``only_repaired`` is False.
    """
    fitted = fit_width(repair_text(raw, charset), width)
    if only_repaired and charset.upper().replace("_", "-") not in ("UTF-8", "UTF8"):
        text = repair_text(raw, charset)
        return F.when(F.contains(text, F.lit(REPLACEMENT)), fitted).otherwise(text)
    if not only_repaired:
        return fitted
    return F.when(is_readable(raw), as_text(raw)).otherwise(fitted)
