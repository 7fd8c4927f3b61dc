"""Strict conversion of text feeds to the destination's types, with a reason for each value that doesn't bind.

Nothing is trimmed or guessed: a value either has exactly the destination's
format or its row is rejected.  All checks are column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import as_text, is_readable, prefix_bytes


@dataclass(frozen=True)
class Binding:
    """A converted value, and why it can't be bound (NULL where it can)."""

    value: Column
    reason: Column


def _checked(raw: Column, pattern: str, value: Column, beyond: str) -> Binding:
    malformed = ~raw.rlike(rf"\A(?:{pattern})\z")
    reason = F.when(raw.isNull(), None).when(malformed, "malformed").when(value.isNull(), beyond)
    return Binding(F.when(~malformed, value), reason)


def decimal_text(name: str, precision: int, scale: int) -> Binding:
    """Digits with an optional sign and up to ``scale`` decimals, as a decimal."""
    raw = F.col(name)
    pattern = rf"-?[0-9]{{1,{precision - scale}}}(?:\.[0-9]{{1,{scale}}})?"
    return _checked(raw, pattern, raw.try_cast(f"decimal({precision},{scale})"), "out of range")


def date_text(name: str) -> Binding:
    """``YYYY-MM-DD`` from year 1 on, as a date."""
    raw = F.col(name)
    return _checked(raw, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", raw.try_cast("date"), "no such day")


def integer_text(name: str, kind: str = "int") -> Binding:
    """Digits with an optional sign, as a whole number of type ``kind``."""
    raw = F.col(name)
    return _checked(raw, "-?[0-9]+", raw.try_cast(kind), "out of range")


def legacy_text(name: str, width: int, charset: str = "ISO-8859-1") -> Binding:
    """Raw bytes as text of up to ``width`` bytes; the charset is decided for each value.

    Valid UTF-8 is taken as it is and must fit.  Other bytes are text in
    ``charset``, which loses trailing characters until it fits.
    """
    raw = F.col(name)
    readable = is_readable(raw)
    value = F.when(readable, as_text(raw)).otherwise(prefix_bytes(F.decode(F.when(~readable, raw), charset), F.lit(width)))
    return Binding(value, F.when(readable & (F.octet_length(raw) > width), "too long"))


def bind(rows: DataFrame, bindings: dict[str, Binding]) -> DataFrame:
    """``rows`` with converted columns, and ``_rejects``: name and reason of each column that doesn't bind."""
    reasons = [F.struct(F.lit(name).alias("column_name"), b.reason.alias("reason")) for name, b in bindings.items()]
    rejects = F.filter(F.array(*reasons), lambda r: r["reason"].isNotNull())
    columns = [bindings[c].value.alias(c) if c in bindings else F.col(c) for c in rows.columns]
    return rows.select(*columns, rejects.alias("_rejects"))
