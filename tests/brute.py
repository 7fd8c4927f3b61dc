"""Direct Python versions of the cleaning rules, for checking queries without reference SQL."""

from __future__ import annotations

import duckdb


def fit_by_loop(raw: bytes | None, width: int):
    """The fitting rule applied step by step: drop the last U+FFFD, else the last character."""
    if raw is None:
        return None
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        pass
    s = raw.decode("utf-8", "replace")
    while len(s.encode()) > width:
        i = s.rfind("�")
        if i >= 0:
            s = s[:i] + s[i + 1:]
        elif len(s) <= 1:
            return None
        else:
            s = s[:-1]
    return s


def is_valid(raw: bytes) -> bool:
    try:
        raw.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def table(folder: str, name: str, columns: str = "*") -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT {columns} FROM read_parquet('{folder}/{name}.parquet')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def widths(folder: str, table_name: str = "db1.person") -> dict[str, tuple[int, int]]:
    rows = table(folder, "source_columns")
    return {
        r["column_name"]: (r["ordinal"], r["byte_width"])
        for r in rows
        if r["table_name"] == table_name and r["byte_width"] is not None
    }


def cleaned_person(folder: str) -> list[dict]:
    """Person rows with ``name`` fitted as text."""
    w = widths(folder)["name"][1]
    out = []
    for r in table(folder, "person"):
        r = dict(r)
        r["name"] = fit_by_loop(bytes(r["name"]) if r["name"] is not None else None, w)
        out.append(r)
    return out


def reject_of(row: dict, w: dict[str, tuple[int, int]]):
    """(column, byte_length, byte_width) of the failing column with the lowest ordinal, or None."""
    for col, (_, width) in sorted(w.items(), key=lambda kv: kv[1][0]):
        v = row.get(col)
        if v is not None and len(v.encode()) > width:
            return col, len(v.encode()), width
    return None
