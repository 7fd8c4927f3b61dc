"""Table and relationship specifications.

A ``TableSpec`` says how changes of one source table are detected: its key,
an optional update column, an optional key span per run (``max_record_pull``)
and an optional pair of user queries that replace generated detection.  A
``Relation`` is an edge from a parent table to a child table whose new rows
mark parent rows as changed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TableSpec:
    table_name: str
    pk: str
    update_column: str | None = None
    max_record_pull: int | None = None
    query: str | None = None
    key_query: str | None = None

    def __post_init__(self):
        if (self.query is None) != (self.key_query is None):
            raise ValueError(
                f"{self.table_name}: a custom query and a key query must be given together"
            )

    @property
    def sweep_name(self) -> str:
        """Name of the sweep cursor of a capped table with an update column."""
        return f"increment_{self.update_column}_{self.pk}"

    @property
    def window_end_name(self) -> str:
        return f"{self.update_column}_next"


@dataclass(frozen=True)
class Relation:
    relation_name: str
    parent_table: str
    target_table: str
    key_column: str | None = None
    fk_columns: tuple[str, ...] | None = None
    enabled: bool = True

    def parent_key(self, parent: TableSpec) -> str:
        return self.key_column or parent.pk

    def child_fks(self, parent: TableSpec) -> tuple[str, ...]:
        return tuple(self.fk_columns) if self.fk_columns else (parent.pk,)

    def edge_name(self, child: TableSpec) -> str:
        """Cursor name of this edge, stored under the parent table."""
        return f"{self.target_table.replace('.', '_')}_{child.pk}"


@dataclass(frozen=True)
class SyncConfig:
    """All specs and relations of one deployment."""

    tables: tuple[TableSpec, ...]
    relations: tuple[Relation, ...] = field(default_factory=tuple)

    def table(self, name: str) -> TableSpec:
        for t in self.tables:
            if t.table_name == name:
                return t
        raise KeyError(name)

    def edges_of(self, parent: str, enabled_only: bool = True) -> list[Relation]:
        return [
            r
            for r in self.relations
            if r.parent_table == parent and (r.enabled or not enabled_only)
        ]


def _sorted_rows(df, column: str) -> list:
    """All rows of a small configuration table, ordered by ``column`` (NULL first) on the driver."""
    return sorted(df.collect(), key=lambda r: (r[column] is not None, r[column] or ""))


def load_config(table_defs: DataFrame, relations: DataFrame | None = None) -> SyncConfig:
    """Build a ``SyncConfig`` from configuration tables.

    Configuration tables hold one row per configured table or edge, so they
    are small by construction and are read on the driver.
    """
    tables = tuple(
        TableSpec(
            table_name=r["table_name"],
            pk=r["pk"],
            update_column=r["update_column"],
            max_record_pull=r["max_record_pull"],
            query=r["query"],
            key_query=r["key_query"],
        )
        for r in _sorted_rows(table_defs, "table_name")
    )
    rels: tuple[Relation, ...] = ()
    if relations is not None:
        rels = tuple(
            Relation(
                relation_name=r["relation_name"],
                parent_table=r["parent_table"],
                target_table=r["target_table"],
                key_column=r["key_column"],
                fk_columns=tuple(r["fk_columns"]) if r["fk_columns"] else None,
                enabled=bool(r["enabled"]),
            )
            for r in _sorted_rows(relations, "relation_name")
        )
    return SyncConfig(tables, rels)
