"""tidemark: incremental table synchronisation on Spark.

A sync run finds the rows of a source table that are new (key above the stored
key cursor), updated (update column inside the stored window) or referenced by
new rows of a related table; repairs badly encoded text; appends or upserts
those rows into a destination; and records cursor and audit tables so the next
run resumes where this one stopped.  Every step is a DataFrame plan that Spark
optimises and runs in parallel; only cursor values and counts reach the
driver.
"""

from tidemark.spec import Relation, TableSpec

__all__ = ["Relation", "TableSpec"]
