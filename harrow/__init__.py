"""harrow: operational data loading, checking and summarising on Spark DataFrames.

Three areas are covered:

* the daily person feed: raw export lines are staged, validated against the
  typed table's limits, split into typed and quarantine rows and upserted into
  a person master, with a run log;
* orders: order files become order documents, documents become prospect
  counts per store and age band, and every request is logged through a
  message stream merged into a request log;
* retail layers: landed product and sale files flow incrementally into bronze,
  silver, type 1 and type 2 dimensions, a sale-line fact and gold reports.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst plans the whole job.
"""

__all__ = ["session"]
