"""starmart: dimensional modelling of trip records on Spark.

Flat trip records are typed, deduplicated, given dense repeatable surrogate
keys, split into a star schema of seven dimensions and a fact table, stored,
registered, audited and joined back into a wide analytics table. Reports,
data-quality checks, load bookkeeping and streaming ingest are built on the
same operators.
"""

__all__ = ["schema", "session"]
