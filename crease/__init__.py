"""Cricket league analytics on Spark.

Every analysis is a function from a :class:`~crease.sources.tables.LeagueTables`
bundle (plus parameters) to a lazy Spark ``DataFrame``.  Nothing is collected
to the driver: Catalyst plans each analysis, and the caller decides whether to
show, write or count it.
"""

from crease.sources.tables import LeagueTables, load_tables

__all__ = ["LeagueTables", "load_tables"]
