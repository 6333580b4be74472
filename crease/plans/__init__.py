"""The league analyses, grouped by subject.

Each function takes a :class:`~crease.sources.tables.LeagueTables` bundle and
parameters (defaults are the league's usual report settings) and returns a
lazy DataFrame.  Each module also holds DuckDB SQL that states the same
result independently; the tests compare the two.
"""
