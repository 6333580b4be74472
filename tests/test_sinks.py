"""Loading with declared schemas, typed result tables and named views."""

from __future__ import annotations

import pytest
from crease.sources import sinks
from crease.sources.schemas import TABLE_NAMES
from crease.sources.tables import SchemaMismatch, load_tables


def test_load_and_register_every_table(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.001")
    t.register()
    summary = {r.table_name: r for r in sinks.table_summary(t).collect()}
    assert set(summary) == set(TABLE_NAMES)
    assert summary["season"].column_count == 2 and summary["season"].row_count == 20
    assert spark.table("ball_by_ball").count() == summary["ball_by_ball"].row_count


def test_wrong_type_or_missing_column_fails(spark, scratch):
    bad = f"{scratch}/bad-tables"
    spark.createDataFrame([(1, "x")], "season_id long, season_year string").write.parquet(f"{bad}/season.parquet")
    spark.createDataFrame([(1,)], "team_id long").write.parquet(f"{bad}/team.parquet")
    from crease.sources.tables import read_table
    with pytest.raises(SchemaMismatch, match="season_year"):
        read_table(spark, bad, "season")
    with pytest.raises(SchemaMismatch, match="team_name"):
        read_table(spark, bad, "team")


def test_a_bad_second_file_and_a_replaced_file_fail(spark, scratch):
    from crease.sources.tables import read_table
    base = f"{scratch}/changing-tables"
    good = spark.createDataFrame([(1, 2013)], "season_id long, season_year int").coalesce(1)
    good.write.parquet(f"{base}/season.parquet")
    assert read_table(spark, base, "season").count() == 1
    good.select("season_id").write.mode("append").parquet(f"{base}/season.parquet")
    with pytest.raises(SchemaMismatch, match="season_year"):
        read_table(spark, base, "season")
    good.select("season_id").write.mode("overwrite").parquet(f"{base}/season.parquet")
    with pytest.raises(SchemaMismatch, match="season_year"):
        read_table(spark, base, "season")
