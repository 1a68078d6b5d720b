"""Column profiles against SQL and on values that are easily confused."""

from conftest import assert_matches_sql
from tessera.plans import profile


def test_raw_tables(spark, sf001, duck):
    assert_matches_sql(profile.table_profile(spark, sf001), duck, profile.TABLE_PROFILE_SQL)


def test_odd_tables(spark, odd_dir, duck_odd):
    assert_matches_sql(profile.table_profile(spark, odd_dir), duck_odd, profile.TABLE_PROFILE_SQL)


def test_equal_and_different_values(spark):
    nan = float("nan")
    rows = [(0.0, ["a", None], (None, 1.0), "é"), (-0.0, [None, "a"], (1, None), "é"), (nan, ["a"], (None, -0.0), ""), (-nan, [], (None, 0.0), None),
            (None, None, None, " "), (1.0, [None], (None, None), "null"), (1.0, ["a", None], (None, nan), "é")]
    table = spark.createDataFrame(rows, "`a.b` double, l array<string>, s struct<x:int,y:double>, t string")
    got = {r.column_name: tuple(r)[1:] for r in profile.profile(table).collect()}
    assert got == {"a.b": (7, 1, 3), "l": (7, 1, 5), "s": (7, 1, 5), "t": (7, 1, 5)}
    assert [tuple(r)[1:] for r in profile.profile(table.limit(0)).collect()] == [(0, 0, 0)] * 4
