"""Missing-value profiles and table comparison."""

from accesslens.operators.compare import table_diff, tables_equal
from accesslens.operators.profile import missing_value_profile


def test_profile_counts_missing_looking_values(spark):
    rows = [(None, 1), ("", 2), ("NULL", 3), ("/dev/null", None), ("Null", 5), (" ", 6), ("ok", 7), ("-", 8), ("nullable", 9)]
    got = missing_value_profile(spark.createDataFrame(rows, "s string, n int")).collect()
    assert [tuple(r) for r in got] == [(5, 1)]


def test_profile_of_no_rows_is_one_row_of_zeros(spark):
    got = missing_value_profile(spark.createDataFrame([], "s string, n int, t timestamp_ntz"))
    assert [tuple(r) for r in got.collect()] == [(0, 0, 0)]
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["bigint"] * 3


def test_diff_is_a_multiset_difference(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    right = spark.createDataFrame([(2, None), (1, "a")], "k int, v string")
    assert [tuple(r) for r in table_diff(left, right).collect()] == [("left", 1, "a", 1)]
    assert [tuple(r) for r in table_diff(right, left).collect()] == [("right", 1, "a", 1)]
    assert [tuple(r) for r in tables_equal(left, right).collect()] == [(True, 1, 0, False)]
    assert [tuple(r) for r in tables_equal(left, left).collect()] == [(True, 0, 0, True)]


def test_different_schemas_are_not_equal(spark):
    left = spark.createDataFrame([(1, "a")], "k int, v string")
    right = spark.createDataFrame([(1, "a")], "k bigint, v string")
    swapped = spark.createDataFrame([("a", 1)], "v string, k int")
    assert [tuple(r) for r in tables_equal(left, right).collect()] == [(False, None, None, False)]
    assert [tuple(r) for r in tables_equal(left, swapped).collect()] == [(False, None, None, False)]


def test_nullability_is_ignored_unless_asked(spark):
    left = spark.createDataFrame([(1,)], "k int not null")
    right = spark.createDataFrame([(1,)], "k int")
    assert tables_equal(left, right).collect()[0].equal
    assert not tables_equal(left, right, check_nullable=True).collect()[0].schema_equal


def test_maps_are_compared_by_entries(spark):
    left = spark.sql("SELECT map('a', 1, 'b', 2) AS m")
    right = spark.sql("SELECT map('b', 2, 'a', 1) AS m")
    assert tables_equal(left, right).collect()[0].equal
