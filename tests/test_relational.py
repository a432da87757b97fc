from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.operators import relational
from tests.building import make_df, collect_sorted_tuples


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(-500, 500), st.integers(0, 9), min_size=30, max_size=80)
)
def test_running_totals_accumulate_across_range_partitions(spark, amounts):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        ("small" if key % 5 == 0 else None, key, amount)
        for key, amount in amounts.items()
    ] + [("lone", 0, 1)]
    result = relational.with_running_totals(
        make_df(session, "g key n", rows), ["g"], ["key"], ["n"]
    )
    expected = [
        (
            g,
            key,
            n,
            sum(r[2] for r in rows if r[0] == g and r[1] <= key),
            sum(r[2] for r in rows if r[0] == g),
        )
        for g, key, n in rows
    ]
    assert collect_sorted_tuples(result) == sorted(expected, key=repr)


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    repeated = relational.repeat_rows(
        make_df(session, "key n", [("hot", 205), ("one", 1), ("none", 0)]),
        "n",
        chunk=10,
    )
    rows = repeated.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row.key for row in rows) == {"hot": 205, "one": 1}
    assert len({row.task for row in rows if row.key == "hot"}) > 1


def test_max_per_key_ranks_nulls_lowest(spark):
    df = make_df(spark, "key a b", [("k", 1, None), ("k", 1, -5), ("k", None, 9)])
    assert collect_sorted_tuples(relational.max_per_key(df, ["key"], ["a", "b"])) == [
        ("k", 1, -5)
    ]


def test_null_group_is_distinct_from_overall_total(spark):
    df = make_df(spark, "category n", [("a", 1), (None, 2)])
    result = relational.aggregate_with_overall(df, "category", [F.sum("n")])
    assert set(collect_sorted_tuples(result)) == {("a", 1), (None, 2), ("OVERALL", 3)}
