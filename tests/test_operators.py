import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from cinefold.folders import materialize
from cinefold.operators.combine import semi_join, anti_join
from cinefold.operators.keyed import latest_per_key, top_per_key
from cinefold.operators.nest import collect_sorted_arrays
from cinefold.operators.ordered import (
    OrderedGroups,
    max_before,
    min_after,
    sum_before,
    with_position,
)
from cinefold.operators.sizing import HOT_KEY_ROWS, SMALL_TABLE_BYTES
from cinefold.operators.sketches import approx_distinct_counts, approx_frequent_values
from cinefold.operators.skew import find_hot_keys, join_many_to_many, lookup_join
from tests.catalogues import create_df
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def rows(strained):
    """Skewed ``(key, at, value)`` rows with unique ``at``; about 50% of keys are 0, 10% null."""
    rng = random.Random(1)
    keys = [*range(1, 40), *50 * [0], *10 * [None]]
    data = [(rng.choice(keys), i, rng.choice([None, *range(9)])) for i in range(600)]
    return materialize(create_df(strained, data, "key int, at int, value int"))


@pytest.fixture(scope="module")
def per_key(strained):
    names = [(key, f"name {key}") for key in [None, *range(0, 50, 2)]]
    return materialize(create_df(strained, names, "key int, name string"))


def max_partition_fraction(df):
    sizes = [
        size for _, size in df.select(spark_partition_id()).groupBy(1).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(rows, per_key, how):
    assert len(find_hot_keys(rows, "key")) >= 2
    assert_same_rows(
        lookup_join(rows, per_key, "key", how), rows.join(per_key, "key", how)
    )


def test_salted_join_with_hot_keys_on_both_sides(rows):
    right_df = rows.where("at < 60").toDF("key", "other_at", "other_value")
    joined_df = join_many_to_many(
        rows, right_df, "key", *(find_hot_keys(df, "key") for df in (rows, right_df))
    )
    assert_same_rows(joined_df, rows.join(right_df, "key"))


def test_semi_and_anti_joins_are_null_safe(rows, per_key):
    hot_keys = find_hot_keys(rows, "key")
    has_match = col("key").isNull() | (col("key") % 2 == 0)
    assert_same_rows(semi_join(rows, per_key, ["key"], hot_keys), rows.where(has_match))
    assert_same_rows(
        anti_join(rows, per_key, ["key"], hot_keys), rows.where(~has_match)
    )


def test_lookup_join_spreads_identical_hot_key_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(SMALL_TABLE_BYTES, "0")
    session.conf.set(HOT_KEY_ROWS, "1000")
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("id")
    skewed_df = session.range(90_000, numPartitions=32).select(key)
    lookup_df = session.range(90_000)

    assert len(find_hot_keys(skewed_df, "id")) == 1
    assert max_partition_fraction(skewed_df.join(lookup_df, "id")) > 1 / 3
    assert max_partition_fraction(lookup_join(skewed_df, lookup_df, "id")) < 1 / 10


def test_latest_per_key_preserves_nulls_in_latest_row(rows):
    is_latest = col("at") == F.max("at").over(Window.partitionBy("key"))
    expected_df = rows.withColumn("last", is_latest).where("last").drop("last")
    assert_same_rows(latest_per_key(rows, ["key"], ["at"]), expected_df)


def test_top_per_key_applies_limit_before_shuffle(rows):
    top_df = top_per_key(rows, ["key"], [desc("at")], 3)
    latest = sorted((row.at for row in rows.collect() if row.key == 0), reverse=True)
    assert [
        row.at for row in top_df.where("key = 0").orderBy("position").collect()
    ] == latest[:3]
    assert (
        "row_number(), 3, Partial"
        in top_df._jdf.queryExecution().executedPlan().toString()
    )


def test_collect_sorted_arrays_returns_all_distinct_values_in_order(rows):
    expected = {}
    for row in rows.collect():
        expected.setdefault(row.key, set()).add(row.at)
    hot_keys = find_hot_keys(rows, "key")
    nested_df = collect_sorted_arrays(
        rows.union(rows), key="key", hot=hot_keys, salt_by="at", times=col("at")
    )
    assert dict(nested_df.collect()) == {
        key: sorted(times) for key, times in expected.items()
    }


def test_running_aggregates_match_window_functions(rows):
    keyed_df = rows.dropna(subset="key")
    value = col("value")
    groups = OrderedGroups.of(keyed_df, ["key"], ["at"])
    assert groups.blocks.where("key = 0").select("ordered_block").distinct().count() > 1
    aggregated = groups.with_running(
        sum=sum_before(value),
        max=max_before(struct("value", "at")),
        min=min_after(value),
    )
    window = Window.partitionBy("key").orderBy("at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = keyed_df.select(
        "*",
        zeroifnull(F.sum(value).over(preceding_window)).alias("sum"),
        F.max(struct("value", "at")).over(preceding_window).alias("max"),
        F.min(value).over(following_window).alias("min"),
    )
    assert_same_rows(aggregated.rows, expected_df)


def test_positions_have_no_gaps(rows):
    numbered = with_position(rows, [], ["at"]).collect()
    assert sorted((row.at, row.position) for row in numbered) == [
        (n, n + 1) for n in range(600)
    ]


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    value = when(col("id") % 50 == 0, "often").when(col("id") % 250 == 1, "seldom")
    df = spark.range(200_000, numPartitions=5).select(
        lit("all").alias("key"),
        value.otherwise(col("id").cast("string")).alias("value"),
    )
    counts = Counter(row.value for row in df.collect())

    (frequent,) = approx_frequent_values(df, "value", share=0.0075).collect()
    assert (frequent.value, frequent.total) == ("often", 200_000)
    assert frequent.estimate == pytest.approx(counts["often"], abs=0.0015 * 200_000)
    assert approx_distinct_counts(df, "key", "value").first().estimate == pytest.approx(
        len(counts), 0.03
    )
