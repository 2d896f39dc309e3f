import pytest
from pyspark.sql.functions import count, spark_partition_id

from tests.support import create_df, collect_sorted_rows
from wardstar.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    HotKeys,
    join_salted,
    with_group_aggregates,
)


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with automatic broadcast joins and AQE skew handling disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(HOT_KEY_ROWS_SETTING, "200")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    keys = [7] * 60 + [None] * 30 + [8] * 30 + list(range(12))
    left = create_df(
        strained, "id bigint, key bigint", [*enumerate(keys), (0, 7), (None, 7)]
    )
    right = create_df(
        strained,
        "key int, label string",
        [(7, "a"), (7, "b"), (3, "c"), (None, "d"), (99, "e")],
    )
    hot_keys = HotKeys.of(left, "key")
    assert len(hot_keys.hashes) == 3
    salted_df = hot_keys.join(left, right, "id", how)
    unsalted_df = left.join(right, "key", how)
    assert salted_df.dtypes == unsalted_df.dtypes and collect_sorted_rows(
        salted_df
    ) == collect_sorted_rows(unsalted_df)


def test_hot_key_is_spread_across_partitions(unaided):
    def get_max_partition_size(joined_df):
        return max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )

    df = unaided.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    group_sizes_df = with_group_aggregates(df, "key", "id", count("*").alias("size"))
    assert collect_sorted_rows(group_sizes_df.groupBy("size").count()) == [
        (1, 6000),
        (3000, 3000),
    ]
    assert (
        get_max_partition_size(group_sizes_df)
        < 1500
        < 3000
        <= get_max_partition_size(df.join(df.select("key").distinct(), "key"))
    )


def test_keys_beyond_max_hot_keys_are_joined_unsalted(strained, monkeypatch):
    monkeypatch.setattr("wardstar.operators.skew.MAX_HOT_KEYS", 2)
    df = strained.range(200).selectExpr(
        "id", "struct(id % 5 AS number, string(null) AS name) AS key"
    )
    assert len(HotKeys.of(df, "key").hashes) == 2
    group_sizes_df = with_group_aggregates(df, "key", "id", count("*").alias("size"))
    assert collect_sorted_rows(group_sizes_df, "id", "size") == [
        (row_id, 40) for row_id in range(200)
    ]


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        join_salted(spark.range(0), spark.range(0), "id", "id", "full")
