"""Test that hot keys are detected and salted, and that salting does not change results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanmart.definitions import build_sql_definition
from loanmart.operators import skew
from loanmart.operators.asof import asof_join
from loanmart.registry import QUERIES
from loanmart.session import configured
from tests.support import assert_matches_sql, assert_rows, run_cases

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}

SALTING_QUERIES = [
    "model_dataset",
    "late_clickstream_refresh",
    "loan_upsert",
    "roll_rates",
    "csv_file_validation",
    "linked_identities",
    "cross_default_labels",
    "application_financials_asof",
    "clickstream_trailing_features",
    "prior_loan_features",
    "stream_feature_store",
]


def make_skewed_df(spark, num_rows: int):
    """Create a DataFrame where a third of the rows share the key "broker" and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 'broker' WHEN id % 6 <> 1 THEN string(id) END AS key"
    )
    return spark.range(0, num_rows, numPartitions=16).selectExpr("id", key_expr)


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_salted_join_reduces_partition_skew(spark):
    with configured(spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": 16}):
        df = make_skewed_df(spark, 300_000)
        hot_keys = skew.find_hot_keys(df, ["key"])
        lookup = df.groupBy("key").agg(F.min("id").alias("first"))

        def measure_skew(keys_to_salt):
            joined = skew.salted_join(df, lookup, ["key"], "left", keys_to_salt, ["id"])
            return largest_task_share(joined.filter("first IS NULL OR first <= id"))

        assert set(hot_keys.parts) == {"broker", ""}
        assert measure_skew(skew.NO_HOT_KEYS) > 1 / 3
        assert measure_skew(hot_keys) < 1 / 8


def test_salting_distributes_duplicate_rows_across_partitions(spark):
    with configured(spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": 16}):
        keys_df = make_skewed_df(spark, 300_000).select("key").dropna()
        joined = skew.salted_join_skewed_right(
            keys_df.distinct(),
            keys_df,
            ["key"],
            "left",
            skew.find_hot_keys(keys_df, ["key"]),
        )
        assert largest_task_share(joined) < 1 / 5


def test_asof_join_distributes_key_skewed_on_both_sides(spark):
    with configured(spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": 16}):
        events = make_skewed_df(spark, 300_000).withColumn("month", F.expr("id % 25"))
        versions = events.withColumnRenamed("id", "version")
        joined = asof_join(
            events,
            versions,
            "key",
            "month",
            "matched",
            skew.find_hot_keys(events, ["key"]),
        )
        valid_df = joined.filter(
            "if(key = 'broker', version >= 300000 - 75, key IS NULL OR version = id)"
        )
        assert valid_df.count() == 300_000
        assert largest_task_share(valid_df) < 1 / 8


def test_does_not_repartition_by_skewed_key(spark):
    with configured(spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": 16}):
        assert (
            largest_task_share(
                skew.repartition_unless_skewed(make_skewed_df(spark, 300_000), "key")
            )
            < 1 / 8
        )


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not skew.find_hot_keys(
        spark.range(300_000).selectExpr("string(id % 100) AS key"), ["key"]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_joins_match_unsalted_joins(spark, how):
    left = make_skewed_df(spark, 60)
    right = make_skewed_df(spark, 12).withColumnRenamed("id", "other")
    hot_keys = skew.HotKeys(["key"], {"broker": 7})
    expected = left.join(right, "key", how).collect()
    assert_rows(skew.salted_join(left, right, ["key"], how, hot_keys, ["id"]), expected)
    if how != "left_anti":
        assert_rows(
            skew.salted_join_skewed_right(left, right, ["key"], how, hot_keys), expected
        )


@pytest.fixture(scope="module")
def salted_runs(spark, request, dirty_dir):
    """Run the query checks with skew thresholds lowered so that frequent keys in the small tables count as hot."""

    def check_query(name):
        assert_matches_sql(
            QUERIES[name](spark, dirty_dir), dirty_dir, build_sql_definition(name)
        )

    with pytest.MonkeyPatch.context() as patch, configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        patch.setattr(skew, "SMALLEST_SKEWED_BYTES", 0)
        patch.setattr(skew, "_SAMPLE_FRACTION", 1.0)
        patch.setattr(skew, "_LEAST_SAMPLED_ROWS", 2)
        patch.setattr(skew, "_PARTS_PER_SHUFFLE_PARTITION", 150)
        return run_cases(spark, request, check_query)
