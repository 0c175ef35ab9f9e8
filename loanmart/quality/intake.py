"""Audits of the raw feeds: volumes, customer distribution, conversion failures and rejected rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanmart.functions.dates import month_sequence, parse_date
from loanmart.functions.numbers import safe_divide
from loanmart.operators.bronze import get_rejected_rows
from loanmart.operators.rows import union_all
from loanmart.operators.silver import enforce_types
from loanmart.parallel import run_in_parallel
from loanmart.schemas import FEEDS, Feed, numeric_columns
from loanmart.settings import Settings
from loanmart.sources.feeds import Feeds
from loanmart.sources.scratch import create_local_df
from loanmart.sources.tables import UnpartitionedTable

# 2**14 registers give a standard error of about 0.8%.
_SKETCH_PRECISION = 14


def _union_feeds(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias("feed"), *columns) for name, df in tables.items()
    )


def build_conversion_report(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Report the missing, failed and converted value counts and the min and max of each numeric column."""
    columns = numeric_columns(feed.schema)
    flagged_df = raw_df.selectExpr(
        *columns, *(f"{name} <> '' AS {name}_given" for name in columns)
    )
    summary_exprs = [f"""struct(
            '{feed.name}' AS feed,
            '{name}' AS column_name,
            '{feed.schema[name]}' AS target_type,
            count(*) - count_if({name}_given) AS missing_count,
            count_if({name}_given) - count({name}) AS failed_count,
            count({name}) AS converted_count,
            double(min({name})) AS min_value,
            double(max({name})) AS max_value
        )""" for name in columns]
    summary_df = enforce_types(flagged_df, feed.schema).selectExpr(
        f"array({', '.join(summary_exprs)}) AS columns"
    )
    return summary_df.select(F.inline("columns"))


def plan_backfill_requests(
    requests_df: DataFrame, feeds: Feeds, settings: Settings
) -> DataFrame:
    """Expand each backfill request into months, capped at its feed's end date, with raw row counts."""
    end_date_exprs = [
        F.when(F.col("feed") == name, settings.end(name)) for name in FEEDS
    ]
    months_df = (
        requests_df.withColumn("feed_end", F.coalesce(*end_date_exprs))
        .dropna(subset=["end_date", "feed_end"])
        .withColumn("last_date", F.least("end_date", "feed_end"))
        .select(
            "request_id",
            "feed",
            F.explode(month_sequence("start_date", "last_date")).alias("snapshot_date"),
        )
    )
    # Group by the raw date string first so that only a few distinct values need parsing.
    counts_by_feed = {
        name: feeds.read(feed)
        .groupBy("snapshot_date")
        .count()
        .withColumn("snapshot_date", parse_date("snapshot_date", feed.date_format))
        for name, feed in FEEDS.items()
    }
    by_snapshot = _union_feeds(counts_by_feed, "snapshot_date", "count").groupBy(
        "feed", "snapshot_date"
    )
    joined_df = months_df.join(
        by_snapshot.agg(F.sum("count").alias("feed_rows")),
        ["feed", "snapshot_date"],
        "left",
    )
    return joined_df.select(
        "request_id",
        "feed",
        "snapshot_date",
        F.zeroifnull("feed_rows").alias("feed_rows"),
    )


def compute_monthly_volumes(
    bronze_tables: Mapping[str, DataFrame], settings: Settings
) -> DataFrame:
    """Count bronze rows per feed and month, including empty months, and compare with the previous month."""
    counts_df = (
        _union_feeds(bronze_tables, "snapshot_date")
        .groupBy("feed", "snapshot_date")
        .count()
    )
    feed_months = [
        (name, month) for name in bronze_tables for month in settings.months(name)
    ]
    calendar_df = create_local_df(
        counts_df.sparkSession, feed_months, {"feed": "STRING", "snapshot_date": "DATE"}
    )
    return (
        calendar_df.join(counts_df, ["feed", "snapshot_date"], "left")
        .select("feed", "snapshot_date", F.zeroifnull("count").alias("row_count"))
        .withColumn(
            "previous_count",
            F.lag("row_count").over(
                Window.partitionBy("feed").orderBy("snapshot_date")
            ),
        )
        .withColumn("change_ratio", safe_divide("row_count", "previous_count"))
    )


def quarantine_rejects(
    spark: SparkSession,
    raw_dfs: Mapping[str, DataFrame],
    settings: Settings,
    folder: str,
) -> DataFrame:
    """Write rejected rows in full to ``folder/<feed>`` and return their keys with the rejection reason."""

    def quarantine_feed(feed: Feed) -> DataFrame:
        table = UnpartitionedTable(
            spark, f"{folder}/{feed.name}", {**feed.raw_schema, "reason": "STRING"}
        )
        table.replace(
            get_rejected_rows(raw_dfs[feed.name], feed, settings).hint("rebalance")
        )
        return table.read().withColumn("feed", F.lit(feed.name))

    rejected_df = union_all(run_in_parallel(spark, quarantine_feed, FEEDS.values()))
    return rejected_df.selectExpr(
        "feed", "loan_id", "customer_id", "snapshot_date AS raw_date", "reason"
    )


def estimate_distinct_customers(bronze_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and estimate distinct customers per feed and month, with all subtotals.

    One HyperLogLog sketch is built per feed and month, and the subtotals merge those sketches.
    """
    customers_df = _union_feeds(bronze_tables, "snapshot_date", "customer_id").filter(
        "customer_id IS NOT NULL"
    )
    sketches_df = customers_df.groupBy("feed", "snapshot_date").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("customer_id", _SKETCH_PRECISION).alias("sketch"),
    )
    totals_df = sketches_df.cube("feed", "snapshot_date").agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
    )
    return totals_df.fillna({"feed": "all"})


def find_heavy_hitter_customers(
    raw_df: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find customers that account for at least ``min_share`` of the rows with a non-null customer id.

    A frequent-items sketch yields at most ``2 / min_share`` candidates and a second scan counts only
    those, so the ids of all other customers are never shuffled.
    """
    ids_df = raw_df.select("customer_id").dropna()
    candidates = ids_df.freqItems(["customer_id"], min_share / 2).first()[0]
    customer_id = F.col("customer_id")
    counts_df = ids_df.groupBy(
        F.when(customer_id.isin(candidates), customer_id).alias("customer_id")
    ).count()
    with_total_df = counts_df.selectExpr(
        "customer_id", "count AS approx_rows", "sum(count) OVER () AS total_rows"
    )
    return with_total_df.filter(
        customer_id.isNotNull()
        & (safe_divide("approx_rows", "total_rows") >= min_share)
    )
