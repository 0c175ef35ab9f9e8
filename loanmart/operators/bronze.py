"""Bronze layer: raw feeds split into monthly snapshots, otherwise kept as received."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.functions.cleaning import null_if_empty
from loanmart.functions.dates import convert_date, matches_any_date, parse_date
from loanmart.schemas import Feed
from loanmart.settings import Settings


def filter_snapshots(
    raw_df: DataFrame, feed: Feed, months: Sequence[date]
) -> DataFrame:
    """Return the feed rows dated exactly on one of ``months``. Dates are not truncated to the month start.

    Converts ``snapshot_date`` to a date and empty strings to null. All other values are unchanged.
    """
    columns = {name: null_if_empty(name) for name in feed.schema}
    columns["snapshot_date"] = convert_date("snapshot_date", feed.date_format)
    return raw_df.filter(
        matches_any_date("snapshot_date", feed.date_format, months)
    ).withColumns(columns)


def collect_snapshot_months(snapshots: DataFrame) -> list[date]:
    """Collect the sorted distinct months. The input must already be filtered to a calendar to bound the result."""
    return sorted(
        month for (month,) in snapshots.select("snapshot_date").distinct().collect()
    )


def get_rejected_rows(raw_df: DataFrame, feed: Feed, settings: Settings) -> DataFrame:
    """Return the feed rows that match no snapshot, unchanged except for an added ``reason`` column."""
    is_accepted = matches_any_date(
        "snapshot_date", feed.date_format, settings.months(feed.name)
    )
    parsed_date = parse_date("snapshot_date", feed.date_format)
    reason = (
        F.when(F.isnull(null_if_empty("snapshot_date")), "missing_date")
        .when(F.isnull(parsed_date), "unreadable_date")
        .when(F.dayofmonth(parsed_date) != 1, "not_month_start")
        .when(parsed_date < settings.start, "before_window")
        .otherwise("after_window")
    )
    return raw_df.filter(~F.coalesce(is_accepted, F.lit(False))).withColumn(
        "reason", reason
    )
