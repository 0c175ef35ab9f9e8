"""Select loan applications and join them to the clickstream as of the application date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanmart.operators.asof import asof_join
from loanmart.operators.rows import get_max_row_per_key
from loanmart.operators.skew import HotKeys, find_hot_keys
from loanmart.schemas import APPLICATION_KEY, CLICKSTREAM, LOAN_MONTH_KEY

# Sort order for ranking an application's candidate matches; the measures break remaining ties.
MATCH_ORDER_COLUMNS = ["clickstream_snapshot_date", "customer_id"]


def select_applications(loans: DataFrame) -> DataFrame:
    """Select the loan, customer and date of each row at month on book 0. That date is the feature cutoff."""
    return loans.filter("mob = 0").select(*APPLICATION_KEY)


def find_hot_customers(df: DataFrame) -> HotKeys:
    """Find the customers, such as brokers, with too many rows in ``df`` for a single task."""
    return find_hot_keys(df, ["customer_id"])


def with_latest_clickstream(
    applications: DataFrame, clickstream: DataFrame, busy: HotKeys
) -> DataFrame:
    """Join each application to its customer's latest clickstream row on or before the application date.

    ``busy`` holds the hot keys of ``applications``, as returned by :func:`find_hot_customers`.
    """
    versions = clickstream.select(*CLICKSTREAM.schema)
    return asof_join(
        applications,
        versions,
        "customer_id",
        "snapshot_date",
        "clickstream_snapshot_date",
        busy,
    )


def align_clickstream(
    applications: DataFrame, clickstream: DataFrame, busy: HotKeys
) -> DataFrame:
    """Apply :func:`with_latest_clickstream` and deduplicate to one row per loan and application date.

    If a loan is reported under multiple customers, the one with the most recent clickstream is
    kept. Ties are broken by the highest customer id, so the result is deterministic.
    """
    return get_max_row_per_key(
        with_latest_clickstream(applications, clickstream, busy),
        LOAN_MONTH_KEY,
        MATCH_ORDER_COLUMNS,
    )
