"""Point-in-time features from customer and loan history, with no leakage from future months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanmart.functions.dates import month_index, calendar_months_between
from loanmart.functions.numbers import safe_divide
from loanmart.operators.applications import find_hot_customers
from loanmart.operators.asof import asof_join, asof_aggregate
from loanmart.operators.rows import union_all
from loanmart.operators.skew import salted_join
from loanmart.schemas import (
    APPLICATION_KEY,
    CUSTOMER_MONTH_KEY,
    LOAN_MONTH_KEY,
    MEASURES,
)

# Also used, in this order, as tie-breakers between financial records with the same date.
_AFFORDABILITY_COLUMNS = [
    "annual_income",
    "monthly_inhand_salary",
    "outstanding_debt",
    "total_emi_per_month",
]


def join_latest_financials(applications: DataFrame, financials: DataFrame) -> DataFrame:
    """As-of join applications to the customer's latest financials, however old, and add staleness in months."""
    snapshots = financials.select(*CUSTOMER_MONTH_KEY, *_AFFORDABILITY_COLUMNS)
    hot_keys = find_hot_customers(applications)
    joined = asof_join(
        applications.distinct(),
        snapshots,
        "customer_id",
        "snapshot_date",
        "financials_date",
        hot_keys,
    )
    months_stale = calendar_months_between("financials_date", "snapshot_date").alias(
        "months_stale"
    )
    return joined.select(
        *APPLICATION_KEY, "financials_date", months_stale, *_AFFORDABILITY_COLUMNS
    )


def join_trailing_clickstream(
    applications: DataFrame, clickstream: DataFrame, window_months: int = 6
) -> DataFrame:
    """Join each application to its customer's clickstream means over the trailing ``window_months``.

    The window includes the application month. Clicks are pre-aggregated to one row per customer and month,
    which bounds the window size regardless of click or loan volume and avoids a many-to-many join.
    """
    if window_months < 1:
        raise ValueError("The window must span at least one month")
    clicks = clickstream.select(*CUSTOMER_MONTH_KEY, *MEASURES, F.lit(1).alias("click"))
    events = union_all([clicks, applications.select(*CUSTOMER_MONTH_KEY)]).filter(
        "customer_id IS NOT NULL"
    )
    monthly_totals = events.groupBy(*CUSTOMER_MONTH_KEY).agg(
        F.expr("bool_or(click IS NULL) AS applied"),
        *(
            F.expr(f"{agg_fn}({name}) AS {agg_fn}_{name}")
            for name in ["click", *MEASURES]
            for agg_fn in ("sum", "count")
        ),
    )
    trailing_window = (
        Window.partitionBy("customer_id")
        .orderBy("_month")
        .rangeBetween(1 - window_months, 0)
    )
    means = {
        f"mean_{name}": F.try_divide(
            F.sum(f"sum_{name}").over(trailing_window),
            F.sum(f"count_{name}").over(trailing_window),
        )
        for name in MEASURES
    }
    trailing_stats = (
        monthly_totals.withColumn("_month", month_index("snapshot_date"))
        .select(
            *CUSTOMER_MONTH_KEY,
            "applied",
            F.sum("count_click").over(trailing_window).alias("click_rows"),
            F.count("sum_click").over(trailing_window).cast("int").alias("months_seen"),
            *(mean.alias(name) for name, mean in means.items()),
        )
        .filter("applied")
    )
    hot_keys = find_hot_customers(applications)
    joined = salted_join(
        applications.distinct(),
        trailing_stats,
        CUSTOMER_MONTH_KEY,
        "left",
        hot_keys,
        ["loan_id"],
    )
    return joined.select(*APPLICATION_KEY, "click_rows", "months_seen", *means).fillna(
        0, ["click_rows", "months_seen"]
    )


def join_borrowing_history(
    applications: DataFrame, loan_months: DataFrame, dpd_threshold: int
) -> DataFrame:
    """Join each application to its customer's loans, defaults and balances before the application month.

    Each loan is counted in the month it first appears and the month it first defaults, so distinct
    counts can be computed as running sums over one row per customer and month.
    """
    snapshot_date = F.col("snapshot_date")
    loan_window = Window.partitionBy("loan_id", "customer_id")
    first_event_flags = {
        "appears": snapshot_date == F.min(snapshot_date).over(loan_window),
        "defaults": snapshot_date
        == F.min(F.when(F.col("dpd") >= dpd_threshold, snapshot_date)).over(
            loan_window
        ),
    }
    # Lag by one month: a snapshot only becomes available to applications in the following month.
    lagged = loan_months.withColumns(first_event_flags).withColumn(
        "snapshot_date", F.add_months(snapshot_date, 1)
    )
    history = lagged.groupBy(*CUSTOMER_MONTH_KEY).agg(
        F.count_if("appears").alias("new_loans"),
        F.count_if("defaults").alias("new_defaults"),
        F.max("dpd").alias("worst_dpd"),
        F.expr(
            "struct(snapshot_date AS known_on, sum(balance) AS balance, sum(overdue_amt) AS overdue) AS book"
        ),
    )
    aggregations = {
        "prior_loans": F.sum("new_loans"),
        "prior_defaulted_loans": F.sum("new_defaults"),
        "worst_prior_dpd": F.max("worst_dpd"),
        "book": F.last("book", ignorenulls=True),
    }
    hot_keys = find_hot_customers(applications)
    prior_stats = asof_aggregate(
        applications.distinct(),
        history,
        "customer_id",
        "snapshot_date",
        aggregations,
        hot_keys,
    )
    last_month_columns = {
        f"last_month_{name}": F.expr(
            f"if(book.known_on = snapshot_date, book.{name}, 0D)"
        )
        for name in ("balance", "overdue")
    }
    return (
        prior_stats.withColumns(last_month_columns)
        .drop("book")
        .fillna(0, ["prior_loans", "prior_defaulted_loans"])
    )


def build_occupation_history(attributes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's lowercased occupation.

    Each row is valid from ``valid_from`` (inclusive) to ``valid_until`` (exclusive, null for the current
    row). Blank occupations are ignored. If a month has several values, the lexicographic maximum is used.
    """
    valid_attributes = attributes.filter("customer_id IS NOT NULL AND occupation <> ''")
    monthly_occupations = valid_attributes.groupBy(*CUSTOMER_MONTH_KEY).agg(
        F.max(F.lower("occupation")).alias("occupation")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    with_previous = monthly_occupations.withColumn(
        "previous", F.lag("occupation").over(customer_window)
    )
    return with_previous.filter("occupation IS DISTINCT FROM previous").select(
        "customer_id",
        "occupation",
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(customer_window).alias("valid_until"),
    )


def with_repayment_behaviour(loan_months: DataFrame) -> DataFrame:
    """Add repayment features over the current and previous two calendar months, plus months since last overdue."""
    loan_window = Window.partitionBy("loan_id").orderBy("_month")
    trailing_window = loan_window.rangeBetween(-2, 0)
    last_overdue_month = F.max(F.when(F.col("overdue_amt") > 0, F.col("_month"))).over(
        loan_window
    )
    feature_columns = {
        "months_seen_3m": F.count("*").over(trailing_window).cast("int"),
        "max_dpd_3m": F.max("dpd").over(trailing_window),
        "paid_ratio_3m": safe_divide(
            F.sum("paid_amt").over(trailing_window),
            F.sum("due_amt").over(trailing_window),
        ),
        "months_since_overdue": F.col("_month") - last_overdue_month,
    }
    return (
        loan_months.withColumn("_month", month_index("snapshot_date"))
        .withColumns(feature_columns)
        .drop("_month")
    )


def compute_repayment_behaviour(loan_months: DataFrame) -> DataFrame:
    """Return only the loan-month key and the features added by :func:`with_repayment_behaviour`."""
    return with_repayment_behaviour(loan_months).drop(
        *(name for name in loan_months.columns if name not in LOAN_MONTH_KEY)
    )
