"""Test the physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from loanmart import Mart
from loanmart.operators.applications import align_clickstream
from loanmart.operators.skew import HotKeys
from loanmart.registry import QUERIES
from loanmart.schemas import FEEDS
from loanmart.session import configured
from tests.support import get_query_plan

_MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def views(spark, dirty_dir):
    """Yield a mart of unmaterialised views with automatic broadcast joins disabled."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield Mart.open(spark, dirty_dir)


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize("feed", FEEDS)
def test_cleaning_uses_single_codegen_stage_with_date_filter_pushdown(views, feed):
    silver = views.read(f"silver_{feed}")
    assert set(get_plan_operators(get_query_plan(silver))) == {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    }
    assert "PushedFilters: [In(snapshot_date" in get_query_plan(silver)
    (max_method_bytes,) = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(silver, "codegen")
    )
    assert int(max_method_bytes) < _MAX_JIT_METHOD_BYTES


def test_clickstream_lookup_avoids_joins_and_shuffles_history_once(views):
    operators = get_plan_operators(
        get_query_plan(views.read("application_clickstream"))
    )
    assert not [op for op in operators if "Join" in op]
    assert operators[: operators.index("Window")].count("Exchange") == 1


def test_salted_lookup_pushes_down_hot_key_filter_and_avoids_joins(stored_mart):
    hot_keys = HotKeys(["customer_id"], {"C1": 4, "C2": 2})
    plan = get_query_plan(
        align_clickstream(
            stored_mart.applications(), stored_mart.read("silver_clickstream"), hot_keys
        )
    )
    assert len(re.findall(r"PushedFilters: .*In\(customer_id, \[C1,C2\]", plan)) == 2
    assert re.search(r"hashpartitioning\(customer_id#\d+, _part#", plan)
    assert not [op for op in get_plan_operators(plan) if "Join" in op]


def test_trailing_clickstream_is_aggregated_before_joining_applications(spark, views):
    operators = get_plan_operators(
        get_query_plan(
            QUERIES["clickstream_trailing_features"](spark, views.feeds.folder)
        )
    )
    (join_index,) = (i for i, op in enumerate(operators) if "Join" in op)
    assert operators.index("Union") < operators.index("Window") < join_index


@pytest.mark.parametrize(
    "name", ["ledger_reconciliation", "delinquency_spells", "loan_history_gaps"]
)
def test_loan_history_queries_shuffle_once(spark, views, name):
    assert (
        get_plan_operators(
            get_query_plan(QUERIES[name](spark, views.feeds.folder))
        ).count("Exchange")
        == 1
    )


def test_both_customer_joins_share_one_shuffle_of_the_applications(views, stored_mart):
    inputs = ["application_clickstream", "silver_attributes", "silver_financials"]
    plan = get_query_plan(
        Mart(views.feeds, stored_mart.root, stored=inputs).read("feature_store")
    )
    assert get_plan_operators(plan).count("Exchange") == len(inputs)


def test_reports_prune_unused_columns(spark, views):
    def get_columns_read_by(name):
        return get_scanned_columns(
            get_query_plan(QUERIES[name](spark, views.feeds.folder))
        )

    assert get_columns_read_by("loan_history_gaps") == {"loan_id", "snapshot_date"}
    assert not get_columns_read_by("default_rate_by_segment") & {
        "fe_1",
        "annual_income",
        "balance",
    }
    assert not get_columns_read_by("feature_profile") & {"name", "ssn", "type_of_loan"}


def test_as_of_report_prunes_later_partitions(spark, stored_mart):
    status = QUERIES["latest_loan_status"](spark, stored_mart.root, date(2023, 2, 1))
    assert {re.search(r"=([\d-]+)/", path)[1] for path in status.inputFiles()} == {
        "2023-01-01",
        "2023-02-01",
    }


def test_top_n_applies_partial_limit_before_shuffle(spark, views):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_query_plan(QUERIES["top_exposures"](spark, views.feeds.folder)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "default_rate_by_segment",
        "loan_type_default_rates",
        "feature_coverage",
        "prior_loan_features",
        "clickstream_trailing_features",
        "dpd_from_payments",
        "csv_type_inference",
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, views, name
):
    plan = get_query_plan(QUERIES[name](spark, views.feeds.folder))
    assert not [
        op
        for op in get_plan_operators(plan)
        if re.search("Broadcast|Cartesian|Python", op)
    ]
