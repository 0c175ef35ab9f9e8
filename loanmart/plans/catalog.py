"""Catalog of the mart's twelve tables: their locations, dependencies and transformations."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart import schemas
from loanmart.operators import gold, silver
from loanmart.operators.applications import align_clickstream
from loanmart.operators.bronze import filter_snapshots
from loanmart.operators.corrections import upsert_by_key
from loanmart.operators.rows import union_all
from loanmart.operators.sieve import build_bloom_filter, split_by_bloom_filter
from loanmart.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FEEDS,
    FINANCIALS,
    LOAN_MONTH_KEY,
    LOANS,
    Feed,
    Schema,
)
from loanmart.sources.tables import Clustering

if TYPE_CHECKING:
    from loanmart.plans.mart import Mart


@dataclass(frozen=True)
class TableSpec:
    """Definition of a table that covers the months of the ``calendar`` feed, or is unpartitioned if that is None.

    ``feed`` is set if the table's rows map one-to-one to that feed's snapshot rows.
    """

    name: str
    folder: str
    schema: Schema
    calendar: str | None
    inputs: tuple[str, ...]
    derive: Callable[[Mart, list[date]], DataFrame]
    month_column: str = "snapshot_date"
    file_format: str = "parquet"
    feed: Feed | None = None
    clustering: Clustering | None = None


def _make_bronze_spec(feed: Feed) -> TableSpec:
    return TableSpec(
        name=f"bronze_{feed.name}",
        folder=f"bronze/{feed.name}",
        schema=feed.bronze_schema,
        calendar=feed.name,
        inputs=(),
        derive=lambda mart, months: filter_snapshots(
            mart.feed_rows(feed), feed, months
        ),
        file_format="csv",
        feed=feed,
    )


def _make_silver_spec(
    feed: Feed, schema: Schema, clean: Callable[[DataFrame], DataFrame]
) -> TableSpec:
    return TableSpec(
        name=f"silver_{feed.name}",
        folder=f"silver/{feed.name}",
        schema=schema,
        calendar=feed.name,
        inputs=(f"bronze_{feed.name}",),
        derive=lambda mart, months: clean(mart.read(f"bronze_{feed.name}", months)),
        feed=feed,
    )


def _derive_corrected_loans(mart: Mart, months: list[date]) -> DataFrame:
    loans = silver.clean_loans(mart.read("bronze_loans", months))
    if mart.root is None or not (
        corrected_months := mart.corrections().log().partitions()
        & set(map(str, months))
    ):
        return loans
    mart.corrections().recover()
    is_corrected = F.col("snapshot_date").isin(
        [month for month in months if str(month) in corrected_months]
    )
    merged_df = upsert_by_key(
        loans.filter(is_corrected),
        silver.clean_loans(mart.corrections().read(corrected_months)),
        LOAN_MONTH_KEY,
    )
    # Only the corrected months go through the join, so only they need to be rebalanced by month.
    return union_all(
        [loans.filter(~is_corrected), merged_df.hint("rebalance", "snapshot_date")]
    )


def _derive_application_clickstream(mart: Mart, months: list[date]) -> DataFrame:
    history = mart.history("silver_clickstream", until=max(months, default=date.min))
    applications = mart.applications(months)
    if months and min(months) > mart.settings.start:
        # Most of the history belongs to customers who did not apply in these months, so prune it before the shuffle.
        history, _ = split_by_bloom_filter(
            history, "customer_id", build_bloom_filter(applications, "customer_id")
        )
    return align_clickstream(applications, history, mart.busy_applicants(months))


def _derive_label_store(mart: Mart, months: list[date]) -> DataFrame:
    return gold.label_loans(mart.read("silver_loans", months), mart.settings.label)


def _derive_feature_store(mart: Mart, months: list[date]) -> DataFrame:
    input_dfs = (mart.read(name, months) for name in TABLES["feature_store"].inputs)
    return gold.assemble_features(*input_dfs, mart.busy_applicants(months))


def _derive_model_dataset(mart: Mart, _months: list[date]) -> DataFrame:
    return gold.attach_labels(
        mart.read("feature_store"), mart.read("label_store")
    ).drop("label_date")


_BY_LOAN = Clustering("loan_id")
_BY_CUSTOMER = Clustering("customer_id", searchable=True)

_SPECS = [
    *map(_make_bronze_spec, FEEDS.values()),
    replace(
        _make_silver_spec(LOANS, schemas.SILVER_LOANS_SCHEMA, silver.clean_loans),
        derive=_derive_corrected_loans,
        clustering=_BY_LOAN,
    ),
    _make_silver_spec(ATTRIBUTES, ATTRIBUTES.schema, silver.clean_attributes),
    _make_silver_spec(
        FINANCIALS, schemas.SILVER_FINANCIALS_SCHEMA, silver.clean_financials
    ),
    replace(
        _make_silver_spec(CLICKSTREAM, CLICKSTREAM.schema, silver.clean_clickstream),
        clustering=_BY_CUSTOMER,
    ),
    TableSpec(
        name="application_clickstream",
        folder="silver/application_clickstream",
        schema=schemas.APPLICATION_CLICKSTREAM_SCHEMA,
        calendar=ATTRIBUTES.name,
        inputs=("silver_loans", "silver_clickstream"),
        derive=_derive_application_clickstream,
        clustering=_BY_LOAN,
    ),
    TableSpec(
        name="label_store",
        folder="gold/label_store",
        schema=schemas.LABEL_STORE_SCHEMA,
        calendar=LOANS.name,
        inputs=("silver_loans",),
        derive=_derive_label_store,
        clustering=_BY_LOAN,
    ),
    TableSpec(
        name="feature_store",
        folder="gold/feature_store",
        schema=schemas.FEATURE_STORE_SCHEMA,
        calendar=ATTRIBUTES.name,
        inputs=("application_clickstream", "silver_attributes", "silver_financials"),
        derive=_derive_feature_store,
        month_column="feature_snapshot_date",
        clustering=_BY_LOAN,
    ),
    TableSpec(
        name="model_dataset",
        folder="gold/model_dataset",
        schema=schemas.MODEL_DATASET_SCHEMA,
        calendar=None,
        inputs=("feature_store", "label_store"),
        derive=_derive_model_dataset,
    ),
]

TABLES = {spec.name: spec for spec in _SPECS}
"""Table specs by name, in dependency order."""


def get_downstream_tables(name: str) -> list[str]:
    """Return the tables that depend on the given table, directly or transitively."""
    reachable_tables = [name]
    for spec in TABLES.values():
        if set(spec.inputs) & set(reachable_tables):
            reachable_tables.append(spec.name)
    return reachable_tables[1:]
