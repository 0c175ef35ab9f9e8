"""Look up mart data for a batch of applicants, at a cost that scales with the batch size."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.plans.mart import Mart
from loanmart.schemas import CUSTOMER_MONTH_KEY

_MAX_PUSHDOWN_CUSTOMERS = 1000
_MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_BROADCAST_ROW = 64


class Applicants:
    """Lookups scoped to the customers and months in a batch of stored applications.

    Small batches push customer ids down to the scan for file skipping. Larger batches broadcast the ids if
    their measured size allows, to avoid shuffling other customers' rows. Results are the same either way.
    """

    def __init__(self, mart: Mart, applications: DataFrame):
        self._mart = mart
        self._ids = applications.select("customer_id").dropna()
        id_bytes = F.zeroifnull(
            F.sum(F.octet_length("customer_id") + _BYTES_PER_BROADCAST_ROW)
        )
        self._months, row_count, size_bytes = applications.agg(
            F.collect_set("snapshot_date"), F.count("*"), id_bytes
        ).first()
        self._fits_broadcast = size_bytes <= _MAX_BROADCAST_BYTES
        self._named: list[tuple[str, date]] | None = None
        if self._fits_broadcast and row_count <= _MAX_PUSHDOWN_CUSTOMERS:
            self._named = applications.select(*CUSTOMER_MONTH_KEY).dropna().collect()

    def same_month(self, table_name: str) -> DataFrame:
        """Read the applicants' rows from a customer table for the application months; may include other customers."""
        return self._narrowed(self._mart.read(table_name, self._months))

    def clickstream(self) -> DataFrame:
        """Return clickstream that includes the latest row on or before each application, with no lookback limit.

        For small batches, search ids from the latest month backwards, doubling the window each time and retrying
        only unmatched applications. Full rows are then read from the matching months only.
        """
        table_name = "silver_clickstream"
        end_month = max(self._months, default=date.min)
        if self._named is None or not self._mart.stores(table_name):
            return self._narrowed(self._mart.history(table_name, end_month))
        table = self._mart.table(table_name)
        months = [
            month for month in self._mart.built_months(table_name) if month <= end_month
        ]
        matches, window_size = {}, 1
        while months and (unmatched_keys := set(self._named) - set(matches)):
            candidates_df = table.look_up(
                _get_customer_ids(unmatched_keys), months[-window_size:]
            )
            dates_by_customer = dict(
                candidates_df.groupBy("customer_id")
                .agg(F.collect_set("snapshot_date"))
                .collect()
            )
            for customer_id, application_date in unmatched_keys:
                if eligible_dates := [
                    day
                    for day in dates_by_customer.get(customer_id, ())
                    if day <= application_date
                ]:
                    matches[customer_id, application_date] = max(eligible_dates)
            months = months[:-window_size]
            window_size = 2 * window_size
        is_match = F.concat_ws(" ", *CUSTOMER_MONTH_KEY).isin(
            [f"{customer_id} {day}" for (customer_id, _), day in matches.items()]
        )
        return table.look_up(_get_customer_ids(matches), set(matches.values())).filter(
            is_match
        )

    def _narrowed(self, df: DataFrame) -> DataFrame:
        if self._named is not None:
            return df.filter(F.col("customer_id").isin(_get_customer_ids(self._named)))
        return (
            df.join(F.broadcast(self._ids), "customer_id", "left_semi")
            if self._fits_broadcast
            else df
        )


def _get_customer_ids(application_keys: Iterable[tuple[str, date]]) -> list[str]:
    return sorted({customer_id for customer_id, _ in application_keys})
