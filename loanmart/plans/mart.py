"""Credit-risk data mart, defined by its source feeds, storage location and settings."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.operators.applications import select_applications, find_hot_customers
from loanmart.operators.rows import union_all
from loanmart.operators.skew import HotKeys
from loanmart.plans.catalog import TABLES
from loanmart.schemas import LOANS, RECEIPT_SCHEMA, Feed
from loanmart.settings import STANDARD_SETTINGS, Settings
from loanmart.sources.feeds import Feeds
from loanmart.sources.folders import Folder, Journal
from loanmart.sources.scratch import materialise, new_scratch_folder
from loanmart.sources.tables import Clustering, PartitionedTable, UnpartitionedTable

logger = logging.getLogger(__name__)

RowCounts = dict[date | None, int]
"""Rows written per month. The unpartitioned training table uses the key None."""


def get_run_journal(spark: SparkSession, root: str) -> Journal:
    """Return the journal of runs started under a mart's root folder."""
    return Journal(spark, f"{root}/_runs")


@dataclass(frozen=True)
class Mart:
    """Reads and builds the mart's twelve tables.

    Tables listed in ``stored`` are persisted under ``root``, unless ``folders`` overrides their path. All
    other tables are views, derived from their inputs on read. A mart without a root persists nothing, which
    suits ad hoc queries. Scheduled jobs should use a stored mart so that the data is only cleaned once.

    When ``buckets`` is above one, the monthly partitions of tables used by corrections and lookups are
    hash-bucketed by loan or customer. Use about one bucket per 128 MB in a month of silver loans.
    """

    feeds: Feeds
    root: str | None = None
    settings: Settings = STANDARD_SETTINGS
    stored: Collection[str] = tuple(TABLES)
    folders: Mapping[str, str] = field(default_factory=dict)
    buckets: int = 1
    _busy_applicants: dict[tuple[date, ...], HotKeys] = field(
        default_factory=dict, init=False, compare=False
    )

    def __post_init__(self) -> None:
        if unknown_tables := {*self.stored, *self.folders} - set(TABLES):
            raise ValueError(f"Unknown tables: {', '.join(sorted(unknown_tables))}")
        if self.buckets < 1:
            raise ValueError("A mart needs at least one bucket")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Mart:
        """Open the mart last built in ``folder``, or a view-only mart if the folder contains raw feeds."""
        last_run = get_run_journal(spark, folder).current()
        if not last_run:
            return cls(Feeds(spark, folder))
        feeds = Feeds(
            spark,
            last_run["feeds"],
            last_run["csv_paths"],
            last_run["extra_columns"],
            last_run["delivered"],
        )
        return cls(
            feeds,
            folder,
            Settings.from_record(last_run["settings"]),
            last_run["stored"],
            last_run["folders"],
            last_run["buckets"],
        )

    @classmethod
    def temporary(
        cls, spark: SparkSession, data_dir: str, stored: Collection[str] = tuple(TABLES)
    ) -> Mart:
        """Create an empty scratch mart with the feeds and settings that :meth:`open` loads from ``data_dir``."""
        source_mart = cls.open(spark, data_dir)
        return cls(
            source_mart.feeds, new_scratch_folder(spark), source_mart.settings, stored
        )

    @property
    def spark(self) -> SparkSession:
        return self.feeds.spark

    def record_run(self, run_id: str, work: Mapping[str, Iterable[date]]) -> None:
        """Journal the months a run will build for each table, and the configuration needed to reopen the mart."""
        if self.root is None:
            raise ValueError("A run needs a mart with a root folder")
        get_run_journal(self.spark, self.root).append(
            {
                "run": run_id,
                "work": {
                    name: [month.isoformat() for month in months]
                    for name, months in work.items()
                },
                "feeds": Folder(self.spark, self.feeds.folder).uri,
                "csv_paths": {
                    name: Folder(self.spark, path).uri
                    for name, path in self.feeds.csv_paths.items()
                },
                "extra_columns": {
                    name: list(columns)
                    for name, columns in self.feeds.extra_columns.items()
                },
                "delivered": self.feeds.delivered,
                "buckets": self.buckets,
                "settings": self.settings.to_record(),
                "stored": list(self.stored),
                "folders": {
                    name: Folder(self.spark, path).uri
                    for name, path in self.folders.items()
                },
            }
        )

    def stores(self, name: str) -> bool:
        """Return whether a table is persisted rather than derived on read."""
        return self.root is not None and name in self.stored

    def output_folder(self, name: str) -> str:
        """Return a report's output path, under the root or in a new scratch folder if there is no root."""
        return f"{self.root or new_scratch_folder(self.spark)}/{name}"

    def late_rows(self, feed: Feed) -> PartitionedTable:
        """Return the table of a feed's accepted late-arriving rows, partitioned by delivery number."""
        schema = {**feed.late_schema, "late_delivery": "INT"}
        path = self._kept_folder(f"late/{feed.name}")
        return PartitionedTable(
            self.spark, path, schema, "late_delivery", keeps_extras=True
        )

    def corrections(self) -> PartitionedTable:
        """Return the table holding the latest raw correction per loan and month, applied by every silver loans build."""
        schema = {**LOANS.bronze_schema, **RECEIPT_SCHEMA}
        return PartitionedTable(
            self.spark,
            self._kept_folder("corrections/loans"),
            schema,
            keeps_extras=True,
        )

    def _kept_folder(self, name: str) -> str:
        if self.root is None:
            raise ValueError("Late rows and corrections need a mart with a root folder")
        return f"{self.root}/{name}"

    def accept_late_rows(self, feed: Feed, late_rows: DataFrame) -> None:
        """Persist late-arriving rows under the root so that later builds read them as part of the feed."""
        table = self.late_rows(feed)
        table.recover()
        delivery_number = len(table.log().complete())
        table.replace(
            late_rows.withColumn("late_delivery", F.lit(delivery_number)),
            [delivery_number],
        )

    def feed_rows(self, feed: Feed) -> DataFrame:
        """Return a feed's raw rows plus its accepted late rows, deduplicating redelivered late rows."""
        raw_rows = self.feeds.read(feed)
        if self.root is None or not (
            deliveries := self.late_rows(feed).log().settled()
        ):
            return raw_rows
        return union_all(
            [
                raw_rows,
                self.late_rows(feed)
                .read(deliveries)
                .drop("late_delivery")
                .distinct()
                .drop(*RECEIPT_SCHEMA),
            ]
        )

    def months(self, name: str, requested: Iterable[date] | None = None) -> list[date]:
        """Return the months a table covers, optionally restricted to ``requested``."""
        calendar = TABLES[name].calendar
        months = self.settings.months(calendar) if calendar else []
        return months if requested is None else sorted(set(months) & set(requested))

    def table(self, name: str) -> PartitionedTable | UnpartitionedTable:
        """Return the storage handle for a stored table."""
        if not self.stores(name):
            raise ValueError(f"This mart does not store {name}")
        spec = TABLES[name]
        path = self.folders.get(name, f"{self.root}/{spec.folder}")
        if spec.calendar is None:
            return UnpartitionedTable(self.spark, path, spec.schema)
        clustering = (
            spec.clustering._replace(buckets=self.buckets)
            if spec.clustering
            else Clustering()
        )
        options = {
            "file_format": spec.file_format,
            "keeps_extras": spec.feed is not None,
            "clustering": clustering,
        }
        return PartitionedTable(
            self.spark, path, spec.schema, spec.month_column, **options
        )

    def read(self, name: str, months: Iterable[date] | None = None) -> DataFrame:
        """Read a whole table, or only ``months``, which must already be built if the table is stored."""
        target_months = self.months(name, months)
        if not self.stores(name):
            return TABLES[name].derive(self, target_months).drop(*RECEIPT_SCHEMA)
        table = self.table(name)
        if months is None or isinstance(table, UnpartitionedTable):
            return table.read()
        table.log().require(target_months)
        return table.read(target_months)

    def reusable(self, name: str) -> DataFrame:
        """Read a whole table for repeated use. Views are materialised to scratch space to avoid recomputation."""
        return self.read(name) if self.stores(name) else materialise(self.read(name))

    def history(self, name: str, until: date) -> DataFrame:
        """Read a table through ``until``, including months stored by previous runs with an earlier start date."""
        months = self.built_months(name) if self.stores(name) else self.months(name)
        history_months = [month for month in months if month <= until]
        return (
            self.table(name).read(history_months)
            if self.stores(name)
            else self.read(name, history_months)
        )

    def built_months(self, *names: str) -> list[date]:
        """Return the months with a started or completed write in any of the given tables."""
        monthly_tables = [
            self.table(name)
            for name in names
            if self.stores(name) and TABLES[name].calendar
        ]
        return sorted(
            {
                date.fromisoformat(month)
                for table in monthly_tables
                for month in table.log().partitions()
            }
        )

    def applications(self, months: Iterable[date] | None = None) -> DataFrame:
        """Return the application rows, including duplicates, for months in the feature store's range."""
        if months is None:
            return select_applications(
                self.history("silver_loans", self.settings.features_end)
            )
        return select_applications(
            self.read("silver_loans", self.months("feature_store", months))
        )

    def busy_applicants(self, months: list[date]) -> HotKeys:
        """Return the hot keys (customers with too many applications for one task) in ``months``, cached across tables."""
        if tuple(months) not in self._busy_applicants:
            self._busy_applicants[tuple(months)] = find_hot_customers(
                self.applications(months)
            )
        return self._busy_applicants[tuple(months)]

    def build(
        self, name: str, months: Iterable[date] | None = None, run_id: str | None = None
    ) -> RowCounts:
        """Compute the given months of a table (all by default) and overwrite them in a single write."""
        spec = TABLES[name]
        table = self.table(name)
        target_months = self.months(name, months)
        if isinstance(table, UnpartitionedTable):
            counts = {
                None: table.replace(
                    spec.derive(self, target_months),
                    run_id,
                    inputs=self._input_versions(name),
                )
            }
        elif target_months:
            stored_inputs = list(filter(self.stores, spec.inputs))
            for source in stored_inputs:
                self.table(source).log().require(self.months(source, target_months))
            # Feed partitions are split by month as they are read, and cleaning stored snapshots needs no shuffle.
            skip_rebalance = bool(spec.feed) and len(stored_inputs) == len(spec.inputs)
            counts = table.replace(
                spec.derive(self, target_months),
                target_months,
                run_id,
                rebalance=not skip_rebalance,
            )
        else:
            return {}
        self._report(name, counts)
        return counts

    def refresh_training_table(self) -> None:
        """Rebuild the stored training table if its features or labels were written after its last build."""
        name = "model_dataset"
        if self.stores(name) and self.table(name).log().notes("inputs") not in (
            [],
            [self._input_versions(name)],
        ):
            self.build(name)

    def _input_versions(self, name: str) -> dict[str, int]:
        versions = {}
        for source in TABLES[name].inputs:
            is_stored = self.stores(source)
            versions |= (
                {source: self.table(source).log().version}
                if is_stored
                else self._input_versions(source)
            )
        return versions

    def _report(self, name: str, counts: RowCounts) -> None:
        for month in filter(None, counts):
            logger.info("%s %s: %d rows", name, month, counts[month])
        logger.info("%s: %d rows written", name, sum(counts.values()))
        for source in filter(self.stores, TABLES[name].inputs):
            source_counts = self.table(source).log().row_counts()
            months = source_counts if None in counts else map(str, counts)
            row_count = sum(source_counts.get(month, 0) for month in months)
            logger.info(
                "%s: its input %s has %d rows in these months", name, source, row_count
            )
