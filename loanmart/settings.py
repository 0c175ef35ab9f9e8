"""Mart settings: the date range of each feed and the definition of a loan default."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date


def month_starts(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of ``start`` to the month of ``end``, inclusive."""
    start_index, end_index = (day.year * 12 + day.month - 1 for day in (start, end))
    return [
        date(month_index // 12, month_index % 12 + 1, 1)
        for month_index in range(start_index, end_index + 1)
    ]


@dataclass(frozen=True)
class LabelDefinition:
    """A loan is labelled as defaulted if it is at least ``days_past_due`` days overdue at ``month_on_book``."""

    days_past_due: int = 30
    month_on_book: int = 6

    @property
    def name(self) -> str:
        return f"{self.days_past_due}dpd_{self.month_on_book}mob"


STANDARD_LABEL = LabelDefinition()


@dataclass(frozen=True)
class Settings:
    """Date ranges and label definition for a mart.

    The feeds have different end dates: loans are tracked beyond the application
    cutoff so that the latest applications can still be labelled.
    """

    start: date = date(2023, 1, 1)
    loans_end: date = date(2025, 11, 1)
    features_end: date = date(2025, 1, 1)
    clickstream_end: date = date(2024, 12, 1)
    label: LabelDefinition = STANDARD_LABEL

    def end(self, feed_name: str) -> date:
        """Return the last date to process for the given feed."""
        return {
            "loans": self.loans_end,
            "attributes": self.features_end,
            "financials": self.features_end,
            "clickstream": self.clickstream_end,
        }[feed_name]

    def months(self, feed_name: str) -> list[date]:
        """Return all months to process for the given feed."""
        return month_starts(self.start, self.end(feed_name))

    def to_record(self) -> dict:
        """Convert the settings to a JSON-serialisable dict."""
        return {
            name: value if name == "label" else value.isoformat()
            for name, value in asdict(self).items()
        }

    @classmethod
    def from_record(cls, record: dict) -> Settings:
        """Create settings from a dict produced by :meth:`to_record`."""
        dates = {
            name: date.fromisoformat(value)
            for name, value in record.items()
            if name != "label"
        }
        return cls(label=LabelDefinition(**record["label"]), **dates)


STANDARD_SETTINGS = Settings()
