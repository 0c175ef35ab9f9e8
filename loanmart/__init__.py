"""A credit-risk data mart on Spark: from raw lending feeds to labels, features and default models."""

from loanmart.plans.backfill import resume_backfill, run_backfill, run_month
from loanmart.plans.corrections import correct_loans
from loanmart.plans.late_data import refresh_clickstream, rerun_late_months
from loanmart.plans.mart import Mart
from loanmart.plans.upkeep import purge_inactive_customers, reconfigure
from loanmart.settings import LabelDefinition, Settings, month_starts
from loanmart.sources.feeds import Feeds

__all__ = [
    "Feeds",
    "LabelDefinition",
    "Mart",
    "Settings",
    "correct_loans",
    "month_starts",
    "purge_inactive_customers",
    "reconfigure",
    "refresh_clickstream",
    "rerun_late_months",
    "resume_backfill",
    "run_backfill",
    "run_month",
]
