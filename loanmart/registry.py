"""Every ready-made query by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanmart.deliveries import queries as deliveries
from loanmart.features import queries as features
from loanmart.labels import queries as labels
from loanmart.models import queries as models
from loanmart.plans import queries as plans
from loanmart.portfolio import queries as portfolio
from loanmart.quality import queries as quality
from loanmart.steps import matching, rules, storage
from loanmart.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]
"""Takes a session and the folder of the input tables."""

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        plans,
        deliveries,
        quality,
        portfolio,
        labels,
        features,
        models,
        streaming,
        rules,
        matching,
        storage,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
