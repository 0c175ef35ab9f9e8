"""Quality filtering with two fixed rules, followed by outlier detection per language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.llm.documents import DOC_KEY, pack_documents, unpack_documents
from loanmart.llm.robust_covariance import RobustCovariance, chi_square_quantile
from loanmart.llm.text_statistics import with_text_statistics
from loanmart.llm.workspace import Workspace, materialize_result, workspace

# Feature name -> (SQL expression that makes it roughly normal, spread tolerated as ordinary variation in prose).
_FEATURES = {
    "log_words": ("ln(n_words)", 0.5),
    "log_word_length": ("ln(word_chars / n_words)", 0.08),
    "root_symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "root_dup_lines": ("sqrt(n_dup_lines / n_lines)", 0.13),
    "root_repeats": ("sqrt(n_repeat_words / n_words)", 0.13),
    "root_capitals": ("sqrt(n_capitals / word_chars)", 0.07),
    "root_non_letters": ("sqrt(n_non_letters / word_chars)", 0.07),
}
# Quantize features to binary fractions so that sums do not depend on aggregation order.
_QUANTIZATION_SCALE = 1024


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated
    windows. ``tail`` sets the outlier cutoff as a tail probability under a normal distribution. Sources with
    fewer than ``min_stratum`` documents in a language are pooled with that language's other small sources;
    if the pool is still too small, only the base rules apply.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    tail: float = 1e-6
    min_stratum: int = 50


def _assign_strata(passed_df: DataFrame, min_size: int, work: Workspace) -> DataFrame:
    """Map each ``origin`` to the ``stratum`` it is fitted in, omitting strata smaller than ``min_size``."""
    origins_df = passed_df.groupBy("origin", "language").count()
    origins_df = work.table(
        origins_df.withColumn(
            "stratum", F.expr(f"if(count >= {min_size}, origin, language)")
        )
    )
    eligible_strata_df = (
        origins_df.groupBy("stratum")
        .agg(F.sum("count").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    return work.table(
        origins_df.join(eligible_strata_df, "stratum").select("origin", "stratum")
    )


def _with_features(stats_df: DataFrame) -> DataFrame:
    return stats_df.withColumns(
        {
            name: F.expr(
                f"if(base_failed, NULL, rint({formula} * {_QUANTIZATION_SCALE}) / {_QUANTIZATION_SCALE})"
            )
            for name, (formula, _) in _FEATURES.items()
        }
    )


def _evaluate_rules(docs_df: DataFrame, rules: QualityRules) -> DataFrame:
    texts_df = pack_documents(docs_df).selectExpr(
        *DOC_KEY,
        "doc_id",
        "text",
        "to_json(array(string(others.lang))) AS language",
        "to_json(array(string(others.lang), string(others.source))) AS origin",
    )
    failure_condition = f"n_words < {max(rules.min_words, 1)} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    features_df = _with_features(
        materialize_result(
            with_text_statistics(texts_df).withColumn(
                "base_failed", F.expr(failure_condition)
            )
        )
    )
    estimator = RobustCovariance(
        {name: spread for name, (_, spread) in _FEATURES.items()}
    )
    with workspace(docs_df.sparkSession) as work:
        passed_df = features_df.filter("NOT base_failed")
        strata_df = _assign_strata(passed_df, rules.min_stratum, work)
        fitted_df = estimator.fit(
            work.table(
                passed_df.join(strata_df, "origin").select("stratum", *_FEATURES)
            ),
            work,
        )
        models_df = materialize_result(
            strata_df.join(fitted_df, "stratum").drop("stratum")
        )
    max_distance = chi_square_quantile(1 - rules.tail, len(_FEATURES)) ** 0.5
    distance = F.round(F.sqrt(estimator.squared_distance()), 6)
    scored_df = features_df.join(models_df, "origin", "left").withColumn(
        "distance", distance
    )
    keep_condition = ~F.col("base_failed") & (F.zeroifnull("distance") <= max_distance)
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return scored_df.select(
        *DOC_KEY, "doc_id", *base_columns, keep_condition.alias("kept"), "distance"
    )


def score_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and robust Mahalanobis ``distance`` per row.

    Documents that pass the base rules are scored against a minimum covariance determinant estimate for
    their ``lang`` and ``source``, which tolerates up to 25% contamination. The distance is null for documents
    that fail the base rules or whose stratum is too small to fit. Only DataFrame operations are used.

    Null or empty text has no words and fails. A null language or source is treated as a distinct value, and
    ids do not affect scores. Duplicate rows are all counted and get identical results. Other columns are
    ignored, and empty input produces an empty result.
    """
    return _evaluate_rules(docs_df, rules).drop(*DOC_KEY)


def filter_by_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with all columns unchanged."""
    rejected_df = materialize_result(
        _evaluate_rules(docs_df, rules).filter("NOT kept").select(*DOC_KEY)
    )
    return unpack_documents(
        pack_documents(docs_df).join(rejected_df, DOC_KEY, "left_anti"), docs_df.columns
    )
