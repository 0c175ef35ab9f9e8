"""Test the models against NumPy reference implementations and on held-out data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanmart import Mart
from loanmart.models import application_risk, clickstream, early_warning, queries
from loanmart.models.binning import Bin
from loanmart.models.logistic import REG_PARAM, LogisticModel, fit_logistic
from loanmart.models.scorecard import Scorecard, merge_monotonic_bins
from loanmart.models.strategy import build_cutoff_table
from loanmart.plans.backfill import backfill_scratch_mart
from loanmart.portfolio.histories import deduplicate_loan_months
from loanmart.portfolio.queries import credit_loss_backtest
from loanmart.schemas import CLICKSTREAM, FEATURES, MEASURES
from loanmart.sources.scratch import create_local_df
from loanmart.sources.tables import UnpartitionedTable
from tests.support import assert_rows, get_data_file_mtimes, make_dataframe

KEY = application_risk.APPLICATION_KEY


@pytest.fixture(scope="module")
def large_mart(spark, test_data) -> Mart:
    """Build a mart with enough loans for meaningful accuracy metrics on held-out months."""
    return backfill_scratch_mart(
        spark, str(test_data / "sf0.1"), "silver_loans", "label_store", "feature_store"
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    is_bad = labels == 1
    return (scores.rank()[is_bad].mean() - (is_bad.sum() + 1) / 2) / (~is_bad).sum()


def log_loss(probabilities, labels) -> float:
    return -np.mean(
        labels * np.log(probabilities) + (1 - labels) * np.log(1 - probabilities)
    )


class NewtonModel:
    """Reference L2-regularised logistic regression, solved with Newton's method."""

    def __init__(self, rows: pd.DataFrame, features: list[str]):
        self.means = rows[features].astype(float).mean()
        self.deviations = rows[features].astype(float).std(ddof=0)
        inputs = self._inputs(rows)
        labels = rows.label.to_numpy()
        ridge = np.diag([2 * REG_PARAM] * len(features) + [0])
        self.weights = np.zeros(len(features) + 1)
        for _ in range(30):
            probabilities = 1 / (1 + np.exp(-inputs @ self.weights))
            gradient = (
                inputs.T @ (probabilities - labels) / len(rows) + ridge @ self.weights
            )
            hessian = (inputs.T * probabilities * (1 - probabilities)) @ inputs / len(
                rows
            ) + ridge
            self.weights -= np.linalg.solve(hessian, gradient)

    def _inputs(self, rows: pd.DataFrame) -> np.ndarray:
        scaled = (
            rows[self.means.index].astype(float) - self.means
        ) / self.deviations.replace(0, np.nan)
        return np.column_stack([scaled.fillna(0), np.ones(len(rows))])

    def predict(self, rows: pd.DataFrame) -> pd.Series:
        return pd.Series(
            1 / (1 + np.exp(-(self._inputs(rows) @ self.weights).clip(-500))),
            rows.index,
        )


def test_logistic_fit_matches_reference_solution(spark, stored_mart):
    reference = NewtonModel(stored_mart.read("model_dataset").toPandas(), FEATURES)
    fitted = (
        queries.default_logistic_fit(spark, stored_mart.root)
        .toPandas()
        .set_index("term")
    )
    assert fitted.coefficient[[*FEATURES, "intercept"]].tolist() == pytest.approx(
        reference.weights, abs=5e-4
    )
    assert fitted.mean_value[FEATURES].tolist() == pytest.approx(
        reference.means.tolist()
    )
    assert fitted.stddev_value[FEATURES].tolist() == pytest.approx(
        reference.deviations.tolist()
    )


def test_logistic_model_handles_edge_case_columns_after_save_and_load(spark, tmp_path):
    schema = {
        "separating": "DOUBLE",
        "constant": "DOUBLE",
        "empty": "DOUBLE",
        "outlier": "DOUBLE",
        "label": "INT",
    }
    features = list(schema)[:-1]
    rows = [
        (x if x % 7 else None, 0.5, None, 1e30 if x == 3 else x % 4, int(x > 30))
        for x in range(40)
    ]
    df = create_local_df(spark, rows, schema)
    fit_logistic(df, features).save(spark, str(tmp_path))
    scored = df.withColumn(
        "chance", LogisticModel.load(spark, str(tmp_path)).probability()
    ).toPandas()
    assert scored.chance.tolist() == pytest.approx(
        NewtonModel(scored, features).predict(scored).tolist(), abs=1e-4
    )
    assert not fit_logistic(df.where("label = 0"), features).is_fitted


def test_walk_forward_matches_reference_models_trained_before_each_cutoff(
    spark, stored_mart
):
    labels = (
        stored_mart.read("label_store")
        .select("loan_id", "label", "snapshot_date")
        .dropna()
        .toPandas()
    )
    dataset = stored_mart.read("feature_store").toPandas().merge(labels, on="loan_id")
    folds = queries.default_walk_forward(spark, stored_mart.root).collect()
    assert sorted(fold.cutoff_date for fold in folds) == list(queries.BACKTEST_CUTOFFS)
    for cutoff, *actual in folds:
        applied_on = dataset.feature_snapshot_date
        train = dataset[(applied_on < cutoff) & (dataset.snapshot_date <= cutoff)]
        test = dataset[
            (applied_on >= cutoff)
            & (applied_on < (cutoff + pd.DateOffset(months=3)).date())
        ]
        predicted = NewtonModel(train, FEATURES).predict(test)
        metrics = (
            area_under_curve(predicted, test.label),
            ((predicted - test.label) ** 2).mean(),
            predicted.mean(),
        )
        assert actual == pytest.approx(
            [len(train), len(test), test.label.sum(), *metrics], abs=2e-3
        )


@pytest.fixture(scope="module")
def scores(spark, large_mart) -> pd.DataFrame:
    return (
        queries.default_scores(spark, large_mart.root)
        .toPandas()
        .set_index(KEY)
        .sort_index()
    )


def test_default_scores_beat_payment_delay_baseline_on_holdout(large_mart, scores):
    holdout_df = large_mart.read("feature_store").where(
        F.col("feature_snapshot_date") >= queries.TRAINING_CUTOFF
    )
    delays = holdout_df.toPandas().groupby(KEY).delay_from_due_date.mean().fillna(0)
    assert scores.index.equals(delays.index)
    assert scores.default_probability.between(0, 1).all()
    labelled = scores.dropna()
    baseline_auc = area_under_curve(delays[labelled.index], labelled.label)
    assert (
        area_under_curve(labelled.default_probability, labelled.label)
        > baseline_auc
        > 0.5
    )


def test_training_set_excludes_labels_after_cutoff(stored_mart):
    features = stored_mart.read("feature_store")
    labels = stored_mart.read("label_store")
    cutoff = date(2024, 7, 1)
    flipped = labels.withColumn(
        "label", F.expr(f"if(snapshot_date > '{cutoff}', 1 - label, label)")
    )
    assert_rows(
        *(
            application_risk.build_training_set(features, label_df, cutoff)
            for label_df in (labels, flipped)
        )
    )


def test_reason_codes_are_the_largest_adverse_contributions(spark, large_mart, scores):
    reasons = queries.score_reason_codes(spark, large_mart.root).toPandas()
    model = LogisticModel.load(spark, large_mart.output_folder("models/default_risk"))
    features = (
        large_mart.read("feature_store")
        .toPandas()
        .set_index(KEY)[FEATURES]
        .astype(float)
    )
    contributions = {
        term.name: term.coefficient
        * (features[term.name].clip(term.low, term.high) - term.mean)
        / term.deviation
        for term in model.terms
    }
    effects = (
        pd.DataFrame(contributions)
        .fillna(0)
        .groupby(KEY)
        .mean()
        .loc[scores.index]
        .stack()
    )
    ranks = effects[effects > 0].groupby(KEY).rank(ascending=False).astype(int)
    expected = [
        (*key, rank, effect)
        for (key, rank), effect in zip(ranks.items(), effects[effects > 0], strict=True)
    ]
    actual = reasons.dropna(subset="feature").astype({"reason_rank": int})
    assert_rows(
        actual[[*KEY, "feature", "reason_rank", "log_odds_added"]].itertuples(
            index=False
        ),
        [row for row in expected if row[3] <= 4],
    )
    probabilities = reasons.groupby(KEY).default_probability.first()
    assert probabilities.tolist() == pytest.approx(
        scores.default_probability.tolist(), abs=1e-4
    )


def test_scorecard_is_compact_monotonic_additive_and_predictive_on_holdout(
    spark, large_mart
):
    scored = (
        queries.points_scorecard(spark, large_mart.root)
        .toPandas()
        .dropna()
        .set_index(KEY)
        .sort_index()
    )
    scorecard = Scorecard.load(spark, large_mart.output_folder("models/scorecard"))
    assert 2 <= len(scorecard.characteristics) <= 8
    features = (
        large_mart.read("feature_store").toPandas().assign(points=scorecard.base_points)
    )
    for characteristic in scorecard.characteristics:
        assert list(characteristic.levels) in (
            sorted(characteristic.levels),
            sorted(characteristic.levels, reverse=True),
        )
        values = features[characteristic.feature].astype(float)
        bin_points = np.take(
            characteristic.levels, np.searchsorted(characteristic.edges, values)
        )
        features["points"] += np.where(
            values.isna(), characteristic.if_missing, bin_points
        )
    assert scored.score.tolist() == features.groupby(KEY).points.min().tolist()

    labels = large_mart.read("label_store").toPandas().groupby("loan_id").label.max()
    holdout = (
        scored[scored.index.get_level_values(1) >= queries.TRAINING_CUTOFF]
        .join(labels)
        .dropna()
    )
    assert area_under_curve(-holdout.score, holdout.label) > 0.65
    assert holdout.default_probability.mean() == pytest.approx(
        holdout.label.mean(), abs=0.03
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_merged_bins_preserve_row_count_and_are_monotonic(direction):
    counts = np.random.default_rng(9).integers(0, 40, size=(20, 2)).tolist()
    merged = merge_monotonic_bins(
        [Bin(high, *pair) for high, pair in enumerate(counts)], direction, least_rows=60
    )
    odds = [direction * (bin_.bad + 0.5) / (bin_.good + 0.5) for bin_ in merged]
    assert odds == sorted(odds)
    assert min(bin_.rows for bin_ in merged) >= 60
    assert (sum(bin_.rows for bin_ in merged), merged[-1].high) == (np.sum(counts), 19)


def test_cutoff_table_aggregates_applications_at_or_above_each_cutoff(spark):
    rows = [
        (612, 0.01, None),
        (604, 0.1, 0),
        (600, 0.2, 1),
        (599, 0.6, 1),
        (595, 0.7, None),
    ]
    assert_rows(
        build_cutoff_table(
            create_local_df(
                spark,
                rows,
                {"score": "INT", "default_probability": "DOUBLE", "label": "INT"},
            )
        ),
        [
            (610, 1, 0.2, None, None, 1.0),
            (600, 3, 0.6, 0.15, 0.5, 0.5),
            (595, 5, 1.0, 0.3, 2 / 3, 0.0),
        ],
    )


def test_scorecard_drift_matches_population_stability_index(spark, large_mart):
    drift = queries.scorecard_drift(spark, large_mart.root).collect()
    scorecard = Scorecard.load(spark, large_mart.output_folder("models/scorecard"))
    scored = scorecard.score(large_mart.read("feature_store")).toPandas()
    is_monitored = scored.feature_snapshot_date >= date(2024, 1, 1)
    cut_points = np.quantile(
        scored.score[~is_monitored], np.arange(1, 10) / 10, method="inverted_cdf"
    )

    def get_shares(values):
        return (
            np.bincount(np.searchsorted(cut_points, values), minlength=10) / len(values)
        ).clip(0.0001)

    baseline = get_shares(scored.score[~is_monitored])
    expected = [
        (
            month,
            len(values),
            float(
                (get_shares(values) - baseline) @ np.log(get_shares(values) / baseline)
            ),
        )
        for month, values in scored[is_monitored].groupby("feature_snapshot_date").score
    ]
    assert_rows(drift, expected)


def test_early_warning_scores_beat_base_rate_on_holdout(spark, large_mart):
    loan_months = deduplicate_loan_months(large_mart.read("silver_loans"))
    labels = loan_months.selectExpr(
        "loan_id",
        "add_months(snapshot_date, -1) AS snapshot_date",
        "int(dpd >= 30 IS TRUE) AS next_default",
    )
    cases = (
        loan_months.where("dpd < 30")
        .join(labels, ["loan_id", "snapshot_date"], "left")
        .select(*labels.columns)
    )
    is_holdout = F.col("snapshot_date") >= queries.WARNING_CUTOFF
    (base_rate,) = cases.where(~is_holdout).agg(F.avg("next_default")).first()

    warnings = queries.early_warning_scores(spark, large_mart.root)
    assert_rows(warnings.drop("default_probability"), cases.where(is_holdout))
    scored = warnings.toPandas()
    assert scored.default_probability.between(0, 1, inclusive="neither").all()
    labelled = scored.dropna()
    assert log_loss(
        labelled.default_probability, labelled.next_default
    ) < 0.95 * log_loss(base_rate, labelled.next_default)


def test_early_warning_features_ignore_future_rows(stored_mart):
    loan_months = deduplicate_loan_months(stored_mart.read("silver_loans"))
    features = stored_mart.read("feature_store")
    as_of = date(2024, 2, 1)
    as_of_inputs = loan_months.where(F.col("snapshot_date") <= as_of), features.where(
        F.col("feature_snapshot_date") <= as_of
    )
    expected = early_warning.build_performing_cases(loan_months, features, 30).where(
        F.col("snapshot_date") <= as_of
    )
    assert_rows(
        early_warning.build_performing_cases(*as_of_inputs, 30).drop("label"),
        expected.drop("label"),
    )


def test_segments_converge_to_stored_centroids(spark, stored_mart):
    actual = (
        queries.clickstream_segments(spark, stored_mart.root)
        .toPandas()
        .set_index("customer_id")
    )
    clicks = (
        stored_mart.read("silver_clickstream")
        .toPandas()
        .astype(dict.fromkeys(MEASURES, float))
    )
    vectors = clicks.groupby("customer_id")[MEASURES].mean()
    vectors = vectors.fillna(vectors.mean()).loc[actual.index]
    centroids = vectors.groupby(actual.segment).mean()
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert actual.click_rows.to_dict() == clicks.customer_id.value_counts().to_dict()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert actual.distance.tolist() == pytest.approx(
        distances[np.arange(len(actual)), actual.segment], abs=1e-9
    )
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.99
    stored = (
        spark.read.parquet(stored_mart.output_folder("models/clickstream_segments"))
        .orderBy("segment")
        .toPandas()
    )
    assert stored[MEASURES].to_numpy() == pytest.approx(centroids.to_numpy())


@pytest.mark.parametrize("seed", range(3))
def test_segmentation_recovers_imbalanced_clusters(spark, tmp_path, seed):
    rng = np.random.default_rng(seed)
    clusters = np.repeat(range(5), [600, 300, 60, 30, 10])
    vectors = rng.normal(0, 2, (5, len(MEASURES)))[clusters] + rng.normal(
        0, 1, (len(clusters), len(MEASURES))
    )
    rows = [(str(i), None, *vector) for i, vector in enumerate(vectors.tolist())]
    profiles = clickstream.build_customer_profiles(
        create_local_df(spark, rows, CLICKSTREAM.schema)
    )
    actual = clickstream.segment_customers(
        profiles,
        5,
        UnpartitionedTable(spark, str(tmp_path), clickstream.SEGMENT_MEANS_SCHEMA),
    )
    pairs = {(clusters[int(row.customer_id)], row.segment) for row in actual.collect()}
    assert len(pairs) == len({segment for _, segment in pairs}) == 5


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_up_to_k_distinct_profiles_get_separate_segments(spark, tmp_path, distinct):
    values = [0.0] * 200 + [float(value) for value in range(distinct)]
    rows = [{"customer_id": f"C{i}", "fe_1": value} for i, value in enumerate(values)]
    profiles = clickstream.build_customer_profiles(
        make_dataframe(spark, CLICKSTREAM.schema, rows)
    )
    actual = clickstream.segment_customers(
        profiles,
        5,
        UnpartitionedTable(spark, str(tmp_path), clickstream.SEGMENT_MEANS_SCHEMA),
    )
    assert_rows(
        actual.select("segment", "distance").distinct(),
        [(segment, 0.0) for segment in range(distinct)],
    )


def load_complete_measures(mart: Mart) -> np.ndarray:
    return (
        mart.read("silver_clickstream")
        .select(*MEASURES)
        .dropna()
        .toPandas()
        .to_numpy(float)
    )


def test_principal_components_match_leading_eigenvectors(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    measures = load_complete_measures(Mart.open(spark, data_dir))
    _, singular_values, axes = np.linalg.svd(
        measures - measures.mean(axis=0), full_matrices=False
    )
    variances = (singular_values**2 / (len(measures) - 1)).tolist()
    expected = [
        (i + 1, name, loading, variances[i], variances[i] / sum(variances))
        for i, axis in enumerate(axes[:5])
        for name, loading in zip(
            MEASURES, (axis * np.sign(axis[abs(axis).argmax()])).tolist(), strict=True
        )
    ]
    assert_rows(queries.clickstream_components(spark, data_dir), expected)


def test_principal_components_stay_orthonormal_when_outliers_cause_tied_eigenvalues(
    spark, stored_mart
):
    covariance = np.cov(load_complete_measures(stored_mart).T)
    components = queries.clickstream_components(spark, stored_mart.root).toPandas()
    vectors = (
        components.pivot(index="feature", columns="component", values="loading")
        .loc[MEASURES]
        .to_numpy()
    )
    variance_shares = components.groupby("component").variance_share.first().to_numpy()
    assert variance_shares[0] == pytest.approx(variance_shares[1])
    assert vectors.T @ vectors == pytest.approx(np.eye(5), abs=1e-9)
    assert covariance @ vectors / np.trace(covariance) == pytest.approx(
        vectors * variance_shares, abs=1e-9
    )


@pytest.mark.parametrize("copies", [1, 3])
def test_principal_components_are_empty_for_zero_variance(spark, copies):
    df = make_dataframe(
        spark,
        CLICKSTREAM.schema,
        [{"fe_1": 5.0}, *[dict.fromkeys(MEASURES, 0.1)] * copies],
    )
    assert clickstream.principal_components(df, 5).isEmpty()


def test_reports_reuse_stored_models_without_rewriting_them(spark, dirty_dir):
    mart = backfill_scratch_mart(spark, dirty_dir, "feature_store", "label_store")
    cutoff = date(2025, 1, 1)
    queries.points_scorecard(spark, mart.root, cutoff)
    queries.default_scores(spark, mart.root, cutoff)
    mtimes_before = get_data_file_mtimes(mart.output_folder("models"))

    holdout_df = (
        mart.read("feature_store", [cutoff])
        .select("loan_id", "feature_snapshot_date")
        .dropna()
        .distinct()
    )
    assert_rows(
        queries.score_reason_codes(spark, mart.root)
        .select(*holdout_df.columns)
        .distinct(),
        holdout_df,
    )
    assert (
        max(
            row.approved
            for row in queries.scorecard_cutoffs(spark, mart.root).collect()
        )
        == holdout_df.count()
    )
    assert not queries.scorecard_drift(spark, mart.root).isEmpty()
    assert get_data_file_mtimes(mart.output_folder("models")) == mtimes_before


def test_expected_defaults_match_realised_defaults_per_stage(spark, large_mart):
    backtest = credit_loss_backtest(
        spark, large_mart.root, [date(2024, 7, 1), date(2025, 1, 1)]
    ).collect()
    assert len(backtest) == 6
    for row in backtest:
        assert row.expected_defaults == pytest.approx(
            row.realised_defaults, rel={1: 0.2, 2: 0.1, 3: 0}[row.stage]
        )
