"""Tests for results with no exact SQL definition: sketch error bounds and fitted models."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from funnelhouse.definitions import get_definition_sql
from funnelhouse.kpis import queries as kpis
from funnelhouse.onboarding import queries as onboarding
from funnelhouse.onboarding.steps import STEPS, TECHNICAL_STEPS
from funnelhouse.operators import logistic
from funnelhouse.operators.relational import literal_table
from funnelhouse.operators.scorecard import predict_probability
from funnelhouse.warehouse.model import DEFAULT_AS_OF
from tests.awkward import generate_edge_case_tables
from tests.builders import write_folder
from tests.compare import assert_same_rows, connect


def load_reference_frame(folder, name):
    cursor = connect(folder).execute(get_definition_sql(name))
    return pd.DataFrame(
        cursor.fetchall(), columns=[field[0] for field in cursor.description]
    )


def assert_near_exact_users(estimated_rows, folder):
    exact_rows = (
        connect(folder).execute(get_definition_sql("exact_active_users")).fetchall()
    )
    assert len(estimated_rows) == len(exact_rows) > 0
    for estimate, exact in zip(sorted(estimated_rows), sorted(exact_rows)):
        assert estimate[:3] == exact[:3]
        assert abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_approx_active_users_is_within_tolerance_on_edge_cases(spark, awkward):
    assert_near_exact_users(kpis.approx_active_users(spark, awkward).collect(), awkward)


def test_approx_active_users_is_accurate_beyond_sketch_size_and_ignores_duplicates(
    spark, tmp_path
):
    days = [datetime(2026, 5, 1 + n % 3 * 3) for n in range(120_000)]
    rows = [{"user_id": f"u{n}", "event_date": day} for n, day in enumerate(days)]
    unique_folder = write_folder(tmp_path / "once", stage_product_events=rows)
    duplicated_folder = write_folder(
        tmp_path / "again", stage_product_events=rows[::-1] + rows[::7]
    )
    estimated_df = kpis.approx_active_users(spark, unique_folder)
    assert_near_exact_users(estimated_df.collect(), unique_folder)
    with_duplicates_df = kpis.approx_active_users(spark, duplicated_folder).drop(
        "event_rows"
    )
    assert_same_rows(
        with_duplicates_df.collect(), estimated_df.drop("event_rows").collect()
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, sample, awkward):
    for folder in (sample("0.1"), awkward):
        sql = """SELECT kyc_step, list_sort(list(duration_seconds)) FROM kyc_events
                 WHERE duration_seconds IS NOT NULL GROUP BY 1"""
        durations = dict(connect(folder).execute(sql).fetchall())
        estimates = onboarding.approx_duration_quantiles(spark, folder).collect()
        assert len(estimates) == 5 * len(durations.keys() & set(STEPS))
        for step, percentile, count, estimate in estimates:
            assert count == len(durations[step]) and estimate in durations[step]
            assert (
                bisect_left(durations[step], estimate)
                <= (percentile / 100 + 0.005) * count
            )
            assert (
                bisect_right(durations[step], estimate)
                >= (percentile / 100 - 0.005) * count
            )


def assert_optimal(odds_ratios, features, labels):
    """Assert a zero gradient on the raw rows, which proves optimality for a strictly convex loss."""
    design_matrix = pd.DataFrame({**features, "intercept": 1}).astype(float)
    coefficients = np.log([odds_ratios[term] for term in design_matrix.columns])
    residuals = 1 / (
        1 + np.exp(-design_matrix.to_numpy() @ coefficients)
    ) - labels.to_numpy(float)
    assert np.abs(design_matrix.to_numpy().T @ residuals + coefficients).max() < 1e-7


def test_engagement_weights_minimise_the_loss(spark, sample, awkward):
    for folder in (sample("0.01"), awkward):
        accounts = load_reference_frame(folder, "fact_account_activation")
        inactivity = DEFAULT_AS_OF - accounts.last_any_event_at
        features = {
            "active_users": accounts.active_users_30d.clip(upper=5) / 5,
            "feature_breadth": accounts.distinct_features_used.fillna(0).clip(upper=6)
            / 6,
            "open_deal": accounts.open_deals > 0,
            "recency": np.select(
                [inactivity <= timedelta(7), inactivity <= timedelta(30)], [1, 0.48]
            ),
        }
        fitted = kpis.engagement_weight_calibration(spark, folder).collect()
        assert {row[2:] for row in fitted} == {
            (len(accounts), accounts.is_churned.sum())
        }
        assert_optimal(
            {row.term: row.odds_ratio for row in fitted}, features, accounts.is_churned
        )


def test_failure_odds_minimise_the_loss_at_each_step(spark, sample, awkward):
    for folder in (sample("0.01"), awkward):
        events = load_reference_frame(folder, "kyc_enriched_events").query(
            "status in ('success', 'fail')"
        )
        fitted = onboarding.failure_odds(spark, folder).collect()
        assert len(fitted) == 24
        for step in TECHNICAL_STEPS:
            step_events, terms = events[events.kyc_step == step], [
                r for r in fitted if r.kyc_step == step
            ]
            features = {
                "weak_camera": step_events.camera_quality_score < 5,
                "high_latency": step_events.latency_ms > 200,
                "network_3g": step_events.network_type == "3G",
                "slow_upload": step_events.upload_speed_mbps <= 5,
                "high_risk": step_events.fraud_risk_score > 0.5,
            }
            counts = {name: mask.sum() for name, mask in features.items()} | {
                "intercept": len(step_events)
            }
            assert {row.term: row.event_count for row in terms} == counts
            assert_optimal(
                {r.term: r.odds_ratio for r in terms},
                features,
                step_events.status == "fail",
            )


def test_logistic_fit_handles_empty_input_and_perfect_separation_at_large_counts(spark):
    def fit(rows):
        counts_df = literal_table(
            spark, {"x": "int", "hits": "bigint", "n": "bigint"}, rows
        )
        fitted_df = logistic.odds_ratios(
            counts_df, "hits", {"x": "x", "never": "0"}, trials="n"
        )
        return {row.term: row.odds_ratio for row in fitted_df.collect()}

    assert fit([]) == {"x": 1, "never": 1, "intercept": 1}
    odds_ratios = fit([(0, 0, 10**12), (1, 10**12, 10**12)])
    assert odds_ratios["never"] == 1
    assert 10**12 / (
        1 + odds_ratios["x"] * odds_ratios["intercept"]
    ) == pytest.approx(np.log(odds_ratios["x"]))


def test_logistic_fit_supports_continuous_features(spark):
    df = spark.range(120_000).selectExpr(
        "id / 1e4 AS x", "int(id % 997 * 120 < id) AS hit"
    )
    odds_ratios = dict(
        row[:2] for row in logistic.odds_ratios(df, "hit", {"x": "x"}).collect()
    )
    pandas_df = df.toArrow().to_pandas()
    assert_optimal(odds_ratios, {"x": pandas_df.x}, pandas_df.hit)


def area_under_curve(labels, scores):
    n_pos = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


@pytest.mark.parametrize(
    ("model", "least_area"),
    [(kpis.early_churn_model, 0.62), (onboarding.completion_model, 0.6)],
)
def test_model_meets_minimum_holdout_auc_and_is_calibrated(
    spark, sample, model, least_area
):
    rows = model(spark, sample("0.1")).collect()
    scored = pd.DataFrame(rows, columns=["id", "split", "label", "chance"])
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert (
        scored.id.is_unique and scored.chance.between(0, 1).all() and len(test) >= 1000
    )
    assert area_under_curve(test.label, test.chance) >= least_area
    assert abs(train.chance.mean() - train.label.mean()) < 0.01


def test_churn_model_has_no_leakage_from_holdout_labels_or_future_events(
    spark, awkward, tmp_path
):
    test_from = date(2026, 4, 20)
    tables = generate_edge_case_tables()
    scored_df = kpis.early_churn_model(spark, awkward, test_from=test_from)
    baseline = scored_df.drop("is_churned").collect()
    holdout_ids = {row.account_id for row in baseline if row.data_split == "test"}
    assert holdout_ids and len({row.churn_probability for row in baseline}) > 5

    accounts = load_reference_frame(awkward, "clean_accounts")[
        [*tables["stage_accounts"][0]]
    ].astype(object)
    accounts.loc[accounts.account_id.isin(holdout_ids), "account_status"] = "churned"
    tables["stage_accounts"] = accounts.where(accounts.notna(), None).to_dict("records")
    tables["stage_product_events"] += [
        {
            "account_id": row.account_id,
            "event_name": "create_deal",
            "event_date": DEFAULT_AS_OF,
        }
        for row in baseline[::2]
    ]
    rescored_df = kpis.early_churn_model(
        spark, write_folder(tmp_path, **tables), test_from=test_from
    )
    assert_same_rows(rescored_df.drop("is_churned").collect(), baseline)


def test_completion_model_ignores_events_of_holdout_users(spark, awkward, tmp_path):
    tables = generate_edge_case_tables()
    baseline = onboarding.completion_model(spark, awkward).collect()
    approved_ids = set(
        load_reference_frame(awkward, "kyc_last_outcome")
        .query("is_approved == 1")
        .user_id
    )
    labels = [
        (row["user_id"], int(row["user_id"] in approved_ids))
        for row in tables["kyc_users"]
    ]
    assert_same_rows([(row.user_id, row.completed) for row in baseline], labels)

    holdout_ids = {row.user_id for row in baseline if row.data_split == "test"}
    assert (
        holdout_ids & approved_ids
        and len({row.completion_probability for row in baseline}) > 5
    )
    tables["kyc_events"] = [
        row for row in tables["kyc_events"] if row["user_id"] not in holdout_ids
    ]
    rescored_df = onboarding.completion_model(
        spark, write_folder(tmp_path, **tables)
    ).drop("completed")
    assert_same_rows(rescored_df.collect(), [(*row[:2], row[3]) for row in baseline])


def predict_probabilities(df, is_training):
    feature_groups = {"first": ["id % 7", "nullif(id % 3, 0)"], "second": ["id"]}
    scored_df = predict_probability(df, "label", is_training, feature_groups, "chance")
    return dict(scored_df.select("id", "chance").collect())


def test_scores_are_identical_regardless_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id", "int(id % 7 > id % 5) AS label")
    scores = predict_probabilities(df, "id < 3000")
    assert scores == predict_probabilities(df.repartition(3, "id"), "id < 3000")
    assert scores[4997] > 0.9 > 0.1 > scores[4998]


def test_model_handles_empty_and_single_class_training_sets(spark):
    df = spark.range(50).selectExpr("id", "int(id >= 40) AS label")
    assert set(predict_probabilities(df, "false").values()) == {0.5}
    assert all(
        0 < probability < 0.1
        for probability in predict_probabilities(df, "id < 40").values()
    )


def test_high_cardinality_feature_weights_each_seen_category_and_ignores_unseen(
    spark, any_size
):
    df = spark.range(6000).selectExpr("id", "int(id % 2) AS label")
    scored = predict_probability(
        df, "label", "id < 5000", {"only": ["id"]}, "chance"
    ).collect()
    [low], [high] = (
        {r.chance for r in scored if r.id < 5000 and r.label == n} for n in (0, 1)
    )
    [unseen] = {row.chance for row in scored if row.id >= 5000}
    assert low < unseen < high and unseen == pytest.approx(0.5)
