"""Test reports on small inline datasets against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from funnelhouse.kpis import queries as kpis
from funnelhouse.onboarding import queries as onboarding
from funnelhouse.warehouse import queries as warehouse
from tests.builders import write_folder
from tests.compare import assert_same_rows

TRIAL_START = datetime(2026, 5, 1)
OVERALL_FILTER = "slice_by = 'all'"


@pytest.fixture
def check(spark, tmp_path):
    def assert_report_matches(report, columns, expected, where="true", **tables):
        result = report(spark, write_folder(tmp_path, **tables)).filter(where)
        assert_same_rows(result.select(columns.split()).collect(), expected)

    return assert_report_matches


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def product_events(*rows):
    return table("account_id user_id event_name event_timestamp", *rows)


def attempts(columns, *rows):
    return [{"event_id": n, **row} for n, row in enumerate(table(columns, *rows), 1)]


def test_missing_account_is_not_churned_and_reactivated_account_can_churn_again(check):
    status_history = {
        "returns": ["active", "churned", "active", "cancelled"],
        "vanishes": ["active", None, "churned", None],
        "stays": ["active"] * 4,
    }
    snapshots = [
        (account, status, month, datetime(2026, month, 1))
        for account, statuses in status_history.items()
        for month, status in enumerate(statuses, 1)
        if status
    ]
    check(
        kpis.monthly_churn,
        "month_label active_at_start churned_accounts churn_rate",
        [("2026-01", 3, 1, 100 / 3), ("2026-02", 1, 0, 0.0), ("2026-03", 2, 1, 50.0)],
        OVERALL_FILTER,
        stage_accounts=table(
            "account_id account_status batch_id loaded_at", *snapshots
        ),
    )


def test_growth_zero_fills_empty_month_and_next_rate_is_null(check):
    accounts = [
        (str(n), datetime(2026, month, 28))
        for n, month in enumerate([1, 1, 2, 2, 2, 4])
    ]
    check(
        kpis.new_account_growth,
        "cohort_month new_accounts growth_rate",
        [
            ("2026-01", 2, None),
            ("2026-02", 3, 50.0),
            ("2026-03", 0, -100.0),
            ("2026-04", 1, None),
        ],
        OVERALL_FILTER,
        stage_accounts=table("account_id created_at", *accounts),
    )


def test_retention_weeks_are_relative_to_account_signup_date(check):
    check(
        kpis.cohort_retention,
        "cohort_month week_no cohort_size active_accounts",
        [("2026-05", 0, 2, 2), ("2026-05", 1, 2, 1), ("2026-05", 2, 2, 0)],
        stage_accounts=table(
            "account_id created_at", ("a", TRIAL_START), ("b", datetime(2026, 5, 10))
        ),
        stage_product_events=product_events(
            ("a", None, "login", datetime(2026, 5, 7, 23)),
            ("a", None, "login", datetime(2026, 5, 8)),
            ("a", None, "login", datetime(2026, 5, 21)),
            ("b", None, "login", datetime(2026, 5, 2)),
            ("b", None, "login", datetime(2026, 5, 16)),
        ),
    )


def test_active_users_are_distinct_per_iso_week_across_accounts(check):
    check(
        kpis.weekly_active_users,
        "iso_week active_users",
        [("2025-52", 1), ("2026-01", 2)],
        OVERALL_FILTER,
        stage_product_events=product_events(
            ("a", "u", "create_deal", datetime(2025, 12, 28, 23, 59)),
            ("a", "u", "create_deal", datetime(2025, 12, 29)),
            ("b", "u", "create_deal", datetime(2026, 1, 4)),
            ("a", "v", None, datetime(2026, 1, 1)),
            ("a", "w", "Login", datetime(2026, 1, 1)),
        ),
    )


def test_trailing_periods_include_full_month_and_to_date_periods_end_today(check):
    days = [(2025, 5, 31), (2025, 6, 1), (2026, 3, 31), (2026, 5, 20), (2026, 5, 21)]
    check(
        warehouse.period_to_date_totals,
        "period_name first_date event_count",
        [
            ("mtd", date(2026, 5, 1), 1),
            ("qtd", date(2026, 4, 1), 1),
            ("ytd", date(2026, 1, 1), 2),
            ("last_3_months", date(2026, 3, 1), 3),
            ("last_6_months", date(2025, 12, 1), 3),
            ("last_12_months", date(2025, 6, 1), 4),
        ],
        stage_product_events=[{"event_date": datetime(*day)} for day in days],
    )


def test_historic_rate_includes_start_date_and_excludes_end_date(check):
    start_date = date(2026, 2, 1)
    change_date = date(2026, 3, 1)
    days = [datetime(2026, 1, 31), datetime(2026, 2, 28, 23), datetime(2026, 3, 1)]
    check(
        warehouse.deals_at_historic_rates,
        "deal_count unpriced_deals historic_eur current_eur",
        [(3, 1, Decimal("50.00"), Decimal("90.00"))],
        currency_rates=table(
            "currency_code rate_to_eur effective_from effective_to",
            ("GBP", 2, start_date, change_date),
            ("GBP", 3, change_date, None),
        ),
        stage_deals=table(
            "deal_id currency amount created_at",
            *((str(day), "GBP", 10, day) for day in days),
        ),
    )


def test_load_history_compares_each_batch_with_previous_batch(check):
    check(
        warehouse.stage_load_history,
        "batch_id row_count prior_rows growth_rate",
        [(1, 4, None, None), (5, 1, 4, -75.0)],
        stage_users=[{"batch_id": batch_id} for batch_id in (1, 1, 1, 1, 5)],
    )


def test_trial_first_touch_outcomes_and_activation_targets(check):
    statuses = {"a": "active", "b": "churned", "c": "active", "d": "active"}
    tables = {
        "stage_accounts": table(
            "account_id account_status trial_start_date",
            *((*s, TRIAL_START) for s in statuses.items()),
        ),
        "stage_product_events": product_events(
            ("a", None, "login", TRIAL_START),
            ("a", None, "create_deal", TRIAL_START + timedelta(hours=30)),
            ("b", None, "login", TRIAL_START),
            ("b", None, "create_deal", TRIAL_START + timedelta(days=8)),
            ("c", None, "create_deal", TRIAL_START + timedelta(hours=10)),
        ),
    }
    check(
        kpis.first_touch_outcomes,
        "slice_value trial_accounts activation_rate churn_rate",
        [("login", 2, 50.0, 50.0), ("create_deal", 1, 100.0, 0.0)],
        "slice_by = 'event_name_canonical'",
        **tables,
    )
    check(
        kpis.activation_targets,
        "activation_rate median_hours accounts_short meets_rate_target meets_speed_target",
        [(50.0, 20.0, 1, False, True)],
        OVERALL_FILTER,
        **tables,
    )


def test_seat_utilisation_and_health_score_by_recent_use(check):
    """Account a scores 5 for its active user, 25 for recency and 12.5 for three features (one recent)."""
    tables = {
        "stage_accounts": table(
            "account_id account_status", ("a", "active"), ("b", "active")
        ),
        "stage_users": table(
            "user_id account_id", ("u", "a"), ("v", "a"), ("w", "a"), ("x", "b")
        ),
        "stage_product_events": product_events(
            ("a", "u", "create_deal", datetime(2026, 5, 19)),
            ("a", "v", "log_activity", datetime(2026, 4, 19)),
            ("a", "v", "invite_user", datetime(2026, 4, 19)),
        ),
    }
    columns = "account_count idle_accounts seats active_users utilisation_rate"
    check(
        kpis.seat_utilisation, columns, [(2, 1, 4, 1, 25.0)], OVERALL_FILTER, **tables
    )
    check(
        kpis.health_by_recent_use,
        "usual_band recent_use_band mean_usual_score mean_recent_use_score",
        [("Amber", "Red", 42.5, 5 + 25 / 6), ("Red", "Red", 0.0, 0.0)],
        **tables,
    )


def test_last_known_state_orders_by_session_time_and_combines_values_across_events(
    check,
):
    check(
        onboarding.last_known_state,
        "event_id session_id kyc_step status error_code",
        [(2, "later", "face_match", "abandon", "BLUR")],
        kyc_sessions=table(
            "session_id user_id session_start",
            ("later", "u", datetime(2026, 5, 2)),
            ("earlier", "u", datetime(2026, 5, 1)),
        ),
        kyc_events=attempts(
            "user_id session_id kyc_step status error_code",
            ("u", "later", "face_match", "success", None),
            ("u", "later", "no_such_step", "abandon", None),
            ("u", "earlier", "document_upload", "fail", "BLUR"),
        ),
    )


def test_drop_rate_denominator_is_users_who_reached_the_step(check):
    check(
        onboarding.drop_rate_by_segment,
        "kyc_step users_reached drop_users drop_rate",
        [
            ("document_upload", 2, 1, 0.5),
            ("document_validation", 0, 0, 0.0),
            ("selfie_capture", 0, 0, 0.0),
            ("face_match", 1, 1, 1.0),
        ],
        "segment = '3G'",
        kyc_network=table(
            "user_id network_type", ("u", "3G"), ("v", "3G"), ("w", "3G")
        ),
        kyc_events=attempts(
            "user_id kyc_step",
            ("u", "document_upload"),
            ("v", "document_upload"),
            ("v", "face_match"),
        ),
    )


def test_effort_metrics_exclude_events_after_first_approval(check):
    events = attempts(
        "user_id session_id kyc_step status retry_count duration_seconds",
        ("u", "s1", "face_match", "fail", 0, 10),
        ("u", "s2", "face_match", "success", 1, None),
        ("u", "s2", "kyc_approved", "success", 0, 20),
        ("u", "s3", "kyc_approved", "fail", 1, 500),
        ("v", None, "kyc_approved", None, None, 10),
        ("w", "s4", "start_kyc", "abandon", 0, 5),
    )
    check(
        onboarding.effort_to_approval,
        "*",
        [("u", 3, 3, 2, 1, 1, 30), ("v", 5, 1, 0, 0, 0, 10)],
        kyc_events=events * 2,
    )
    check(
        onboarding.time_to_verify,
        "approved_users mean_steps retry_rate median_seconds p90_seconds",
        [(2, 2.0, 0.25, 20.0, 28.0)],
        kyc_events=events,
    )


def test_friction_retries_and_step_transitions_for_single_user(check):
    events = attempts(
        "user_id session_id kyc_step status retry_count",
        ("u", "s1", "document_upload", "fail", 0),
        ("u", "s1", "document_upload", "fail", 1),
        ("u", "s2", "face_match", "success", 0),
    )
    check(
        onboarding.friction_summary,
        "friction event_count affected_pct",
        [("document", 2, 100), ("technical", 3, Decimal("66.7")), ("process", 0, None)],
        kyc_events=events * 2,
    )
    check(
        onboarding.status_by_retry_count,
        "kyc_step retry_count success fail",
        [
            ("document_upload", 0, 0, 1),
            ("document_upload", 1, 0, 1),
            ("face_match", 0, 1, 0),
        ],
        kyc_events=events * 2,
    )
    check(
        onboarding.step_transitions,
        "move_type from_step from_status to_step move_share",
        [
            ("entry", "None", "None", "document_upload", 100.0),
            ("same_session", "document_upload", "fail", "document_upload", 50.0),
            ("other_session", "document_upload", "fail", "face_match", 50.0),
            ("exit", "face_match", "success", "None", 100.0),
        ],
        kyc_events=events * 2,
    )


def test_at_risk_segments_rank_lowest_conversion_first_and_include_users_without_events(
    check,
):
    check(
        onboarding.at_risk_segments,
        "segment place",
        [("NO", 1), ("SE", 2), ("DK", 3)],
        kyc_users=table(
            "user_id country", ("u", "DK"), ("v", "SE"), ("w", "SE"), ("x", "NO")
        ),
        kyc_events=attempts(
            "user_id kyc_step", ("u", "kyc_approved"), ("v", "kyc_approved")
        ),
    )


def test_network_histograms_count_events_and_last_bin_includes_upper_bound(check):
    check(
        onboarding.network_histograms,
        "bin_no bin_low bin_high event_count",
        [(1, 0.0, 5.0, 2), (2, 5.0, 10.0, 1), (20, 95.0, 100.0, 1)],
        "event_count > 0",
        kyc_network=table(
            "user_id network_type latency_ms",
            ("u", "4G", 0),
            ("v", "4G", 5),
            ("w", "4G", 100),
        ),
        kyc_events=attempts("user_id", *"uuvw"),
    )
