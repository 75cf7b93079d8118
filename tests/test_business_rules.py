"""Tests for error-prone business rules, using datasets small enough to verify by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest

from funnelhouse.kpis import deals as deal_kpis
from funnelhouse.kpis import engagement, trials
from funnelhouse.onboarding import funnel, journeys, segments
from funnelhouse.operators.relational import literal_table
from funnelhouse.sources.tables import InputFolder
from funnelhouse.warehouse import activation, calendars, events, rates
from funnelhouse.warehouse.model import DEFAULT_AS_OF, Warehouse
from tests.builders import write_folder
from tests.compare import assert_same_rows

TRIAL_START = datetime(2026, 1, 10, 9)


@pytest.fixture
def warehouse_of(spark, tmp_path):
    return lambda **tables: Warehouse.read(spark, write_folder(tmp_path, **tables))


def ago(**offset):
    return DEFAULT_AS_OF - timedelta(**offset)


def event(account_id, name, timestamp, **extra_fields):
    return {
        "account_id": account_id,
        "event_name": name,
        "event_timestamp": timestamp,
        **extra_fields,
    }


def assert_columns(df, columns, expected):
    assert_same_rows(df.select(*columns.split()).collect(), expected)


def test_snapshot_keeps_latest_record_and_drops_deleted_accounts(warehouse_of):
    rows = [
        {"account_id": "gone", "batch_id": 0},
        {"account_id": "a", "industry": "Food"},
        {
            "account_id": " a",
            "industry": "  ",
            "loaded_at": ago(),
            "created_at": ago(days=-3),
        },
        {"account_id": "A"},
        {"account_id": " "},
    ]
    assert_columns(
        warehouse_of(stage_accounts=rows).clean_accounts,
        "account_id industry is_industry_imputed account_age_days",
        [("a", "Unknown", 0, -3), ("A", "Unknown", 1, None)],
    )


def test_recency_band_uses_exact_time_not_rounded_days(warehouse_of):
    users_df = warehouse_of(
        stage_users=[{"user_id": "u", "last_seen_at": ago(days=7, hours=6)}]
    ).users
    assert_columns(
        users_df, "days_since_last_seen recency_band", [(7, "Recent (8-14d)")]
    )


def test_activation_includes_day_seven_boundary_and_pre_trial_events(warehouse_of):
    offsets = {
        "edge": timedelta(7),
        "late": timedelta(7, seconds=1),
        "early": timedelta(hours=-1),
    }
    warehouse = warehouse_of(
        stage_accounts=[
            {"account_id": a, "trial_start_date": TRIAL_START}
            for a in (*offsets, "misspelt")
        ],
        stage_product_events=[
            *(
                event(account_id, "Create_Deal", TRIAL_START + offset)
                for account_id, offset in offsets.items()
            ),
            event("edge", "login", TRIAL_START),
            event("misspelt", "CREATE_deal", TRIAL_START),
        ],
    )
    assert_columns(
        warehouse.account_health,
        "account_id is_activated_7d hours_to_first_core_event "
        "first_core_event_name has_created_deal",
        [
            ("edge", 1, Decimal("168.0"), "create_deal", 1),
            ("late", 0, Decimal("168.0"), "create_deal", 1),
            ("early", 1, Decimal("-1.0"), "create_deal", 1),
            ("misspelt", 0, None, None, 1),
        ],
    )


def test_health_band_is_green_at_exactly_seventy_and_red_without_activity(warehouse_of):
    date_only_events = [
        event("a", f"f{n}", None, event_date=ago(), user_id=f"u{n % 4}")
        for n in range(6)
    ]
    warehouse = warehouse_of(
        stage_accounts=[{"account_id": "a"}, {"account_id": "silent"}],
        stage_deals=[
            {
                "deal_id": "d",
                "account_id": "a",
                "status": "Open",
                "created_at": TRIAL_START,
            }
        ],
        stage_product_events=date_only_events,
    )
    assert_columns(
        warehouse.fact_account_activation,
        "account_id total_event_count active_users_30d engagement_score_raw health_band",
        [("a", 6, 4, 70.0, "Green"), ("silent", None, 0, 0.0, "Red")],
    )


@pytest.mark.parametrize(("days", "expected"), [(14, [14, None]), (15, [14, 15])])
def test_two_signal_activation_requires_both_signals_within_window(
    warehouse_of, days, expected
):
    warehouse = warehouse_of(
        stage_accounts=[
            {"account_id": f"a{n}", "created_at": TRIAL_START} for n in (14, 15)
        ],
        stage_product_events=[
            event(f"a{n}", "login", TRIAL_START + timedelta(2), deal_id="any")
            for n in (14, 15)
        ],
        stage_deals=[
            {
                "deal_id": f"d{n}",
                "account_id": f"a{n}",
                "created_at": TRIAL_START + timedelta(n, 3600),
            }
            for n in (14, 15)
        ],
    )
    result_df = activation.two_signal_activation(
        warehouse.accounts, warehouse.activity, warehouse.deals, days
    )
    assert [
        row.time_to_value_days for row in result_df.orderBy("account_id").collect()
    ] == expected


def test_event_deduplication_keeps_first_dated_record(warehouse_of):
    rows = [
        event("undated", "login", None, event_id="e", batch_id=1),
        event("kept", "login", TRIAL_START, event_id="e ", batch_id=2),
        event("again", "login", TRIAL_START, event_id="e", batch_id=3),
        *[event("twin", "login", TRIAL_START)] * 2,
    ]
    staged_df = warehouse_of(stage_product_events=rows).tables["stage_product_events"]
    fact_rows = events.fact_product_events(staged_df).collect()
    assert sorted(row.account_id for row in fact_rows) == ["kept", "twin", "twin"]
    event_ids = {row.event_id for row in fact_rows}
    assert len(event_ids) == 3
    assert event_ids == {
        row.event_id for row in events.clean_product_events(staged_df).collect()
    }


def test_average_deal_value_excludes_deals_without_eur_amount(warehouse_of):
    won_deal = {"status": "won", "created_at": TRIAL_START}
    amounts = [(100, "gbp"), (300, "GBP"), (None, "GBP"), (100, "USD")]
    warehouse = warehouse_of(
        stage_deals=[
            {"deal_id": f"d{n}", "amount": amount, "currency": currency, **won_deal}
            for n, (amount, currency) in enumerate(amounts)
        ],
        currency_rates=[
            {
                "currency_code": "GBP",
                "rate_to_eur": Decimal(rate),
                "effective_from": date(y, 1, 1),
            }
            for y, rate in [(2024, "9"), (2027, "1.17")]
        ],
    )
    overall_df = deal_kpis.deal_performance(
        warehouse.fact_deals, warehouse.accounts, by=["all"]
    )
    assert_columns(
        overall_df,
        "won_deals won_eur average_deal_value",
        [(4, Decimal("468.00"), 234.0)],
    )
    with pytest.raises(ValueError, match="colour"):
        deal_kpis.deal_performance(
            warehouse.fact_deals, warehouse.accounts, by=["colour"]
        )


def test_grouped_measure_matches_measure_on_filtered_input(spark, awkward):
    warehouse = Warehouse.read(spark, awkward)

    def assert_grouped_matches_filtered(measure, df):
        predicate = "country_code = 'DE'"
        expected = measure(df.filter(predicate), by=[]).collect()
        grouped_df = (
            measure(df, by=["country_code"]).filter(predicate).drop("country_code")
        )
        assert expected
        assert_same_rows(grouped_df.collect(), expected)

    assert_grouped_matches_filtered(
        partial(trials.activation_funnel, events=warehouse.events), warehouse.accounts
    )
    assert_grouped_matches_filtered(
        deal_kpis.deal_stage_conversion, warehouse.dated_deals
    )
    assert_grouped_matches_filtered(
        engagement.platform_split, warehouse.activity_through("country_code")
    )


def test_upserting_multiple_rates_for_one_currency_creates_contiguous_periods(
    spark, warehouse_of
):
    start_dates = [date(2026, month, 1) for month in (1, 4, 7)]
    current_rate = {
        "currency_code": "GBP",
        "rate_to_eur": 1,
        "effective_from": start_dates[0],
    }
    history_df = warehouse_of(currency_rates=[current_rate]).tables["currency_rates"]
    updates_df = literal_table(
        spark,
        rates.UPDATE_SCHEMA,
        [("GBP", 3, start_dates[2]), ("GBP", 2, start_dates[1])],
    )
    periods = list(zip(start_dates, [*start_dates[1:], None]))
    assert_columns(
        rates.upsert_rates(history_df, updates_df),
        "effective_from effective_to",
        periods,
    )


def test_rolling_calendar_maps_leap_day_to_march_in_non_leap_years(spark):
    calendar_df = calendars.rolling_calendar(
        spark.sql("SELECT DATE '2024-02-29' AS today")
    )
    summary_df = calendar_df.selectExpr(
        "min(full_date)", "max(full_date)", "count_if(in_last_3_months)"
    )
    assert tuple(summary_df.first()) == (
        date(2022, 3, 1),
        date(2025, 3, 1),
        31 + 31 + 29,
    )


def test_funnel_supports_custom_steps_and_conversion_above_100_percent(spark, tmp_path):
    attempts = [
        ("x", "in", "success"),
        ("y", "in", "fail"),
        ("x", "out", None),
        ("y", "out", None),
    ]
    rows = [
        {"event_id": n, "user_id": user_id, "kyc_step": step, "status": status}
        for n, (user_id, step, status) in enumerate(attempts)
    ]
    tables = InputFolder(spark, write_folder(tmp_path, kyc_events=rows))
    steps = ("in", "out")
    progress_df = funnel.user_progress(tables["kyc_events"], steps)
    summary_df = funnel.funnel_summary(progress_df, tables["kyc_users"], steps)
    expected = [("in", 0, 0, None), ("out", 1, 0, None)]
    assert_columns(summary_df, "kyc_step drop_off users_lost reach_rate", expected)
    assert funnel.step_conversion(progress_df, steps).first().conversion_rate == 200


def test_last_outcome_respects_order_and_require_success(spark, tmp_path):
    failed_event = {"user_id": "u", "status": "fail"}
    folder = write_folder(
        tmp_path,
        kyc_users=[{"user_id": "u", "age": 25}],
        kyc_events=[
            failed_event | {"event_id": n, "session_id": f"s{n}", "kyc_step": step}
            for n, step in enumerate(["face_match", "kyc_approved"])
        ],
        kyc_sessions=[
            {"session_id": f"s{n}", "user_id": "u", "session_start": ago(days=n)}
            for n in (0, 1)
        ],
    )
    tables = InputFolder(spark, folder)
    profile_dfs = (tables[name] for name in ("kyc_users", "kyc_devices", "kyc_network"))
    segments_df = segments.user_segments(
        *profile_dfs, age_band=segments.COARSE_AGE_BANDS
    )
    enriched_df = segments.enriched_events(
        tables["kyc_events"], tables["kyc_sessions"], segments_df
    )
    assert segments_df.first().age_band == "26-35"
    assert journeys.last_outcome(enriched_df).first().is_approved == 1
    assert (
        journeys.last_outcome(enriched_df, require_success=True).first().drop_step
        == "kyc_approved"
    )
    outcome_by_time_df = journeys.last_outcome(
        enriched_df, order=["session_start", "event_id"]
    )
    assert outcome_by_time_df.first().drop_step == "face_match"
