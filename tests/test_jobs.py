"""Tests for the merge jobs, onboarding reports, dashboard extracts and CLI."""

from datetime import date
from decimal import Decimal

import pytest

from funnelhouse import cli
from funnelhouse.definitions import get_definition_sql, inline_dependencies
from funnelhouse.kpis import dashboard
from funnelhouse.operators.relational import literal_table
from funnelhouse.plans import merges, onboarding_reports, usage_tables
from funnelhouse.plans.dashboard import TABLE_PREFIX, dashboard_extracts
from funnelhouse.plans.load import read_load_log
from funnelhouse.plans.nightly import published_tables
from funnelhouse.plans.steps import StepFailed, latest_run
from funnelhouse.sources.schemas import FEEDS, ONBOARDING_TABLES
from funnelhouse.sources.store import Store
from funnelhouse.warehouse import queries
from funnelhouse.warehouse.rates import UPDATE_SCHEMA
from tests.awkward import generate_edge_case_tables
from tests.builders import write_folder, write_rows
from tests.compare import (
    assert_matches_definition,
    assert_matches_sql,
    assert_same_rows,
    connect,
)

CURRENT_DEALS = inline_dependencies(
    f"SELECT {', '.join(FEEDS['deals'])} FROM clean_deals"
)


def test_deal_merge_matches_each_snapshot_and_is_idempotent(spark, awkward, tmp_path):
    store = Store(spark, tmp_path / "out")
    deals = generate_edge_case_tables()["stage_deals"]
    next_snapshot = [row | {"batch_id": 12} for row in deals[:100]]
    next_folder = write_folder(tmp_path / "in", stage_deals=deals + next_snapshot)
    for folder in (awkward, awkward, next_folder):
        changes = merges.merge_deal_snapshot(spark, folder, store.root)
        assert_matches_definition(changes, folder, "deal_changes")
        assert_matches_sql(
            merges.open_deals_table(store).read(), connect(folder), CURRENT_DEALS
        )
    with pytest.raises(StepFailed, match="ahead"):
        merges.merge_deal_snapshot(spark, awkward, store.root)


def test_first_snapshot_produces_only_inserts(spark, tmp_path):
    folder = write_folder(tmp_path, stage_deals=[{"deal_id": "d"}])
    changes = merges.merge_deal_snapshot(spark, folder).collect()
    assert [row.change_type for row in changes] == ["insert"]


def test_rate_update_closes_replaces_and_reprices_idempotently(spark, tmp_path):
    old = date(2025, 1, 1)
    new = date(2026, 7, 1)
    later = date(2026, 10, 1)
    history = [("GBP", old), ("GBP", new), ("NOK", later), ("SEK", old)]
    folder = write_folder(
        tmp_path / "in",
        currency_rates=[
            {
                "currency_code": code,
                "effective_from": start,
                "rate_to_eur": 1,
                "notes": "given",
            }
            for code, start in history
        ],
        stage_deals=[
            {"deal_id": f"d{n}", "currency": code, "amount": amount}
            for n, (code, amount) in enumerate(
                [("gbp", 10), ("GBP", None), ("NOK", 10)]
            )
        ],
    )
    store = Store(spark, tmp_path / "out")
    updates = literal_table(spark, UPDATE_SCHEMA, [("GBP", 2, new), ("NOK", 2, new)])
    for _ in range(2):
        rates_df = merges.roll_currency_rates(spark, folder, updates, store.root)
        assert [
            tuple(row) for row in rates_df.orderBy(*rates_df.columns[:2]).collect()
        ] == [
            ("GBP", old, new, 1, "given", 0, None),
            ("GBP", new, None, 2, None, 2, Decimal(20)),
            ("NOK", new, None, 2, None, 0, None),
            ("NOK", later, None, 1, "given", 1, Decimal(10)),
            ("SEK", old, None, 1, "given", 0, None),
        ]
    assert_same_rows(store.read("rate_conflicts").collect(), [("NOK", 2)])
    repriced = queries.clean_deals(spark, published_tables(spark, folder, store.root))
    assert repriced.filter("deal_id = 'd0'").first().amount_eur == 20
    with pytest.raises(StepFailed, match="incomplete or repeated"):
        merges.roll_currency_rates(spark, folder, updates.union(updates), store.root)


@pytest.mark.parametrize(
    ("job", "result", "table_count"),
    [
        (onboarding_reports.funnel_study, "kyc_findings", 17),
        (onboarding_reports.drop_off_report, "kyc_drop_off_by_step", 7),
    ],
)
def test_rerun_overwrites_all_report_tables(
    spark, sample, awkward, tmp_path, job, result, table_count
):
    for folder in (sample("0.001"), awkward):
        assert_matches_definition(job(spark, folder, tmp_path), folder, result)
    names = [path.name for path in tmp_path.iterdir() if path.name != "user_progress"]
    assert len(names) == table_count
    for name in names:
        assert_matches_definition(
            Store(spark, tmp_path).read(name), awkward, f"kyc_{name}"
        )


def test_sources_round_trip_through_export_and_reload(spark, awkward, tmp_path):
    profile = onboarding_reports.export_and_reload(spark, awkward, tmp_path)
    assert_matches_definition(
        profile.drop("column_no"), awkward, "kyc_exported_columns"
    )
    assert_same_rows(
        profile.select(
            "table_name", "column_no", "column_name", "inferred_type"
        ).collect(),
        [
            (table, column_no, *field)
            for table, schema in ONBOARDING_TABLES.items()
            for column_no, field in enumerate(schema.items(), 1)
        ],
    )


@pytest.fixture(scope="module")
def extracts(spark, awkward, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("dashboard"))
    catalogue = dashboard_extracts(spark, awkward, store.root).collect()
    assert {row.kpi for row in catalogue if row.overall_value is not None} == set(
        dashboard.KPIS
    )
    assert len({row.page for row in catalogue}) == 7
    return {name: store.read(TABLE_PREFIX + name) for name in dashboard.SLICERS}


@pytest.mark.parametrize(
    ("kpi", "by", "report", "measure"),
    [
        (
            "trial_activation_rate",
            "industry",
            "trial_activation_rate",
            "activation_rate",
        ),
        (
            "trial_conversion_rate",
            "cohort_month",
            "trial_conversion",
            "conversion_rate",
        ),
        ("monthly_churn_rate", "segment month_label", "monthly_churn", "churn_rate"),
        (
            "active_users",
            "country_code iso_week",
            "weekly_active_users",
            "active_users",
        ),
        (
            "account_growth_rate",
            "segment cohort_month",
            "new_account_growth",
            "growth_rate",
        ),
        ("win_rate", "acquisition_channel", "deal_performance", "win_rate"),
        (
            "average_deal_value",
            "country_code",
            "deal_performance",
            "average_deal_value",
        ),
        ("mean_days_to_close", "segment", "deal_velocity", "mean_days"),
        ("open_eur", "owner_user_id current_stage_id", "open_deal_value", "open_eur"),
        (
            "invite_acceptance_rate",
            "job_role",
            "team_acceptance_and_recency",
            "acceptance_rate",
        ),
    ],
)
def test_extract_kpis_match_reports(extracts, awkward, kpi, by, report, measure):
    slicer, *extra_group_cols = by.split()
    sql = inline_dependencies(
        f"SELECT {', '.join(['slice_value', *extra_group_cols, measure])} FROM {report} "
        f"WHERE slice_by = '{slicer}' AND {measure} IS NOT NULL"
    )
    actual = (
        dashboard.compute_kpi(extracts, kpi, by.split())
        .filter(f"{kpi} IS NOT NULL")
        .collect()
    )
    assert actual
    assert_same_rows(actual, connect(awkward).execute(sql).fetchall())


@pytest.mark.parametrize(
    ("kpi", "table", "formula"),
    [
        ("mean_engagement", "fact_account_activation", "avg(engagement_score_raw)"),
        (
            "mean_days_since_core_event",
            "fact_account_activation",
            "avg(days_since_last_core_event)",
        ),
        (
            "median_hours_to_core_action",
            "trial_accounts",
            "median(round(hours_taken, 1)) FILTER (hours_taken <= 168)",
        ),
    ],
)
def test_extracts_support_multiple_slicers_with_filter(
    extracts, awkward, kpi, table, formula
):
    predicate = "acquisition_channel = 'sales_led'"
    sql = inline_dependencies(
        f"SELECT coalesce(segment, 'Unknown'), country_code, {formula} AS figure "
        f"FROM {table} WHERE {predicate} GROUP BY ALL HAVING figure IS NOT NULL"
    )
    group_cols = ["segment", "country_code"]
    actual = (
        dashboard.compute_kpi(extracts, kpi, group_cols, predicate).dropna().collect()
    )
    assert actual
    assert_same_rows(actual, connect(awkward).execute(sql).fetchall())


def overall_metric_sql(metric_expr, report, slicer="segment"):
    return f"{metric_expr} FROM {report} WHERE slice_by = '{slicer}'"


# Reference SQL for each KPI's overall (unsliced) value, based on the report and table definitions.
OVERALL_METRICS = {
    "new_accounts": "count(*) FROM dim_account",
    "account_growth_rate": overall_metric_sql(
        "100 * sum(new_accounts - prior_accounts) / sum(prior_accounts)",
        "new_account_growth",
    ),
    "active_accounts": "count_if(account_status = 'active') FROM dim_account",
    "trial_conversion_rate": overall_metric_sql(
        "weighted_avg(conversion_rate, trials_started)", "trial_conversion"
    ),
    "monthly_churn_rate": overall_metric_sql(
        "weighted_avg(churn_rate, active_at_start)", "monthly_churn"
    ),
    "trial_activation_rate": "100 * count_if(hours_taken <= 168) / count(*) FROM trial_accounts",
    "median_hours_to_core_action": "median(round(hours_taken, 1)) FROM trial_accounts "
    "WHERE hours_taken <= 168",
    **{
        f"{step}_step_rate": f"completion_rate FROM activation_funnel WHERE step_name = '{step}'"
        for step in dashboard.ACTIVATION_STEPS
    },
    "active_users": "count(DISTINCT user_id) FROM clean_product_events WHERE account_id NOT NULL "
    "AND event_date NOT NULL AND event_name_canonical IS DISTINCT FROM 'login'",
    **{
        f"{name}_adoption_rate": overall_metric_sql(
            "weighted_avg(adoption_rate, active_accounts)",
            f"(FROM feature_adoption WHERE feature = '{name}')",
        )
        for name in dashboard.FEATURE_FLAGS
    },
    "retention_rate": "weighted_avg(retention_rate, cohort_size) FROM cohort_retention",
    "multi_feature_rate": "weighted_avg(multi_feature_rate, account_count) "
    "FROM multi_feature_adoption",
    "admin_engagement_rate": "weighted_avg(engagement_rate, admin_count) FROM admin_engagement",
    "core_event_share": "100 * avg(is_core_event) FROM fact_product_events",
    "win_rate": "100 * sum(is_won) / sum(is_won + is_lost) FROM fact_deals",
    "average_deal_value": "avg(amount_eur) FROM fact_deals WHERE is_won = 1",
    "mean_days_to_close": overall_metric_sql(
        "weighted_avg(mean_days, closed_deals)", "deal_velocity"
    ),
    "open_eur": "sum(amount_eur) FROM fact_deals WHERE is_open = 1",
    "stage_conversion_rate": "weighted_avg(conversion_rate, deals_reached) "
    "FROM deal_stage_conversion",
    "scored_accounts": "count(*) FROM fact_account_activation",
    "mean_engagement": "avg(engagement_score_raw) FROM fact_account_activation",
    "mean_days_since_core_event": "avg(days_since_last_core_event) FROM fact_account_activation",
    "seat_utilisation_rate": "100 * sum(active_users_30d) / sum(total_users_provisioned) "
    "FROM fact_account_activation WHERE total_users_provisioned > 0",
    "invite_acceptance_rate": overall_metric_sql(
        "acceptance_rate", "team_acceptance_and_recency", "all"
    ),
    "churn_risk_rank": "min(risk_rank) FROM churn_risk_ranking",
    "won_eur": "sum(amount_eur) FROM fact_deals WHERE is_won = 1",
    "deals": "count(*) FROM fact_deals",
    "events": "count(*) FROM fact_product_events",
    "flagged_rate": "weighted_avg(flagged_rate, row_count) FROM quality_monitor",
    "unmapped_events": "sum(is_event_unmapped) FROM clean_product_events",
    **dict.fromkeys(("rows_loaded", "rows_rejected", "failed_files"), "0"),
}


def test_overall_kpis_match_definitions(extracts, awkward):
    db = connect(awkward)
    for kpi in dashboard.KPIS:
        expected = db.execute(
            inline_dependencies(f"SELECT '{kpi}', {OVERALL_METRICS[kpi]}")
        ).fetchall()
        assert_same_rows(
            [(kpi, *dashboard.compute_kpi(extracts, kpi).first())], expected
        )


@pytest.mark.parametrize(
    ("kpi", "by", "measure", "report"),
    [
        (
            "retention_rate",
            "cohort_month, week_no",
            "retention_rate",
            "cohort_retention",
        ),
        ("churn_risk_rank", "account_id", "risk_rank", "churn_risk_ranking"),
        (
            "stage_conversion_rate",
            "pipeline_id, current_stage_id",
            "conversion_rate",
            "deal_stage_conversion WHERE conversion_rate NOT NULL",
        ),
        (
            "unmapped_events",
            "event_name_raw",
            "event_count",
            "(SELECT * REPLACE (coalesce(event_name_raw, 'Unknown') AS event_name_raw) "
            "FROM event_name_mapping WHERE is_event_unmapped = 1)",
        ),
    ],
)
def test_dashboard_breakdowns_match_reports(
    extracts, awkward, kpi, by, measure, report
):
    expected = connect(awkward).execute(
        inline_dependencies(f"SELECT {by}, {measure} FROM {report}")
    )
    actual = dashboard.compute_kpi(extracts, kpi, by.split(", ")).collect()
    assert actual
    assert_same_rows(actual, expected.fetchall())


def test_revenue_is_attributed_by_deal_country(extracts, awkward):
    sql = f"SELECT sales_region, market, won_eur FROM ({get_definition_sql('revenue_by_region')})"
    expected = connect(awkward).execute(f"{sql} WHERE grain = 'market'").fetchall()
    revenue_df = dashboard.compute_kpi(extracts, "won_eur", ["sales_region", "market"])
    assert_same_rows(revenue_df.collect(), expected)
    with pytest.raises(ValueError, match="job_role"):
        dashboard.compute_kpi(extracts, "won_eur", ["job_role"])


def run(command, **options):
    cli.main(
        [
            *command.split(),
            *(f"--{n.replace('_', '-')}={v}" for n, v in options.items()),
        ]
    )


def test_cli_computes_kpi_from_its_extract_only(spark, tmp_path, capsys):
    schema = {"segment": "string", "region": "string", "won": "int", "decided": "int"}
    rows = [("smb", "North", 1, 2), ("smb", "North", 0, 6), ("smb", "South", 5, 5)]
    Store(spark, tmp_path).replace(
        TABLE_PREFIX + "deals", literal_table(spark, schema, rows)
    )
    run(
        "dashboard win_rate", published=tmp_path, by="segment", where="region = 'North'"
    )
    assert "smb|12.5|" in capsys.readouterr().out.replace(" ", "")


def test_new_warehouse_end_to_end_from_csv_to_report(spark, tmp_path):
    def write_feed_csv(delivery, feed, *lines):
        path = tmp_path / delivery / feed / "1.csv"
        path.parent.mkdir(parents=True)
        path.write_bytes("\r\n".join([",".join(FEEDS[feed]), *lines]).encode())

    def get_report_event_counts(save_dir):
        options = {
            "input": paths["input"],
            "published": paths["output"],
            "as_of": "2026-06-02",
        }
        run("warehouse account_milestones", save=tmp_path / save_dir, **options)
        report = spark.read.parquet(str(tmp_path / save_dir))
        return report.select("account_id", "total_event_count").collect()

    def get_usage_event_counts():
        count_cols = {
            usage_tables.daily_user_usage: "surface_events",
            usage_tables.weekly_account_usage: "surface_events",
            usage_tables.two_signal_activation: "core_events_in_first_14_days",
        }
        return [
            job(spark, *paths.values()).first()[name]
            for job, name in count_cols.items()
        ]

    paths = {"input": tmp_path / "in", "output": tmp_path / "out"}
    login = ",login,u1,a1,d1,2026-05-30 08:00:00.000,,,,,,,0,"
    # Synthetic CSV files, with one deliberately malformed line.
    account = 'a1,"Ash, Ltd",,,,,,2026-05-29 00:00:00.000,,,active,'
    write_feed_csv("first", "accounts", account, "cut short")
    write_feed_csv("first", "product_events", "e1" + login, "e1" + login)
    write_feed_csv("second", "product_events", "e2" + login)

    run("job create_missing_inputs", input=paths["input"])
    run(
        "job nightly_warehouse_run",
        **paths,
        delivery=tmp_path / "first",
        as_of="2026-06-01",
    )
    assert Store(spark, paths["output"]).read("quarantine_lines").first().line_no == 3
    assert "fact_product_events" in published_tables(spark, *paths.values())
    assert get_report_event_counts("from_the_stored_fact") == [("a1", 1)]

    run(
        "job load_extracts",
        **paths,
        delivery=tmp_path / "second",
        loaded_at="2026-06-02",
    )
    assert "fact_product_events" not in published_tables(spark, *paths.values())
    assert get_report_event_counts("from_the_stage") == [("a1", 2)]
    assert get_usage_event_counts() == [2, 2, 2]

    write_feed_csv("third", "product_events", "e1" + login, "e2" + login, "e3" + login)
    nightly_options = {"delivery": tmp_path / "third", "as_of": "2026-06-03"}
    run("job nightly_warehouse_run --incremental", **paths, **nightly_options)
    assert latest_run(Store(spark, paths["output"]), "increment").status == "SUCCESS"
    assert get_report_event_counts("from_the_extended_fact") == [("a1", 3)]
    assert get_usage_event_counts() == [3, 3, 3]
    loads = {"loads": read_load_log(Store(spark, paths["output"]))}
    by_batch = dashboard.compute_kpi(loads, "rows_loaded", ["batch_id"]).collect()
    assert sorted(by_batch) == [(1, 3), (2, 1), (3, 3)]


def test_report_reads_csv_sources_and_rejects_existing_save_path(
    spark, sample, tmp_path
):
    for name in ("kyc_events", "kyc_users"):
        connect(sample("0.001")).execute(f"COPY {name} TO '{tmp_path / name}.csv'")
    run("onboarding funnel_summary", input=tmp_path, save=tmp_path / "funnel")
    saved = spark.read.parquet(str(tmp_path / "funnel"))
    assert_matches_definition(saved, sample("0.001"), "kyc_funnel_summary")
    with pytest.raises(Exception, match="already exists"):
        run(
            "onboarding funnel_summary", input=tmp_path, save=tmp_path / "kyc_users.csv"
        )


def test_cli_runs_stream_and_requires_as_of_for_nightly_run(spark, tmp_path, capsys):
    write_rows(
        tmp_path / "inbox" / "1.parquet",
        "kyc_events",
        [{"event_id": 1, "user_id": "K7"}],
    )
    run(
        "stream onboarding_outcomes",
        input=tmp_path / "inbox",
        output=tmp_path,
        state_partitions=3,
    )
    assert len(list(tmp_path.glob("progress/*/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert "K7" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("job nightly_warehouse_run", input=tmp_path, output=tmp_path / "out")
    assert "--as-of" in capsys.readouterr().err
