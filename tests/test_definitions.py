"""Compare every query with its SQL definition on both sample and edge-case tables."""

import re

import pytest

from funnelhouse.definitions import list_definitions, get_definition_sql
from funnelhouse.kpis import queries as kpis
from funnelhouse.onboarding import queries as onboarding
from funnelhouse.operators import joins
from funnelhouse.plans import load, merges, onboarding_reports, remap, usage_tables
from funnelhouse.warehouse import queries as warehouse
from tests.compare import assert_matches_definition

QUERIES = {
    prefix + name: function
    for prefix, module in [
        ("", warehouse),
        ("", kpis),
        ("", usage_tables),
        ("kyc_", onboarding),
    ]
    for name, function in vars(module).items()
    if prefix + name in list_definitions()
} | {
    "extract_rejects": load.extract_rejects,
    "stage_account_extract": load.stage_account_extract,
    "load_log": load.load_extracts,
    "deal_changes": merges.merge_deal_snapshot,
    "remapped_values": remap.remap_unknown_keys,
    "kyc_table_audit": onboarding_reports.table_audit,
}

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_definition_on_sample_tables(spark, sample, name):
    assert_matches_definition(
        QUERIES[name](spark, sample("0.01")), sample("0.01"), name
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_definition_on_edge_cases_with_distributed_plan(
    spark, awkward, as_if_large, configure, capsys, monkeypatch, name
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    # This time zone has midnight DST transitions on two dates that appear in the edge-case data.
    configure("spark.sql.session.timeZone", "America/Havana")
    result_df = QUERIES[name](spark, awkward)
    result_df.explain()
    assert not UNSCALABLE_OPERATORS.search(capsys.readouterr().out)
    assert_matches_definition(result_df, awkward, name)


def test_definition_sql_includes_only_its_dependencies():
    statement = get_definition_sql("dim_account")
    assert statement.index("clean_geography AS") < statement.index("clean_accounts AS")
    assert "clean_deals" not in statement
