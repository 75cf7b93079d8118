"""Deal KPIs: win rate, velocity, value and stage conversion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.dates import SECONDS_PER_DAY, elapsed_seconds
from funnelhouse.functions.logic import all_not_null, value_if, fill_null
from funnelhouse.functions.numbers import percent, ratio
from funnelhouse.operators.joins import join_rollups
from funnelhouse.operators.ordering import running_totals
from funnelhouse.operators.relational import derive, stack, summarise
from funnelhouse.operators.reshape import ALL, UNKNOWN, summarise_slices
from funnelhouse.warehouse.star import with_attributes

IS_DECIDED = "(is_won = 1 OR is_lost = 1)"
WON_AMOUNT = value_if("is_won = 1", "amount_eur")
OPEN_AMOUNT = value_if("is_open = 1", "amount_eur")
SECONDS_TO_CLOSE = elapsed_seconds("created_at", "closed_at")


def _sliceable(deals: DataFrame, accounts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Enrich deals with any `by` columns they lack, joined from the account dimension."""
    tables = {"fact_deals": deals, "dim_account": accounts}
    return with_attributes(tables, "fact_deals", [name for name in by if name != ALL])


def deal_performance(
    deals: DataFrame,
    accounts: DataFrame,
    by: Sequence[str] = (
        "pipeline_id",
        "country_code",
        "created_quarter",
        "source_system",
        "segment",
        "acquisition_channel",
        "industry",
    ),
) -> DataFrame:
    """Compute win rate and average won deal value. Null amounts are excluded from the average."""
    return summarise_slices(
        _sliceable(deals.filter(IS_DECIDED), accounts, by),
        by,
        won_deals="sum(is_won)",
        lost_deals="sum(is_lost)",
        win_rate=percent("sum(is_won)", "count(*)"),
        won_eur=f"sum({WON_AMOUNT})",
        average_deal_value=ratio(f"sum({WON_AMOUNT})", f"count({WON_AMOUNT})"),
    )


def deal_velocity(
    deals: DataFrame,
    accounts: DataFrame,
    by: Sequence[str] = ("pipeline_id", "country_code", "created_quarter", "segment"),
) -> DataFrame:
    """Compute the mean time from creation to close for won and lost deals, in fractional days."""
    closed_deals = deals.filter(f"{IS_DECIDED} AND days_to_close IS NOT NULL")
    return summarise_slices(
        _sliceable(derive(closed_deals, seconds=SECONDS_TO_CLOSE), accounts, by),
        by,
        closed_deals="count(*)",
        mean_days=ratio("sum(seconds)", f"{SECONDS_PER_DAY} * count(*)"),
    )


def open_deal_value(
    deals: DataFrame,
    accounts: DataFrame,
    by: Sequence[str] = ("pipeline_id", "country_code", "owner_user_id", "segment"),
) -> DataFrame:
    """Compute the count and EUR value of open deals per stage."""
    stage_col = "current_stage_id"
    open_deals = derive(
        deals.filter("is_open = 1"), **{stage_col: fill_null(stage_col, UNKNOWN)}
    )
    return summarise_slices(
        _sliceable(open_deals, accounts, by),
        by,
        [stage_col],
        open_deals="count(*)",
        unvalued_deals="count_if(amount_eur IS NULL)",
        open_eur="sum(amount_eur)",
    )


def deal_stage_conversion(deals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the percentage of deals that advance past each sales pipeline stage.

    Stage history is not stored, so a deal is assumed to have passed all earlier stages.
    With `by`, each group of those deal columns is measured only on the stages present in it.
    """
    pipeline_keys = [*by, "pipeline_id"]
    stage_keys = [*pipeline_keys, "current_stage_id"]
    deals_with_stage = deals.filter(all_not_null(["pipeline_id", "current_stage_id"]))
    counts = summarise(deals_with_stage, stage_keys, deals_at_stage="count(*)")
    reverse_totals = running_totals(
        counts,
        pipeline_keys,
        [F.desc("current_stage_id")],
        deals_reached="deals_at_stage",
        stages="1",
    )
    advanced = "deals_reached - deals_at_stage"
    return reverse_totals.selectExpr(
        *stage_keys,
        "int(stages_total - stages + 1) AS stage_no",
        "deals_at_stage",
        "deals_reached",
        f"{advanced} AS deals_advanced",
        f"{value_if('stages > 1', percent(advanced, 'deals_reached'))} AS conversion_rate",
    )


def revenue_by_region(deals: DataFrame, geography: DataFrame) -> DataFrame:
    """Roll up deal value by market, sales region and grand total, using the deal's own country."""
    country_totals = summarise(
        deals,
        ["country_code"],
        deal_count="count(*)",
        won_deals="sum(is_won)",
        won_eur=f"sum({WON_AMOUNT})",
        open_eur=f"sum({OPEN_AMOUNT})",
        total_eur="sum(amount_eur)",
    )
    region = fill_null("sales_region", UNKNOWN)
    market = fill_null("market", UNKNOWN)
    rollup_rows = join_rollups(
        country_totals, [geography], ["country_code"]
    ).selectExpr(
        f"""stack(3, 'market', {region}, {market},
                     'sales_region', {region}, 'All',
                     'total', 'All', 'All') AS (grain, sales_region, market)""",
        *country_totals.columns,
    )
    total_placeholder = deals.sparkSession.sql(
        "SELECT 'total' AS grain, 'All' AS sales_region, 'All' AS market"
    )
    return summarise(
        stack([rollup_rows, total_placeholder]),
        total_placeholder.columns,
        **{name: f"coalesce(sum({name}), 0)" for name in ("deal_count", "won_deals")},
        **{
            name: f"CAST(sum({name}) AS DECIMAL(28, 2))"
            for name in ("won_eur", "open_eur", "total_eur")
        },
    )
