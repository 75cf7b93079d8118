"""Jobs that publish and query the dashboard extracts."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.logic import literal
from funnelhouse.kpis import dashboard
from funnelhouse.kpis.extracts import Extracts, usage_per_user
from funnelhouse.operators.relational import stack, summarise
from funnelhouse.plans.load import read_load_log
from funnelhouse.plans.nightly import published_tables
from funnelhouse.plans.steps import output_store, run_step, run_steps, write_tables
from funnelhouse.session import checkpoint
from funnelhouse.sources.store import Store
from funnelhouse.warehouse import activation, quality, star
from funnelhouse.warehouse.model import DEFAULT_AS_OF, Warehouse

TABLE_PREFIX = "dashboard_"

_EVENT_COLUMNS = (
    "account_id",
    "user_id",
    "event_name_canonical",
    "feature_category",
    "is_core_event",
    "event_timestamp",
    "event_date_sk",
    "event_year_month",
    "platform",
    "country_code",
    "event_count",
)


def _event_rows(warehouse: Warehouse) -> DataFrame:
    """Return the event fact rows, checkpointed for reuse unless the table is already stored."""
    events = warehouse.activity_through("country_code").selectExpr(*_EVENT_COLUMNS)
    return events if "fact_product_events" in warehouse.tables else checkpoint(events)


def _checked_events(warehouse: Warehouse) -> DataFrame:
    staged = warehouse.tables["stage_product_events"]
    return checkpoint(
        quality.event_checks(staged, warehouse.spellings, ["event_name_raw"])
    )


def _kpi_catalogue(extracts: Mapping[str, DataFrame]) -> DataFrame:
    def compute_extract_kpis(name: str, df: DataFrame) -> DataFrame:
        kpi_structs = ", ".join(
            f"struct('{page}' AS page, '{kpi}' AS kpi, double({formula}) AS overall_value)"
            for page, kpis in dashboard.PAGES.items()
            for kpi, (extract, formula) in kpis.items()
            if extract == name
        )
        return summarise(
            df, [], row_count="count(*)", kpis=f"array({kpi_structs})"
        ).selectExpr(
            "inline(kpis)",
            f"{literal(TABLE_PREFIX + name)} AS table_name",
            f"{literal(', '.join(dashboard.SLICERS[name]))} AS slicers",
            "row_count",
        )

    return stack(compute_extract_kpis(name, df) for name, df in extracts.items())


def dashboard_extracts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the extracts for the seven dashboard pages and return the KPI catalogue.

    The catalogue has one row per page and KPI: its unfiltered value, computed from the stored
    extract, and that extract's name, slicers and row count.
    """
    store = output_store(spark, output, "dashboard")
    warehouse = Warehouse(published_tables(spark, folder, store.root), as_of)
    input_steps = {
        "account_rows": lambda: checkpoint(warehouse.dim_account),
        "user_rows": lambda: checkpoint(warehouse.users),
        "deal_rows": lambda: checkpoint(star.dated_deals(warehouse.priced_deals)),
        "event_rows": lambda: _event_rows(warehouse),
        "usage_rows": lambda: checkpoint(
            usage_per_user(warehouse.events, as_of.date())
        ),
        "checked_events": lambda: _checked_events(warehouse),
    }
    accounts, users, deals, events, usage, checks = run_steps(
        spark, input_steps
    ).values()
    scored = activation.with_seat_counts(
        activation.account_health(accounts, events, deals, as_of), users
    )
    health = run_step("account_health", lambda: checkpoint(scored))
    load_log = read_load_log(store)
    extracts = Extracts(
        warehouse, health, accounts, users, deals, events, usage, checks, load_log
    )
    builders = {
        TABLE_PREFIX + name: getattr(extracts, name) for name in dashboard.SLICERS
    }
    written = write_tables(store, **builders)
    return _kpi_catalogue(
        {name: written[TABLE_PREFIX + name] for name in dashboard.SLICERS}
    )


def query_stored_kpi(
    spark: SparkSession,
    output: str,
    kpi: str,
    by: Sequence[str] = (),
    where: str = "true",
) -> DataFrame:
    """Compute one KPI from the extracts stored at `output`, grouped by any of its slicers."""
    extract_name = dashboard.KPIS[kpi].extract
    extract_df = Store(spark, output).read(TABLE_PREFIX + extract_name)
    return dashboard.compute_kpi({extract_name: extract_df}, kpi, by, where)
