"""Exchange rate history: effective-dated rates per currency, where a null end date means current."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.logic import all_not_null, flag
from funnelhouse.operators.dedupe import last_per_key
from funnelhouse.operators.joins import join_rollups, lookup
from funnelhouse.operators.relational import derive, literal_table, stack, summarise
from funnelhouse.sources.schemas import TABLES

RATE_KEY = ("currency_code", "effective_from")
UPDATE_SCHEMA = {
    "currency_code": "string",
    "rate_to_eur": "decimal(12,6)",
    "effective_from": "date",
}

# Seed rates (EUR per unit) and their effective date, for a warehouse with no existing rates.
INITIAL_RATES = {
    "EUR": "1",
    "GBP": "1.17",
    "DKK": "0.134",
    "NOK": "0.087",
    "SEK": "0.088",
}
INITIAL_EFFECTIVE_DATE = date(2024, 1, 1)


def _to_eur(rate_col: str) -> str:
    return f"CAST(round(amount * {rate_col}, 2) AS DECIMAL(18, 2))"


def initial_rates(spark: SparkSession) -> DataFrame:
    """Build a rate history with one open period for each currency in `INITIAL_RATES`."""
    rows = [
        (code, rate, INITIAL_EFFECTIVE_DATE, None, None)
        for code, rate in INITIAL_RATES.items()
    ]
    return literal_table(spark, TABLES["currency_rates"], rows)


def current_rates(rates: DataFrame) -> DataFrame:
    """Return only the latest open rate per currency, so joins do not duplicate deals."""
    open_periods = rates.filter("effective_to IS NULL").selectExpr(
        "currency_code AS currency", "effective_from AS rate_from", "rate_to_eur"
    )
    return last_per_key(open_periods, ["currency"], ["rate_from"])


def conflicting_rates(rates: DataFrame) -> DataFrame:
    """Return currencies with more than one open period, with the number of them in row_count."""
    counts = summarise(
        rates.filter("effective_to IS NULL"), ["currency_code"], row_count="count(*)"
    )
    return counts.filter("row_count > 1")


def convert_deals_to_eur(deals: DataFrame, rates: DataFrame) -> DataFrame:
    """Add amount_eur at the current rate, regardless of deal date, and flag missing rates."""
    return derive(
        lookup(deals, current_rates(rates), ["currency"]),
        amount_eur=_to_eur("rate_to_eur"),
        is_currency_unmapped=flag("rate_to_eur IS NULL"),
    )


def validate_updates(updates: DataFrame) -> None:
    """Raise ValueError if an update has a null required field or a duplicate `RATE_KEY`."""
    key_checks = summarise(
        updates,
        RATE_KEY,
        is_sound=f"count(*) = 1 AND bool_and({all_not_null(UPDATE_SCHEMA)})",
    )
    if invalid_row := key_checks.filter("NOT is_sound").first():
        raise ValueError(
            f"the update of {invalid_row.currency_code} from {invalid_row.effective_from} "
            "is incomplete or repeated"
        )


def upsert_rates(rates: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert rates into the history, closing earlier open periods of each updated currency.

    `updates` has currency_code, rate_to_eur and effective_from. An update replaces the row with the
    same currency and start date, so the operation is idempotent. No history is deleted.
    """
    new_rates = updates.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in UPDATE_SCHEMA.items()
        ),
        "date(effective_from) AS update_from",
    )
    history = stack([rates.join(new_rates, list(RATE_KEY), "left_anti"), new_rates])
    next_update = """min(update_from) OVER (
        PARTITION BY currency_code ORDER BY effective_from DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    end_dated = derive(history, effective_to=f"coalesce(effective_to, {next_update})")
    return end_dated.selectExpr(*rates.columns)


def rate_usage(rates: DataFrame, priced_deals: DataFrame) -> DataFrame:
    """Return every rate period with the count and EUR value of the deals converted at that rate."""
    usage = summarise(
        derive(priced_deals, currency_code="currency", effective_from="rate_from"),
        RATE_KEY,
        deals="count(*)",
        total_eur="sum(amount_eur)",
    )
    return join_rollups(rates, [usage], RATE_KEY).selectExpr(
        *RATE_KEY,
        "effective_to",
        "rate_to_eur",
        "notes",
        "coalesce(deals, 0) AS deal_count",
        "total_eur",
    )


def value_at_historic_rates(priced_deals: DataFrame, rates: DataFrame) -> DataFrame:
    """Sum deal value per currency and quarter at both creation-date and current rates.

    One rate is resolved per currency and day, so overlapping periods never duplicate deals.
    """
    join_keys = ["currency", "created_date"]
    deals = priced_deals.filter(all_not_null([*join_keys, "amount"]))
    periods = rates.withColumnRenamed("currency_code", "currency")
    effective_rates = (
        deals.select(*join_keys)
        .distinct()
        .join(periods, "currency")
        .filter("effective_from <= created_date")
        .filter("effective_to IS NULL OR created_date < effective_to")
    )
    daily = summarise(
        effective_rates, join_keys, historic_rate="max_by(rate_to_eur, effective_from)"
    )
    return summarise(
        lookup(deals, daily, join_keys),
        ["currency", "created_quarter"],
        deal_count="count(*)",
        unpriced_deals="count_if(historic_rate IS NULL)",
        historic_eur=f"sum({_to_eur('historic_rate')})",
        current_eur="sum(amount_eur)",
    )
