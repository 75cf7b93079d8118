"""The static date dimension, and a rolling reporting calendar anchored to the latest load date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions import dates
from funnelhouse.functions.logic import flag, literal
from funnelhouse.operators.relational import derive

FIRST_DAY = date(2019, 1, 1)
LAST_DAY = date(2030, 12, 31)

# The first and last day of each reporting period. Trailing months include all of today's month.
PERIODS = {
    **{
        f"last_{n}_months": (
            f"add_months(trunc(today, 'month'), {1 - n})",
            "last_day(today)",
        )
        for n in (3, 6, 12)
    },
    "mtd": ("trunc(today, 'month')", "today"),
    "qtd": ("trunc(today, 'quarter')", "today"),
    "ytd": ("trunc(today, 'year')", "today"),
}


def dim_date(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build one row per day, with ISO weeks and English names. Fiscal years are calendar years."""
    days = spark.sql(
        f"SELECT explode(sequence({literal(start)}, {literal(end)})) AS day"
    )
    return derive(
        days,
        date_sk=dates.date_key("day"),
        full_date="day",
        day_of_week_num=dates.weekday_number("day"),
        day_name=dates.weekday_name("day"),
        day_of_month="day(day)",
        week_of_year="weekofyear(day)",
        iso_week_label=dates.iso_week_label("day"),
        month_number="month(day)",
        month_name="date_format(day, 'MMMM')",
        month_label=dates.month_label("day"),
        quarter_number="quarter(day)",
        quarter_label=dates.quarter_label("day"),
        year_number="year(day)",
        is_weekend=flag(dates.is_weekend("day")),
        is_weekday=flag(f"NOT {dates.is_weekend('day')}"),
        fiscal_year="year(day)",
        fiscal_quarter="quarter(day)",
    ).drop("day")


def latest_load_date(staged_df: DataFrame) -> DataFrame:
    """Return a single row with the table's latest load date as `today`."""
    return staged_df.selectExpr("date(max(loaded_at)) AS today")


def _years_from_today(years: int) -> str:
    """Return SQL for `today` offset by `years`; 29 February becomes 1 March in non-leap years."""
    return (
        f"date_add(make_date(year(today) + {years}, month(today), 1), day(today) - 1)"
    )


def rolling_calendar(
    today: DataFrame, years_back: int = 2, years_ahead: int = 1
) -> DataFrame:
    """Build one row per day around `today`, with indexes from the start date and period flags."""
    bounds = derive(
        today, first=_years_from_today(-years_back), last=_years_from_today(years_ahead)
    )
    week_start = dates.week_start("day")
    return derive(
        derive(bounds, day="explode(sequence(first, last))"),
        full_date="day",
        year_number="year(day)",
        year_index="year(day) - year(first) + 1",
        quarter_label="concat('Q', quarter(day))",
        month_number="month(day)",
        month_short="monthname(day)",
        year_month=dates.month_label("day"),
        year_month_key=dates.month_key("day"),
        year_month_index="(year(day) - year(first)) * 12 + month(day) - month(first) + 1",
        day_of_month="day(day)",
        weekday_number=dates.weekday_number("day"),
        weekday_short="dayname(day)",
        is_weekend=dates.is_weekend("day"),
        week_start=week_start,
        week_end=f"date_add({week_start}, 6)",
        iso_week_number="weekofyear(day)",
        iso_year=dates.iso_year("day"),
        iso_year_week=dates.iso_week_label("day", "-W"),
        iso_year_week_key=f"{dates.iso_year('day')} * 100 + weekofyear(day)",
        year_week_index=f"int(datediff({week_start}, {dates.week_start('first')}) DIV 7) + 1",
        **{
            f"in_{name}": f"day BETWEEN {start} AND {end}"
            for name, (start, end) in PERIODS.items()
        },
    ).drop("today", "first", "last", "day")


def reporting_periods(today: DataFrame) -> DataFrame:
    """Return one row per period_name, with its first_date and last_date."""
    stack_args = ", ".join(
        f"'{name}', {start}, {end}" for name, (start, end) in PERIODS.items()
    )
    periods = today.selectExpr(f"stack({len(PERIODS)}, {stack_args})")
    return periods.toDF("period_name", "first_date", "last_date")
