"""Generators for small edge-case tables in which nearly every row has a data quality issue.

All values are synthetic, including the deliberately malformed CSV lines. They are sampled from
short lists to produce duplicate keys, ordering ties and values on bucket boundaries.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from funnelhouse.onboarding.steps import STEPS
from funnelhouse.sources.schemas import FEEDS
from funnelhouse.warehouse.model import DEFAULT_AS_OF
from funnelhouse.warehouse.vocabulary import TYPE_BY_SPELLING
from tests.builders import file_lines

BLANK_VALUES = [None, "", "  "]
NON_FINITE = [None, float("nan"), float("inf"), float("-inf")]
COUNTRIES = ["DE", " de", "FR ", "fr", "SE", "ZZ", "XX", *BLANK_VALUES]
TIMES = [
    *(
        DEFAULT_AS_OF - timedelta(days=days, microseconds=offset)
        for days in (-3.5, 0, 0.5, 7, 13.5, 14, 21, 30, 30.5, 44)
        for offset in (-1, 0, 1)
    ),
    datetime(2026, 3, 8, 0, 30),
    datetime(2026, 3, 1, 0, 33),
    datetime(2025, 11, 2, 0, 30),
    datetime(2024, 12, 30),
    datetime(2018, 1, 1),
    None,
    None,
    None,
]


def _ids(prefix: str, count: int) -> list[str | None]:
    valid = [f"{prefix}{n}" for n in range(count)]
    return [
        *valid,
        *valid[:1] * (count // 2),
        f" {prefix}1",
        f"{prefix}2 ",
        f"{prefix}é",
        *BLANK_VALUES,
    ]


def _random_rows(rng: random.Random, count: int, **choices: list) -> list[dict]:
    """Generate random rows, plus exact duplicates and copies with one column resampled."""
    rows = [
        {name: rng.choice(pool) for name, pool in choices.items()} for _ in range(count)
    ]
    near_duplicates = [
        rng.choice(rows) | {name: rng.choice(choices[name])}
        for name in rng.choices(list(choices), k=count // 2)
    ]
    rows += near_duplicates + rng.choices(rows, k=count // 5)
    rng.shuffle(rows)
    return rows


def _deduplicate(rows: list[dict], key: str) -> list[dict]:
    return list({row[key]: row for row in rows}.values())


def _stage_tables(rng: random.Random) -> dict[str, list[dict]]:
    account_ids = [*_ids("a", 40), "UNKNOWN"]
    user_ids = _ids("u", 50)
    batches = {
        "batch_id": [8, 9, 9],
        "loaded_at": [datetime(2026, 5, 20, 2, m) for m in (0, 0, 9)],
    }
    account_rows = _random_rows(
        rng,
        250,
        account_id=account_ids,
        account_name=["Ash, Ltd", ' "Birch" ', "Ünï", *BLANK_VALUES],
        country_code=COUNTRIES,
        city=["Ely ", *BLANK_VALUES],
        industry=["Food", " Food", "Unknown", *BLANK_VALUES],
        employee_band=["20-49", "50-99 ", None],
        segment=["SMB", "smb ", "Mid-Market", *BLANK_VALUES],
        created_at=TIMES,
        trial_start_date=TIMES,
        trial_end_date=TIMES,
        account_status=[
            "active",
            "active",
            " ACTIVE",
            "Churned",
            "cancelled",
            "paused",
            None,
        ],
        acquisition_channel=["Sales-Led", "sales_led", "partner", *BLANK_VALUES],
        batch_id=[1, 2, 3, 5, 6, 9, 9, 9],
    )
    batch_dates = {1: (1, 1), 2: (2, 1), 3: (2, 9), 5: (4, 1), 6: (5, 1), 9: (5, 20)}
    return {
        "stage_geography": _random_rows(
            rng,
            20,
            country_code=[code for code in COUNTRIES if code != "XX"],
            country_name=["Here ", "There", *BLANK_VALUES],
            region=["North", "South", None],
            market=["Alps", "All", *BLANK_VALUES],
            currency=["EUR", "sek", None],
            sales_region=["East", "West ", None],
            **batches,
        ),
        "stage_accounts": [
            row
            | {
                "loaded_at": datetime(
                    2026, *batch_dates[row["batch_id"]], rng.choice((2, 3))
                )
            }
            for row in account_rows
        ],
        "stage_users": _random_rows(
            rng,
            120,
            user_id=user_ids,
            account_id=[*account_ids, "nobody"],
            full_name=[" Kim Roe", *BLANK_VALUES],
            email=["ŁEK@Mail.example ", *BLANK_VALUES],
            job_role=["Admin", "revops ", "unknown", *BLANK_VALUES],
            user_status=["active", "Active ", "invited", None],
            created_at=TIMES,
            last_seen_at=TIMES,
            timezone=["UTC ", None],
            locale=["EN-gb", ""],
            is_admin=[0, 1, 1, 2, None],
            **batches,
        ),
        "stage_deals": _random_rows(
            rng,
            300,
            deal_id=_ids("d", 150),
            account_id=[*account_ids, "nobody"],
            owner_user_id=user_ids[-9:],
            pipeline_id=["p1", "p1 ", "P2", None],
            current_stage_id=["s1", "s10", "s2", "S3", "Unknown", *BLANK_VALUES],
            status=["open", "OPEN", "won", " Won", "lost", "stalled", None],
            created_at=TIMES,
            closed_at=TIMES,
            last_stage_changed_at=TIMES,
            amount=[
                None,
                *map(Decimal, ("0", "0.005", "-0.005", "1.005", "99999999999999.9999")),
            ],
            currency=["EUR", "eur ", "GBP", "SEK", "NOK", "USD", None],
            country_code=COUNTRIES,
            source_system=["Manual", "api", ""],
            **batches,
        ),
        "stage_product_events": _random_rows(
            rng,
            900,
            event_id=[*_ids("e", 700), *BLANK_VALUES * 60],
            event_name=[
                *TYPE_BY_SPELLING,
                "CREATE_deal",
                "LOGIN",
                "login\t",
                "Öppna",
                *BLANK_VALUES,
            ],
            user_id=[*user_ids, "nobody"],
            account_id=[*account_ids[5:], "nobody"],
            deal_id=["d1", " d2", *BLANK_VALUES],
            event_timestamp=TIMES,
            ingested_at=TIMES[-5:],
            event_date=[*TIMES, *[None] * 20],
            platform=["web", "Mobile ", *BLANK_VALUES],
            device_type=["Desktop", None],
            app_version=["1.0 ", "2.0", None],
            country_code=COUNTRIES,
            is_test_event=[0, 0, 0, 0, None, None, 1, 2],
            source_system=["Backend", None],
            **batches,
        ),
    }


def _rates() -> list[dict]:
    columns = ("currency_code", "rate_to_eur", "effective_from", "effective_to")
    periods = [
        ("EUR", Decimal(1), date(2024, 1, 1), None),
        ("GBP", Decimal("1.1"), date(2025, 1, 1), None),
        ("GBP", Decimal("1.3"), date(2026, 4, 20), date(2026, 5, 6)),
        ("GBP", Decimal("1.2"), date(2026, 5, 13), None),
        ("SEK", Decimal("0.085"), date(2025, 1, 1), date(2026, 5, 13)),
        ("NOK", Decimal("0.09"), date(2026, 7, 1), None),
        ("NOK", Decimal("0.08"), date(2026, 10, 1), None),
        ("usd", Decimal("0.9"), date(2025, 1, 1), None),
    ]
    return [dict(zip(columns, period, strict=True)) for period in periods]


def _csv_line(rng: random.Random, feed: str, row: dict) -> str | None:
    def format_field(value: object) -> str:
        if rng.random() < 0.02:
            return rng.choice(
                ['a"b', '"a"b', "2025-02-29 00:00:00.000", "1e3", "٣", " 1", "1."]
            )
        text = (
            value.isoformat(" ", "milliseconds")
            if isinstance(value, datetime)
            else value
        )
        text = "" if text is None else str(text)
        is_quoted = '"' in text or "," in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    line = ",".join(format_field(row.get(name)) for name in FEEDS[feed])
    return rng.choice([*[line] * 25, line + ",", line[:-9], '"' + line, "", " ", None])


def _extract_lines(
    rng: random.Random, staging_tables: dict[str, list[dict]]
) -> list[dict]:
    lines = file_lines("leads/1.csv", "x,y", header="a,b")
    lines += file_lines("users/renamed.csv", "x", header="id") + file_lines(
        "deals/empty.csv"
    )
    lines += file_lines("accounts/headless.csv", "x")[1:]
    for feed in FEEDS:
        rows = staging_tables[f"stage_{feed}"][:120]
        lines += file_lines(
            f"{feed}/1.csv", *(_csv_line(rng, feed, row) for row in rows)
        )
    return lines


def _onboarding_tables(rng: random.Random) -> dict[str, list[dict]]:
    user_ids = [*(f"K{n}" for n in range(70)), "k1", "K1 ", "", "Ké"]
    start_times = [
        None,
        *(datetime(2026, 3, 8, h, 30) for h in (0, 4, 5, 11, 12, 16, 17, 20, 21)),
    ]
    labels = ["a", "A", " a ", "", 'x,"y"\n\r\nz\r', "#\\", "😀", "￮", None]
    sessions = [
        {
            "session_id": f"S{n}",
            "user_id": "K0" if n % 3 == 0 else rng.choice(user_ids),
            "session_start": rng.choice(start_times),
            "time_of_day": rng.choice(["007", "1.50", None]),
        }
        for n in range(120)
    ]
    attempts = _random_rows(
        rng,
        500,
        kyc_step=[*STEPS[:8], *STEPS[1:8], *[STEPS[-1]] * 4, "Face_Match", None],
        status=["success", "fail", "fail", "abandon", "FAIL", None],
        duration_seconds=[0, 1, 30, 30, 90, 120, None],
        retry_count=[0, 0, 1, 5, None],
        error_code=[*labels, None, None],
    )
    events = []
    for event_id, attempt in zip(
        rng.sample(range(-200, 1500), len(attempts)), attempts
    ):
        foreign_keys = {
            name: rng.choice(sessions)[name] for name in ("session_id", "user_id")
        }
        if rng.random() < 0.9:
            foreign_keys["user_id"] = sessions[int(foreign_keys["session_id"][1:])][
                "user_id"
            ]
        if rng.random() < 0.1:
            foreign_keys[rng.choice(list(foreign_keys))] = None
        events.append({"event_id": event_id, **foreign_keys, **attempt})
    profiles = _random_rows(
        rng,
        110,
        user_id=user_ids,
        signup_time=TIMES,
        age=[17, 18, 24, 25, 64, 65, 120, 121, None],
        country=labels,
        acquisition_source=["ads"],
        fraud_risk_score=[-1.0, -0.01, 0.0, 0.2, 0.5, 0.8, 1.0, 1.5, *NON_FINITE],
    )
    devices = _random_rows(
        rng,
        110,
        user_id=user_ids,
        device_type=["mobile", "web", None],
        os=labels[:3],
        device_model=[*labels, "long " * 2000],
        camera_quality_score=[-1, 0, 3, 4, 6, 7, 10, 11, None],
    )
    return {
        "kyc_events": events + rng.choices(events, k=150),
        "kyc_sessions": sessions[:110],
        "kyc_users": _deduplicate(profiles, "user_id"),
        "kyc_devices": _deduplicate(devices, "user_id"),
        "kyc_network": _random_rows(
            rng,
            90,
            user_id=user_ids,
            network_type=["wifi", "3G", "3g", None],
            latency_ms=[-1.0, 0.1, 100.0, 100.0, 200.0, 1000.0, 1000.1, *NON_FINITE],
            packet_loss=[0.0, 0.1, 0.3, 0.7, 1.0, *NON_FINITE],
            upload_speed_mbps=[1e-7, 5.0, 5.0, 5.0, 15.0, 1e7, *NON_FINITE],
        ),
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    staging_tables = _stage_tables(rng)
    return {
        **staging_tables,
        "currency_rates": _rates(),
        "extract_lines": _extract_lines(rng, _stage_tables(rng)),
        **_onboarding_tables(rng),
    }
