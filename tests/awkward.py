"""Synthetic ticks covering edge cases: ties, nulls, extreme values, midnight and a daylight-saving gap."""

import random
from datetime import date, datetime, time, timedelta

from afterbell.operators.joins import MAX_BROADCAST_SETTING
from afterbell.operators.skew import ROWS_PER_SLICE_SETTING
from tests.ticks import at, to_prices, staged

# Forces the large-data code paths on small tables: a key with over 32 rows is hot, and broadcast joins are disabled.
LARGE_DATA_CONF = {
    ROWS_PER_SLICE_SETTING: "8",
    MAX_BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

DAYS = [date(2020, 3, 8), date(2020, 8, 4), date(2020, 8, 5), date(2020, 8, 6)]
SYMBOLS = ["AAA"] * 12 + ["BBB"] * 3 + ["aaa", "", "AAA ", "Ａ", "\U0001f4c8"]
EXCHANGES = ["NYSE"] * 5 + ["NASDAQ"] * 4 + [""]
PRICES = to_prices(
    *[10, 10.01, 10.02, 10.03] * 8, 9.7, 10.3, 11, 100, None, None, None, 0, -1
)
EXTREME_PRICES = to_prices(
    "999.99999999999999", "0.00000000000001", "77.12345678901237"
)
SIZES = [100, 200, 300] * 4 + [0, -1, 2**31 - 1]
SEQUENCE_NUMBERS = [1, 2, 3, 5] * 4 + [
    -(2**31),
    -65,
    -1,
    0,
    63,
    64,
    66,
    2**20 - 1,
    2**20,
    2**21 + 1,
    2**31 - 1,
]
ANCHOR_HOURS = [0, 2.5, 9.5, 9.5, 10, 12, 16]
OFFSET_SECONDS = [0, 0, 1, 2, 2, 5, 10, 60, 300, 1800]
DELAY_SECONDS = [0, 1, 1, 1, 2, -1, 60, 61, 86_400, 200_000]


def _random_header(rng: random.Random) -> dict:
    day = rng.choice(DAYS)
    symbol = rng.choice(SYMBOLS)
    event_tm = datetime.combine(day, time()) + timedelta(
        hours=rng.choice(ANCHOR_HOURS),
        seconds=rng.choice(OFFSET_SECONDS) - rng.choice(OFFSET_SECONDS[:6]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )
    return {
        "trade_dt": day if rng.random() < 0.95 else rng.choice(DAYS),
        "symbol": symbol,
        "exchange": (
            f"X{rng.randrange(20)}" if symbol == "BBB" else rng.choice(EXCHANGES)
        ),
        "event_tm": event_tm,
        "event_seq_nb": rng.choice(SEQUENCE_NUMBERS),
    }


def _random_event_version(rng: random.Random, header: dict, is_trade: bool) -> dict:
    prices = [
        rng.choice(PRICES if rng.random() < 0.98 else EXTREME_PRICES) for _ in range(2)
    ]
    if None not in prices and rng.random() < 0.9:
        prices.sort()
    sizes = rng.choices(SIZES, k=2)
    columns = (
        ["trade_pr", "trade_size"]
        if is_trade
        else ["bid_pr", "bid_size", "ask_pr", "ask_size"]
    )
    values = dict(
        zip(columns, [prices[0], sizes[0], prices[1], sizes[1]], strict=False)
    )
    return (
        header
        | values
        | {
            "arrival_tm": header["event_tm"]
            + timedelta(seconds=rng.choice(DELAY_SECONDS))
        }
    )


def _ticks(
    rng: random.Random, count: int, is_trade: bool, hot_event_share: float
) -> list[dict]:
    hot_event = {
        "trade_dt": DAYS[2],
        "symbol": "AAA",
        "exchange": "NYSE",
        "event_tm": at("10:00"),
        "event_seq_nb": 2,
    }
    ticks = [_random_event_version(rng, hot_event, is_trade)]
    while len(ticks) < count * hot_event_share:
        ticks.append(
            ticks[0]
            if rng.random() < 0.5
            else _random_event_version(rng, hot_event, is_trade)
        )
    while len(ticks) < count:
        header = _random_header(rng)
        for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
            ticks += [_random_event_version(rng, header, is_trade)] * rng.choice(
                [1, 1, 1, 1, 2, 3]
            )
    rng.shuffle(ticks)
    return ticks


def _generate_staged_events(rng: random.Random, stored_ticks: list[dict]) -> list[dict]:
    duplicates = rng.sample(stored_ticks, len(stored_ticks) // 3)
    corrections = [
        _random_event_version(rng, tick, "trade_pr" in tick)
        for tick in rng.sample(stored_ticks, len(stored_ticks) // 8)
    ]
    new_ticks = _ticks(rng, 100, True, 0) + _ticks(rng, 100, False, 0)
    events = [staged(tick) for tick in duplicates + corrections + new_ticks]
    nullable_columns = sorted(events[0].keys() - {"partition", "bad_rec"})
    for event in rng.sample(events, len(events) // 10):
        event_with_null = event | {rng.choice(nullable_columns): None}
        events += [event_with_null, event_with_null | {"arrival_tm": event["event_tm"]}]
    return events + [
        {"partition": "B", "bad_rec": text}
        for text in ("", "  ", " {", "[1]", "noise", "noise")
    ]


def generate_edge_case_tables(
    seed: int, hot_event_share: float = 0
) -> dict[str, list[dict]]:
    """Generate tick and job status tables. `hot_event_share` is the fraction of stored ticks sharing one event key."""
    rng = random.Random(seed)
    trades = _ticks(rng, 700, True, hot_event_share)
    quotes = _ticks(rng, 1800, False, hot_event_share)
    job_ids = [
        f"EOD_load_{target}_{day}" for target in ("trades", "quotes") for day in DAYS
    ]
    job_runs = [
        {
            "job_id": rng.choice(job_ids),
            "job_status": rng.choice(["succeeded", "failed", "failed", None]),
            "execution_time": rng.choice([at("21:00"), at("22:00"), None]),
        }
        for _ in range(20)
    ]
    events = _generate_staged_events(rng, trades + quotes)
    return {
        "eod_trades": trades,
        "eod_quotes": quotes,
        "staged_events": events,
        "job_runs": job_runs,
    }
