"""Generate a small random dataset of edge cases: ties, skewed keys, boundary values and unusual text.

All ids, usernames, notes and malformed lines are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import AS_OF, write_dataset

_PLAIN_IDS = [f"t{i}" for i in range(90)]
_ODD_IDS = [
    " t1",
    "T1",
    "t-1",
    'quo"te',
    "com,ma",
    "new\nline",
    "cr\r\nlf",
    "a\\b",
    "\U0001f4b1x",
    "\uffeex",
    "#hash",
]
_IDS = _PLAIN_IDS + _ODD_IDS
_SKEWED_IDS = ["flood-both", "flood-both", "flood-broker", "flood-exchange", ""]
_SYMBOLS = [
    "ZORVAK",
    "ZORVAK",
    " zorvak ",
    "ABC",
    "abcé",
    "ABC\t",
    "\u00a0ABC",
    "",
    "all",
]
_SIDES = ["BUY", "BUY", "SELL", " buy", "?", ""]
_PRICES = [
    "10.00",
    "10.00",
    "10.00",
    "10.01",
    "10.10",
    "10.11",
    "11.00",
    "11.01",
    "0.01",
    "99999999.99",
]
_QUANTITIES = [100, 100, 100, 200, 300, 7, 2_147_483_647]

# Daylight saving time in New York skips from 02:00 to 03:00 on 10 March 2024.
_TRADING_TIMES = [
    datetime(2024, 3, 10, 2, 29),
    datetime(2024, 3, 17, 23, 58),
    datetime(2024, 3, 28, 12),
    datetime(2024, 4, 2, 9),
]
_LOAD_TIMES = [
    datetime(2024, 3, 9, 14, 30) + timedelta(hours=hours)
    for hours in (0, 4, 12, 24, 48, 48.001, 200, 470)
]
_RUN_TIMES = [
    datetime(2024, 3, 1),
    *_LOAD_TIMES[1:5],
    datetime(2024, 3, 20),
    datetime(2024, 3, 27),
    AS_OF,
]
_DURATION_HOURS = (-0.05, 0, 0.05, 2, 4, 4.05, 24, 72, 300)
_DURATIONS = [
    timedelta(hours=hours, microseconds=micros)
    for hours in _DURATION_HOURS
    for micros in (0, 1)
]

_NOTES = [
    None,
    "",
    " ",
    'stale quote, said "done"',
    "a\\b\r\nc\rd\n",
    "ตรวจแล้ว",
    "NULL",
    "\\N",
    '""',
    "x" * 12_000,
]
_OWNERS = [None, "", "ops.one", " OPS.One ", "ops.two"]
_BAD_LINES = [
    "",
    "trade_id,symbol,side,quantity,price,traded_at",
    "a,ABC,BUY,1,1,2024-03-29 10:00:00,",
    "a,,BUY,1,1,2024-03-29 10:00:00",
    "a,ELEVENCHARS,BUY,1,1,2024-03-29 10:00:00",
    *(
        f"a,ABC,BUY,{quantity},1,2024-03-29 10:00:00"
        for quantity in ("+1", " 1", "1.0", "٣", "2147483648", "1\n")
    ),
    *(
        f"a,ABC,BUY,1,{price},2024-03-29 10:00:00"
        for price in ("1.", ".5", "1e2", "NaN", "99999999.995", "9" * 60)
    ),
    *(
        f"a,ABC,BUY,1,1,{time}"
        for time in (
            "2023-02-29 10:00:00",
            "0000-01-01 00:00:00",
            "2024-03-29 24:00:00",
        )
    ),
    *(
        f"a,ABC,BUY,1,1,{time}"
        for time in (
            "2024-03-29 23:59:60",
            "2024-03-29T10:00:00",
            "2024-03-29 10:00:00\r",
        )
    ),
]
_EDGE_CASE_LINES = [
    f"pad,abc, buy,{'0' * 50}7,{'0' * 50}1.005{'0' * 50},2024-03-10 02:30:00",
    "negative,ABC,SELL,-2147483648,-0.005,0001-01-01 00:00:00",
    "largest,ABC,SELL,2147483647,99999999.994999,1582-10-10 23:59:59",
    "\U0001f4b1" * 36 + ",ABC,BUY,1,1,9999-12-31 23:59:59",
]


def write_edge_case_dataset(output_dir: Path, seed: int) -> str:
    """Write an edge-case dataset. The rows are deterministic for a given seed."""
    rng = random.Random(seed)
    raw_feeds = _random_raw_feeds(rng)
    return write_dataset(
        output_dir,
        raw_broker_trades=raw_feeds["broker"],
        raw_exchange_trades=raw_feeds["exchange"],
        inbound_lines=_random_inbound_lines(rng),
        break_resolutions=[_random_log_entry(rng, 3 * i - 20) for i in range(110)],
        break_actions=[
            _random_action(rng, action_id)
            for action_id in rng.sample(range(5_000), 450)
        ],
        listed_symbols=[("ZORVAK",), ("ABC",), ("NEVER",)],
        scheduled_runs=[(run_time,) for run_time in _RUN_TIMES],
    )


def _random_trade_terms(rng: random.Random) -> tuple:
    pick = rng.choice
    delay = timedelta(
        seconds=pick([0, 0, 30, 60, 120, 300, 601]), microseconds=pick([0, 0, 1])
    )
    return (
        pick(_SYMBOLS),
        pick(_SIDES),
        pick(_QUANTITIES),
        Decimal(pick(_PRICES)),
        pick(_TRADING_TIMES) + delay,
    )


def _random_raw_feeds(rng: random.Random) -> dict[str, list[tuple]]:
    pick = rng.choice
    feeds: dict[str, list[tuple]] = {"broker": [], "exchange": []}
    for trade_id in _IDS + _SKEWED_IDS * 25:
        base_terms = _random_trade_terms(rng)
        for source, rows in feeds.items():
            if trade_id.startswith("flood-") and trade_id not in (
                "flood-both",
                f"flood-{source}",
            ):
                continue
            for _ in range(pick([0, 1, 1, 1, 2, 3])):
                symbol, side, quantity, price, traded_at = (
                    base_terms if rng.random() < 0.7 else _random_trade_terms(rng)
                )
                quantity, price = pick(
                    [(quantity, price)] * 18 + [(0, price), (quantity, -price)]
                )
                loaded_at = pick([*_LOAD_TIMES, _LOAD_TIMES[-1], None])
                rows += [
                    (trade_id, symbol, side, quantity, price, traded_at, loaded_at)
                ] * pick([1, 1, 1, 2])
        if rng.random() < 0.2:
            feeds["broker"].append(
                (f"copy{len(feeds['broker'])}", *base_terms, _LOAD_TIMES[0])
            )

    for i in range(160):
        traded_at = _TRADING_TIMES[1] + timedelta(
            seconds=30 * rng.randrange(24), microseconds=pick([0, 0, 0, 1])
        )
        orphan = (
            f"O-{i}",
            "ABC",
            "BUY",
            pick([100, 100, 200, 300]),
            Decimal(5),
            traded_at,
            pick(_LOAD_TIMES),
        )
        feeds[pick(list(feeds))].append(orphan)
    for i, (source, quantity) in enumerate(
        [("broker", 300), ("exchange", 100), ("exchange", 200)]
    ):
        split_trade = (
            f"split-{i}{i}",
            "ABC",
            "SELL",
            quantity,
            Decimal(6),
            _TRADING_TIMES[0],
            _LOAD_TIMES[0],
        )
        feeds[source] += [split_trade, split_trade]
    return feeds


def _random_inbound_lines(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    lines = [("custodian", "other.csv", _EDGE_CASE_LINES[0])]
    lines += [("broker", "unusual.csv", text) for text in _EDGE_CASE_LINES]
    lines += [("exchange", "0.csv", text) for text in _BAD_LINES]
    for _ in range(120):
        *fields, traded_at = _random_trade_terms(rng)
        trade_id = pick([*_PLAIN_IDS, *_SKEWED_IDS[:4] * 9, "new"])
        text = ",".join(map(str, [trade_id, *fields, traded_at.replace(microsecond=0)]))
        file_name = "0.csv" if ",," in text else pick(["0.csv", "1.csv", "1.csv", ""])
        lines.append((pick(["broker", "exchange"]), file_name, text))
    return [(i, *line) for i, line in enumerate(lines)]


def _random_log_entry(rng: random.Random, break_id: int) -> tuple:
    pick = rng.choice
    detected_at = pick([AS_OF, AS_OF, pick(_RUN_TIMES)]) - pick(_DURATIONS)
    return (
        break_id,
        pick([*_PLAIN_IDS[:60], *_SKEWED_IDS * 5, "nowhere"]),
        pick(
            [
                "PRICE_MISMATCH",
                "QTY_MISMATCH",
                "MISSING_FROM_BROKER",
                "MATCHED",
                "other",
            ]
        ),
        pick(["HIGH", "HIGH", "MEDIUM", "LOW", "high", ""]),
        pick([detected_at] * 5 + [None]),
        pick([detected_at + pick(_DURATIONS), None]),
        pick(_OWNERS),
        pick(_NOTES),
        pick(
            [
                "OPEN",
                "OPEN",
                "IN_PROGRESS",
                "RESOLVED",
                "RESOLVED",
                "resolved",
                "UNASSIGNED",
                None,
            ]
        ),
    )


def _random_action(rng: random.Random, action_id: int) -> tuple:
    pick = rng.choice
    return (
        action_id,
        pick([*_IDS, *_SKEWED_IDS * 4, "nowhere"]),
        pick(["OWN", "OWN", "ESCALATE", "ESCALATE", "ESCALATE", "RESOLVE", "own"]),
        pick(_OWNERS),
        pick(_NOTES),
        AS_OF - timedelta(minutes=rng.randrange(12)),
    )
