"""Test data builders. All symbols, prices and responses are synthetic, including the malformed ones."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlewick import schemas
from candlewick.sources.inputs import INPUT_SCHEMAS, input_path

NAN, INF = float("nan"), float("inf")
FIRST_DAY = date(2025, 1, 1)
CLOSES_SCHEMA = schemas.build_schema(
    symbol=schemas.TEXT, date=schemas.DATE, close=schemas.DOUBLE
)


def day(number):
    return FIRST_DAY + timedelta(days=number)


def hour(number):
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(hours=number)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples in schema order, or from dicts whose missing columns default to null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_bar(symbol, bar_date, close, loaded=0, **overrides):
    """Build a Bronze row. ``bar_date`` is a day offset or a date string; ``loaded`` is the ingestion time as an hour offset."""
    date_str = day(bar_date).isoformat() if isinstance(bar_date, int) else bar_date
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    defaults = {
        "volume": 100,
        "vwap": 0.0,
        "source": "test_feed",
        "ingested_at": hour(loaded),
    }
    return {"symbol": symbol, "date": date_str, **prices, **defaults, **overrides}


def bronze(spark, bars):
    return table(spark, schemas.BRONZE, bars)


def make_closes(spark, **series):
    """Build a shuffled DataFrame of closes, with one symbol per keyword argument and dates two days apart."""
    rows = [
        (symbol, day(2 * i), close)
        for symbol, closes in series.items()
        for i, close in enumerate(closes)
    ]
    random.Random(0).shuffle(rows)
    return table(spark, CLOSES_SCHEMA, rows)


def watchlist(spark, *symbols):
    return table(spark, schemas.WATCHLIST, [(symbol,) for symbol in symbols])


def daily_response(request_id, symbol, run_date, body, status=200, fetched=0):
    payload = json.dumps(body) if isinstance(body, dict) else body
    return (request_id, symbol, run_date, status, hour(fetched), payload)


def make_range_response(request_id, symbol, body, status=200, fetched=0):
    payload = json.dumps({"results": body}) if isinstance(body, list) else body
    return (
        request_id,
        symbol,
        "2025-01-01",
        "2026-03-14",
        status,
        hour(fetched),
        payload,
    )


def to_epoch_millis(bar_date):
    return (bar_date - date(1970, 1, 1)).days * 86_400_000


def random_walk(length, seed, start=100.0, step=0.02):
    rng = random.Random(seed)
    close = start
    closes = []
    for _ in range(length):
        close *= math.exp(rng.gauss(0, step))
        closes.append(round(close, 4))
    return closes


def write_inputs(folder, **tables):
    """Write every input table to ``folder``. Tables that are not provided are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            input_path(folder, name),
            row_group_size=500,
        )
    return str(folder)


def make_edge_case_inputs():
    """Build input tables covering ties, duplicates, nulls, unusual symbols, very old dates and malformed responses."""
    rng = random.Random(7)
    last_day = (date(2026, 3, 13) - FIRST_DAY).days
    series = {
        "HOT": random_walk(420, 1),
        "WILD": random_walk(400, 2, step=0.08),
        "hot": random_walk(90, 3),
        " HOT": random_walk(40, 4),
        "": random_walk(35, 5),
        "Ａ": random_walk(70, 6),
        "\U0001d400": random_walk(70, 6),
        "FLAT": [0.1] * 120,
        "FLOOR": [0.01] * 60,
        "CEILING": [1e6] * 60,
        "HALTED": [*random_walk(60, 7), *[33.3] * 70, *random_walk(40, 8, start=33.3)],
        "RISING": [10 + i / 10 for i in range(80)],
        "SAW": [10.0, 11.0] * 50,
        "LONE": [5.0],
    }
    bars = []
    for symbol, closes in series.items():
        for i, close in enumerate(closes):
            day_offset = last_day - len(closes) + i
            if rng.random() < 0.95 or symbol == "LONE":
                delay_hours = rng.choice([0] * 30 + [24 * 40])
                volume = rng.choice([None, -5, 2**53 + 1, *range(1000, 1020)])
                overrides = {
                    "volume": volume,
                    "open": rng.choice([None, NAN, close * 2, *[close] * 20]),
                }
                bars.append(
                    make_bar(
                        symbol,
                        day_offset,
                        close,
                        (day_offset - 365) * 24 + delay_hours,
                        **overrides,
                    )
                )
    for original in rng.sample(
        [row for row in bars if row["symbol"] in ("HOT", "WILD")], 150
    ):
        reingested_at = original["ingested_at"] + timedelta(
            minutes=rng.choice([0, 1, 90, 100_000])
        )
        close = rng.choice(
            [
                original["close"],
                original["close"] * 1.01,
                original["close"] * 10,
                0.0,
                None,
                -1.0,
            ]
        )
        bars.append({**original, "close": close, "ingested_at": reingested_at})
    bars += [
        make_bar(
            "HOT", last_day - 3, 50.0 + rng.randrange(2), rng.randrange(6000) / 600
        )
        for _ in range(900)
    ]
    bars += [
        make_bar("REMOTE", date_str, 7.0 + i)
        for i, date_str in enumerate(["1582-10-10", "1899-12-31", "1969-12-31"])
    ]
    invalid_dates = [
        None,
        "",
        "2026-02-30",
        "2026-3-6",
        "2026-03-06 ",
        "2026-03-06\n",
        "20260306",
        "+2026-03-06",
    ]
    bars += [make_bar("HOT", date_str, 9.0) for date_str in invalid_dates * 2] + [
        make_bar(None, 3, 9.0),
        make_bar("VOID", last_day, 0.0),
    ]

    bodies = [{"close": 12.5, "volume": 1.5e7}, {"close": " 12.5 ", "open": None}, {}]
    bodies += [{"close": "n/a"}, "{bad", "[]", None]
    daily_responses = [
        daily_response(
            request_id,
            rng.choice(["HOT", "HOT", "WILD", "VOID", "NEW", ""]),
            rng.choice(["2026-03-12", "2026-03-13", "2026-03-13", "13/03/2026"]),
            rng.choice(bodies),
            rng.choice([200] * 5 + [204, 403, 404, 500, None]),
            rng.randrange(24) / 4,
        )
        for request_id in range(150)
    ]
    daily_responses.append(daily_response(150, "HOT", "2026-03-08", {}, 404))

    def make_results():
        valid_results = [
            {
                "t": to_epoch_millis(day(last_day - days_ago)) + 86_399_999,
                "c": 40 + rng.randrange(3),
            }
            for days_ago in range(25)
        ]
        return [
            *valid_results,
            None,
            5,
            {"c": 1},
            {"t": "0", "c": 1},
            {"t": 0, "c": "x"},
            {"t": 1e18, "c": 1},
            valid_results[0],
        ]

    range_responses = [
        make_range_response(i, symbol, make_results())
        for i, symbol in enumerate(["HOT", "HOT", "VOID", "NEW"])
    ]
    range_responses += [
        make_range_response(10, "WILD", make_results(), 500),
        make_range_response(11, "SAW", []),
        make_range_response(12, "X", "{"),
    ]

    incoming_bars = [
        *[make_bar("HOT", last_day, 51.0)] * 2,
        make_bar("NEW", 1, NAN),
        make_bar("NEW", 2, 0.001),
        make_bar("NEW", 2, 3.0),
    ]
    incoming_bars += [
        make_bar(None, 1, 1.0),
        make_bar("HOT", None, None),
        make_bar("HOT", last_day - 3, 1.0, source=None),
        *bars[:20],
    ]
    request_times = [
        datetime(2025, 12, 31, 23, 59, 59, tzinfo=UTC),
        hour(0),
        hour(24 * 72 + 23),
        hour(24 * 900),
    ]
    tickers = [*series, "HOT", "HOT", None, "?"]
    presets = ["1M", "3M", "1Y", "YTD", None, "6m"]
    chart_requests = [
        (i, rng.choice(tickers), rng.choice(presets), requested_at)
        for i, requested_at in enumerate(request_times * 25)
    ]
    numeric_strings = [
        "1.5",
        " -2e3 ",
        "+.5",
        "7.",
        "nan",
        "inf",
        "1e999",
        "$3",
        "1,000",
        "1d",
        "0x10",
        "",
        None,
        "1e19",
        "١",
    ]
    timestamp_strings = [
        "2020-01-02 03:04:05",
        "2020-01-02 03:04:05.123456",
        "2020-01-02 24:00:00",
        "2020-01-02",
        "NaT",
    ]
    archived_prices = [
        (
            "OLD",
            ["2020-01-02", *invalid_dates][i % 9],
            *[numeric_str] * 6,
            None,
            timestamp_strings[i % 5],
            timestamp_strings[(i + 1) % 5],
        )
        for i, numeric_str in enumerate(numeric_strings)
    ]
    return {
        "bronze_bars": bars,
        "incoming_bars": [
            {**row, "batch_id": i % 3} for i, row in enumerate(incoming_bars)
        ],
        "daily_responses": daily_responses,
        "range_responses": range_responses,
        "watchlist": [
            (symbol,) for symbol in ("HOT", "WILD", "FLAT", "", "REMOTE", "LONE")
        ],
        "chart_requests": chart_requests + chart_requests[:10],
        "archived_prices": archived_prices,
        "market_holidays": [
            (date(2025, 12, 25), "Winter"),
            (date(2026, 1, 1), None),
            (date(2026, 1, 3), "Saturday"),
        ],
    }


def make_extreme_price_inputs():
    """Extend ``make_edge_case_inputs`` with BAD_* symbols whose closes pass cleaning but break floating-point arithmetic."""
    tables = make_edge_case_inputs()
    last_day = (date(2026, 3, 12) - FIRST_DAY).days
    for name, extreme_value in {
        "NAN": NAN,
        "INF": INF,
        "HUGE": 1.7e308,
        "TINY": 5e-324,
    }.items():
        for stride in (1, 9):
            for i, close in enumerate(random_walk(150, name)):
                bronze_close = extreme_value if i % stride == 0 else close
                tables["bronze_bars"].append(
                    make_bar(
                        f"BAD_{name}_{stride}",
                        last_day - i,
                        bronze_close,
                        loaded=24 * (70 - i),
                    )
                )
                tables["incoming_bars"].append(
                    make_bar(f"BAD_{name}_{stride}", last_day - i, close, batch_id=9)
                )
    return tables
