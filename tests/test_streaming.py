import random
from collections import Counter
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from candlewick import schemas
from candlewick.operators.cleaning import to_silver, filter_valid_rows
from candlewick.operators.indicators import MAX_WINDOW_ROWS, to_gold
from candlewick.operators.series import get_last_rows
from candlewick.operators.signals import to_signals
from candlewick.plans import loading
from candlewick.sources import folders
from candlewick.streaming import jobs
from candlewick.streaming.bars import SilverSink
from candlewick.streaming.feed import BronzeSink, HealthSink
from candlewick.streaming.landing import Landing, replay
from candlewick.streaming.signals import (
    AlertSubscriber,
    LatestIndicatorsSubscriber,
    SeriesSink,
)
from tests.building import (
    make_bar,
    bronze,
    daily_response,
    day,
    hour,
    random_walk,
    table,
)
from tests.comparing import assert_same_rows, formatted_plan


@pytest.fixture
def landing(tmp_path):
    return Landing(str(tmp_path / "landing"), files_per_batch=1)


def write_to_landing(landing, df):
    df.coalesce(1).write.parquet(landing.folder, "append")


def make_daily_responses(spark, *rows):
    return table(spark, schemas.DAILY_RESPONSES, rows)


def shuffled_history():
    rows = [
        make_bar(symbol, i, close)
        for symbol in "AB"
        for i, close in enumerate(random_walk(130, symbol))
    ]
    rows += [
        make_bar("A", 5, 70.0, loaded=1),
        make_bar("A", 5, 60.0, loaded=-1),
        make_bar("B", 129, 0.0, loaded=1),
        *rows[:30],
    ]
    random.Random(1).shuffle(rows)
    return rows


def test_late_arriving_earlier_fetch_takes_precedence_and_batch_retry_is_idempotent(
    spark, monthly_lake, landing
):
    monthly_lake.bronze.replace(bronze(spark, [make_bar("OLD", 1, 0.0, loaded=99)] * 2))
    make_response = partial(daily_response, run_date=str(day(1)))
    write_to_landing(
        landing,
        make_daily_responses(
            spark,
            make_response(5, "A", body={"close": 5}, fetched=2),
            make_response(6, "B", body="{"),
        ),
    )

    def inject_failure(event):
        raise OSError("made-up failure after the batch was written")

    with pytest.raises(StreamingQueryException):
        jobs.ingest_responses(monthly_lake, landing, inject_failure).awaitTermination()
    write_to_landing(
        landing,
        make_daily_responses(
            spark,
            make_response(9, "A", body={}, fetched=1),
            make_response(1, "OLD", body={"close": 1}),
        ),
    )
    write_to_landing(
        landing,
        make_daily_responses(
            spark, make_response(10, "A", body={"close": 10}, fetched=1)
        ),
    )
    events = []
    jobs.ingest_responses(monthly_lake, landing, events.append).awaitTermination()

    counts = [
        (event.facts["batch"], event.facts["inserted"], event.facts["displaced"])
        for event in events
    ]
    assert counts == [(0, 0, 0), (1, 0, 1), (2, 0, 0)]
    stored_df = monthly_lake.bronze.read().select("symbol", "close", "ingested_at")
    assert_same_rows(stored_df, [("A", 0.0, hour(1)), *[("OLD", 0.0, hour(99))] * 2])
    assert_same_rows(
        BronzeSink(monthly_lake).rejected.read().select("request_id", "outcome"),
        [(6, "bad_body")],
    )


def test_late_responses_are_counted_in_their_event_time_hour(spark, lake, landing):
    for fetched, status in ((5000.5, 200), (0.99, 404), (5000, None)):
        write_to_landing(
            landing,
            make_daily_responses(
                spark, daily_response(1, "A", "2026-01-01", {}, status, fetched)
            ),
        )
        jobs.watch_feed(lake, landing).awaitTermination()
    assert_same_rows(
        HealthSink(lake).hours.read(),
        [(hour(0), 1, 0, 1, 0, 0), (hour(5000), 2, 1, 0, 1, 0)],
    )


def test_running_stream_is_active_in_session_and_preserves_session_config(
    spark, lake, landing
):
    write_to_landing(
        landing, make_daily_responses(spark, daily_response(1, "A", "2026-01-01", {}))
    )
    streaming_query = jobs.watch_feed(
        lake, Landing(landing.folder, interval="1 second")
    )
    try:
        write_to_landing(
            landing,
            make_daily_responses(spark, daily_response(2, "A", "2026-01-01", "{")),
        )
        streaming_query.processAllAvailable()
        assert streaming_query.id in [query.id for query in spark.streams.active]
    finally:
        streaming_query.stop()
    assert_same_rows(HealthSink(lake).hours.read(), [(hour(0), 2, 1, 0, 0, 1)])
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_silver_sink_is_idempotent_and_independent_of_arrival_order(
    spark, monthly_lake
):
    rows = shuffled_history()
    sink = SilverSink(monthly_lake)
    for batch_id in (0, 0, 1, 2, 2):
        sink(bronze(spark, rows[batch_id::3]), batch_id)
    expected_df = to_silver(bronze(spark, rows)).drop("transformed_at")
    assert_same_rows(monthly_lake.silver.read().drop("transformed_at"), expected_df)
    load_counts = Counter(
        (row["symbol"], row["date"]) for row in rows if row["close"] > 0
    )
    assert {
        (row.symbol, str(row.date)): row.load_count
        for row in sink.silver.read().collect()
    } == load_counts


def test_gold_and_latest_indicators_are_independent_of_arrival_order(
    spark, monthly_lake, landing
):
    rows = shuffled_history()
    for part in range(3):
        write_to_landing(landing, bronze(spark, rows[part::3]))
    for job in (jobs.refresh_gold, jobs.watch_signals):
        job(monthly_lake, landing).awaitTermination()
    rebuilt_df = to_gold(to_silver(bronze(spark, rows))).drop("transformed_at")
    assert_same_rows(monthly_lake.gold.read().drop("transformed_at"), rebuilt_df)
    expected_df = get_last_rows(rebuilt_df).selectExpr(
        *schemas.KEY_COLUMNS, "130", "close", *schemas.INDICATOR_COLUMNS
    )
    assert_same_rows(LatestIndicatorsSubscriber(monthly_lake).table.read(), expected_df)


def test_alert_is_raised_once_then_changed_then_withdrawn(spark, monthly_lake):
    # This seed produces exactly one strong buy signal, on the last bar.
    closes = random_walk(65, seed=923)
    last_index = len(closes) - 1
    batches = [
        [make_bar("A", i, close) for i, close in enumerate(closes)],
        [make_bar("A", last_index, closes[-1] + 0.001, loaded=1)],
        [make_bar("A", last_index - 2, closes[-3] * 3, loaded=2)],
    ]
    alerts = AlertSubscriber(monthly_lake)
    sink = SeriesSink(monthly_lake, [alerts], batches_per_compaction=3)
    for batch_id in (0, 0, 1):
        sink(filter_valid_rows(bronze(spark, batches[batch_id])), batch_id)
    assert_same_rows(
        alerts.standing().select("date", "close"),
        [(day(last_index), closes[-1] + 0.001)],
    )
    for batch_id in (2, 2):
        sink(filter_valid_rows(bronze(spark, batches[batch_id])), batch_id)
    assert alerts.standing().isEmpty()
    assert_same_rows(
        alerts.events.read().select("entry", "action"),
        [(0, "raised"), (1, "changed"), (2, "withdrawn")],
    )
    assert sink.history.read().count() == len(closes)


def test_replay_writes_every_row_once_in_order(spark, landing):
    history_df = bronze(
        spark, [make_bar("A", i, 1.0, loaded=i // 2) for i in range(30)]
    )
    row_counts = [
        spark.read.parquet(landing.folder).count()
        for _ in replay(history_df, "ingested_at", landing.folder)
    ]
    assert row_counts == [10, 20, 30]


def test_earlier_fetch_takes_precedence_after_compaction_and_rewrites_only_its_partition(
    spark, lake
):
    lake.bronze.replace(bronze(spark, [make_bar("OLD", -400, 1.0)]))
    sink = BronzeSink(lake)
    sink(
        make_daily_responses(
            spark, daily_response(5, "A", str(day(1)), {"close": 5}, fetched=2)
        ),
        0,
    )
    loading.compact_bronze_table(lake)
    files_before = set(lake.bronze.read().inputFiles())
    assert_same_rows(sink.added().select("close"), [(5.0,)])
    sink(
        make_daily_responses(
            spark, daily_response(9, "A", str(day(1)), {"close": 4}, fetched=1)
        ),
        1,
    )
    assert_same_rows(sink.added().select("close"), [(4.0,)])
    assert len(files_before & set(lake.bronze.read().inputFiles())) == 1


def test_in_order_batch_resumes_from_bounded_state_without_reading_history(spark, lake):
    rows = [
        make_bar(symbol, i, close)
        for i, close in enumerate(random_walk(900, 1))
        for symbol in "AB"
    ]
    rows.append(make_bar("NEW", 3, 7.0))
    subscriber = LatestIndicatorsSubscriber(lake)
    row_counts = []
    sink = SeriesSink(
        lake,
        [
            subscriber,
            lambda gold_df, restated_df, _: row_counts.append(
                (gold_df.count(), restated_df.count())
            ),
        ],
    )
    sink(filter_valid_rows(bronze(spark, rows[:-7])), 0)
    sink.history = SimpleNamespace(append=sink.history.append)
    for batch_id, batch in enumerate((rows[-7:-3], rows[-3:]), 1):
        sink(filter_valid_rows(bronze(spark, batch)), batch_id)

    assert row_counts[1:] == [(6, 0), (5, 0)]
    assert sink.state.read().count() == 2 * MAX_WINDOW_ROWS + 1
    latest_df = get_last_rows(to_gold(to_silver(bronze(spark, rows))))
    expected_df = latest_df.selectExpr(
        *schemas.KEY_COLUMNS,
        "if(symbol = 'NEW', 1, 900)",
        "close",
        *schemas.INDICATOR_COLUMNS
    )
    assert_same_rows(subscriber.table.read(), expected_df)


def test_in_order_bar_raises_alert_exactly_once(spark, lake):
    rows = [
        make_bar("A", i, close) for i, close in enumerate(random_walk(66, seed=923))
    ]
    alerts = AlertSubscriber(lake)
    for batch_id, batch in (
        (0, rows[:64]),
        (1, rows[64:65]),
        (1, rows[64:65]),
        (2, rows[65:]),
    ):
        SeriesSink(lake, [alerts])(filter_valid_rows(bronze(spark, batch)), batch_id)
    assert_same_rows(
        alerts.events.read().select("entry", "date", "action"), [(1, day(64), "raised")]
    )


def test_series_sink_shuffles_once_and_materializes_only_state_and_alerts(
    spark, lake, monkeypatch
):
    rows = [
        make_bar("A", i, close) for i, close in enumerate(random_walk(300, seed=923))
    ]
    batches = [rows, [make_bar("A", 200, 90.0, loaded=1)]]
    write_stats = []
    write_and_read = folders._write_and_read

    def spy_write_and_read(df, path):
        stored_df = write_and_read(df, path)
        if "sma_20" in stored_df.columns:
            write_stats.append(
                (formatted_plan(df).count("hashpartitioning("), stored_df.count())
            )
        return stored_df

    monkeypatch.setattr(folders, "_write_and_read", spy_write_and_read)
    alerts = AlertSubscriber(lake)
    for batch_id, batch in enumerate(batches):
        SeriesSink(lake, [LatestIndicatorsSubscriber(lake), alerts])(
            filter_valid_rows(bronze(spark, batch)), batch_id
        )
    assert_same_rows(
        alerts.events.read().select("entry", "date", "action"), [(0, day(64), "raised")]
    )
    assert write_stats == [(1, MAX_WINDOW_ROWS + 1)] * 2


def test_alerts_match_full_rebuild_after_bad_rows_and_failure_before_state_is_saved(
    spark, lake
):
    rows = [
        make_bar("A", i, close) for i, close in enumerate(random_walk(130, seed=923))
    ]
    # Synthetic invalid feed rows, plus a reloaded bar with nulls in its tie-breaker columns.
    invalid_rows = [
        make_bar(None, 1, 5.0),
        make_bar("A", None, 5.0),
        make_bar("A", 64, None, loaded=9),
    ]
    reloaded_bar = {
        **rows[64],
        "close": rows[64]["close"] + 0.001,
        "open": None,
        "high": None,
        "ingested_at": hour(1),
    }
    batches = [
        invalid_rows,
        rows[:60] * 2,
        rows[60:] + invalid_rows,
        [reloaded_bar, rows[64]],
    ]
    alerts = AlertSubscriber(lake)

    def inject_failure(*_):
        raise OSError("made-up failure after the alerts were filed")

    for batch_id, batch_df in enumerate(
        filter_valid_rows(bronze(spark, batch)) for batch in batches
    ):
        if batch_id == 2:
            with pytest.raises(OSError):
                SeriesSink(lake, [alerts, inject_failure])(batch_df, batch_id)
        SeriesSink(lake, [partial(alerts)])(batch_df, batch_id)
    signals_df = to_signals(to_gold(to_silver(bronze(spark, [*rows, reloaded_bar]))))
    strong_signals_df = signals_df.filter("composite_signal LIKE 'strong%'").select(
        *alerts.standing().columns
    )
    assert_same_rows(alerts.standing(), strong_signals_df)
    assert_same_rows(
        alerts.events.read().select("entry", "action"), [(2, "raised"), (3, "changed")]
    )
