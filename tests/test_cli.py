from candlewick import cli
from candlewick.sources.inputs import input_path
from candlewick.sources.lake import Lake
from tests.building import (
    make_bar,
    daily_response,
    day,
    to_epoch_millis,
    make_range_response,
    write_inputs,
)
from tests.comparing import collect_rows


def test_lake_commands_end_to_end(spark, tmp_path, capsys):
    data_dir = write_inputs(
        tmp_path,
        bronze_bars=[make_bar("A", 1, 10.0)],
        daily_responses=[
            daily_response(i, "A", str(day(i)), {"close": 10 + i}) for i in (2, 3)
        ],
        range_responses=[
            make_range_response(1, "A", [{"t": to_epoch_millis(day(0)), "c": 9}])
        ],
        incoming_bars=[make_bar("A", 4, 0.001), make_bar("A", 5, 15.0)],
        watchlist=[("A",)],
    )
    root = str(tmp_path / "lake")

    def run_cli(command, *flags, **tables):
        path_args = [
            arg
            for option, name in tables.items()
            for arg in (f"--{option}", input_path(data_dir, name))
        ]
        return cli.main(
            [command, "--lake", root, "--grain", "month", *flags, *path_args], spark
        )

    assert run_cli("export") == 1
    assert run_cli("setup", history="bronze_bars") == 0
    assert run_cli("backfill", responses="range_responses", watchlist="watchlist") == 0
    assert (
        run_cli(
            "load-day",
            "--run-date",
            str(day(2)),
            responses="daily_responses",
            watchlist="watchlist",
        )
        == 0
    )
    assert run_cli("catch-up", responses="daily_responses") == 0
    assert run_cli("load-bars", bars="incoming_bars") == 0
    assert [run_cli("silver", watchlist="watchlist"), run_cli("merge-silver")] == [1, 1]
    assert [
        run_cli(command)
        for command in (
            "quarantine",
            "compact",
            "merge-silver",
            "refresh-gold",
            "export",
        )
    ] == [0] * 5
    exported_df = (
        Lake(spark, root, grain="month")
        .price_facts.read()
        .orderBy("DATE")
        .select("CLOSE")
    )
    assert collect_rows(exported_df) == [(9.0,), (10.0,), (12.0,), (13.0,), (15.0,)]

    assert run_cli("load-bars", bars="watchlist") == 1
    assert [run_cli("show", "A", "--as-of", str(day(5))), run_cli("status")] == [0, 0]
    date_args = ("--since", str(day(0)), "--clock", str(day(8)))
    assert (
        run_cli(
            "plan-backfill",
            *date_args,
            watchlist="watchlist",
            holidays="market_holidays",
        )
        == 0
    )
    assert (
        run_cli(
            "report",
            "latest_signal",
            "--as-of",
            str(day(9)),
            "--out",
            str(tmp_path / "report"),
        )
        == 0
    )
    assert run_cli("export-ordered", str(tmp_path / "series")) == 0
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("report", "series")
    ] == [1, 5]
    stdout = capsys.readouterr().out
    assert "+2.00 (+15.38%)" in stdout
    # Compaction replaced Bronze, so the refresh published a new version of Signals.
    assert "gold.signals: version 2, 5 rows" in stdout and "false" not in stdout
    assert f"{day(6)}|{day(7)}|2" in stdout


def test_query_writes_to_output_directory(spark, sample_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "layer_counts",
                "--data",
                sample_dir,
                "--out",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
