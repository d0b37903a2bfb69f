"""Tests for the command-line interface."""

import json

import pytest

from cartpulse import cli
from tests.support import message, epoch_ms_at, collect_rows


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_jobs_have_help_and_helpers_are_not_exposed_as_commands(capsys):
    jobs = cli.find_jobs()
    assert {"start-collector", "search-sales", "page-flow"} <= set(jobs)
    assert not {"start-stages", "start-consumer", "first-launches"} & set(jobs)
    for command in [[], *([name] for name in jobs)][:: len(jobs) // 8]:
        with pytest.raises(SystemExit) as exc_info:
            cli.main([*command, "--help"])
        assert exc_info.value.code == 0
        assert "usage: cartpulse" in capsys.readouterr().out


def test_stream_compact_and_report_commands_end_to_end(
    spark, shop, output, tmp_path, capsys
):
    for mid in "ab":
        shop.land(
            "topic_messages",
            [message("startup", 0, mid=mid, ts=epoch_ms_at(20 * 3600))],
        )
    path_args = ["--source", shop.location("topic_messages"), "--output", output]
    options = [
        "--checkpoint",
        tmp_path / "state",
        "--files-per-batch",
        1,
        "--zone",
        "Asia/Tokyo",
    ]
    run(spark, "start-daily-actives", *path_args, *options)

    stats_path = tmp_path / "compaction"
    run(
        spark,
        "compact-table",
        "--warehouse",
        output,
        "--name",
        "daily_actives",
        "--save",
        stats_path,
    )
    assert collect_rows(
        spark.read.parquet(str(stats_path)), "files_before", "files_after"
    ) == [(2, 1)]

    run(
        spark,
        "hours-of-day",
        "--warehouse",
        output,
        "--metric-id",
        "dau",
        "--day",
        "2024-01-16",
    )
    stdout = capsys.readouterr().out
    report = stdout[stdout.index("{") : stdout.rindex("}") + 1]
    assert json.loads(report) == {"today": {"05": 2}, "yesterday": {}}
