"""Tests for CLI arguments, error handling and streaming commands."""

from pathlib import Path

import pytest

from stayscope.cli import COMMANDS, main
from stayscope.queries.catalogue import QUERIES
from stayscope.sources.tables import feed_path
from tests.compare import read_published

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(COMMANDS) <= set(capsys.readouterr().out.split())


def test_queries_command_lists_names_and_descriptions(capsys):
    main(["queries"])
    listing = capsys.readouterr().out
    assert all(
        name in listing and query.__doc__ in listing for name, query in QUERIES.items()
    )


def test_query_command_prints_and_saves_results(small_dir, tmp_path, capsys):
    main(["query", "segment_priority", small_dir, "--save-to", str(tmp_path)])
    assert "focus_city" in capsys.readouterr().out
    assert len(read_published(tmp_path, "segment_priority")) == 7


def test_stream_command_processes_available_data_and_exits(awkward_dir, tmp_path):
    feed_dir = feed_path(awkward_dir, "score_requests")
    model_path = f"{awkward_dir}/model_terms.parquet"
    main(["stream-scores", feed_dir, model_path, str(tmp_path), "--threshold", "0"])
    scores = read_published(tmp_path, "scores")
    assert len(scores) == 201 and scores.high_risk.all()


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("history {subscribers} {subscriber_updates}", "history"),
        ("revenue {subscribers} {subscriber_updates}", "bridge"),
        ("drift {subscribers} {score_requests}", "drift"),
        ("recalibrate {subscribers} {subscriber_updates} {model_terms}", "scores"),
        (
            "lookback --period 14d {subscriber_updates} {score_requests} {model_terms}",
            "warnings",
        ),
        (
            "point-in-time {score_requests} {subscribers} {subscriber_updates} {model_terms}",
            "compared",
        ),
        (
            "outcomes {score_requests} {subscribers} {subscriber_updates} {model_terms}",
            "outcomes",
        ),
        (
            "staleness {score_requests} {subscribers} {subscriber_updates} {model_terms}",
            "staleness",
        ),
        ("lateness {score_requests} {subscriber_updates}", "lateness"),
        (
            "stream-sliding-risk --allowed-delay 1h {requests} {model_terms}",
            "closed_windows",
        ),
        ("stream-sessions --gap 10min {requests} {model_terms}", "sessions"),
        (
            "stream-alerts --overdue-after 7d {updates} {subscribers} {model_terms}",
            "alerts",
        ),
    ],
)
def test_time_based_jobs_publish_output_tables(
    spark, eventful_dir, tmp_path, command, table
):
    paths = {path.stem: path for path in Path(eventful_dir).iterdir()}
    paths["requests"] = feed_path(eventful_dir, "score_requests")
    paths["updates"] = feed_path(eventful_dir, "subscriber_updates")
    main([*command.format_map(paths).split(), str(tmp_path)])
    assert (
        spark.read.parquet(str(tmp_path / table), recursiveFileLookup=True).count() > 0
    )


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (
            "dashboard /no/features /no/scores out",
            "missing inputs: /no/features, /no/scores",
        ),
        ("run in out --reach-rate 75", "reach_rate is a share"),
        ("query everything tables", "there is no query everything"),
    ],
)
def test_invalid_arguments_print_error_and_exit_nonzero(capsys, command, complaint):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 1 and complaint in capsys.readouterr().err
