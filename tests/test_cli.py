import pytest

from airprox.cli import _parser, main


def test_parser_accepts_the_three_jobs():
    p = _parser()
    assert p.parse_args(["daily", "--minutes", "m", "--airports", "a", "--day", "2021-3-6", "--store", "s"]).command == "daily"
    assert p.parse_args(["detect", "--tables", "t", "--out", "o"]).out == "o"
    assert p.parse_args(["stream", "--arrivals", "r", "--airports", "a", "--store", "s", "--checkpoint", "c", "--once"]).once


def test_bad_day_fails_before_spark_starts():
    with pytest.raises(ValueError):
        main(["daily", "--minutes", "m", "--airports", "a", "--day", "2021-02-30", "--store", "s"])
