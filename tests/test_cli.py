"""Tests for the command-line interface."""

from datetime import date

import pytest

from barloom.cli import main
from barloom.schemas import FEED_BARS, FORECAST_REQUESTS, PREDICTIONS, PRICE_DATA
from tests.helpers import at, column


def test_runs_builtin_query_by_name(spark, small_data_dir, capsys):
    main(["query", "instrument_list", small_data_dir])
    assert "list_position" in capsys.readouterr().out


def test_write_commands_require_warehouse():
    with pytest.raises(SystemExit):
        main(["compact"])
