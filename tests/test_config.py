"""Test that a config file overrides market settings without code changes."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from barflow.config import CONFIG_PATH_ENV_VAR, MarketConfig
from tests.builders import bar, make_instrument, make_raw_rows, trade, write_tables

REPORT_SCRIPT = """
import sys
from barflow.plans import audit, trade_review
from barflow.session import build_session

spark = build_session({"spark.master": "local[2]"})
fit = audit.session_fit(spark, sys.argv[1]).first()
costs = trade_review.strategy_cost_approval(spark, sys.argv[1]).first()
print(fit.raw_clock_official_pct, costs.net_approval)
"""


def test_config_file_overrides_session_close_and_fixed_cost(tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_bars=make_raw_rows(bar("2024-03-04 16:00"), bar("2024-03-04 16:05")),
        trade_log=[trade(1, "2024-03-04 10:00", "2024-03-04 11:00")],
        instruments=[make_instrument()],
    )
    (tmp_path / "market.toml").write_text(
        "session_close = 16:00:00\napproval_fixed = 3.55\n"
    )
    env = os.environ | {CONFIG_PATH_ENV_VAR: str(tmp_path / "market.toml")}
    command = [sys.executable, "-c", REPORT_SCRIPT, data_dir]
    stdout = subprocess.check_output(command, cwd=Path(__file__).parents[1], env=env)
    assert stdout.split()[-2:] == [b"50.0", b"-11.5500"]


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("closing = 1", "no setting closing"),
        ('session_close = "16:00"', "must be of type time"),
    ],
)
def test_rejects_invalid_setting(tmp_path, line, message):
    (tmp_path / "market.toml").write_text(line)
    with pytest.raises(ValueError, match=message):
        MarketConfig.from_file(str(tmp_path / "market.toml"))
