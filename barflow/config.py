"""Market- and desk-specific configuration.

To override the defaults, set the ``BARFLOW_MARKET`` environment variable to the path of a TOML
file. The file is read once, at import time::

    zone = "America/Chicago"
    session_close = 16:00:00
    approval_fixed = 3.50
"""

import os
import tomllib
from dataclasses import dataclass, fields
from datetime import time
from decimal import Decimal
from pathlib import Path

CONFIG_PATH_ENV_VAR = "BARFLOW_MARKET"


@dataclass(frozen=True)
class MarketConfig:
    """Market settings, with defaults for a desk that day-trades a Brazilian mini index future."""

    zone: str = "America/Sao_Paulo"

    # Exchange hours and desk operating times, on the market clock.
    session_open: time = time(9)
    session_close: time = time(18, 25)
    opening_block_end: time = time(10)
    first_decision: time = time(10)
    last_entry: time = time(16, 30)
    flat_deadline: time = time(17)
    settlement_start: time = time(17)
    settlement_end: time = time(17, 15)

    # Data quality thresholds, in percent.
    min_session_pct: int = 95
    min_clock_lead_pct: int = 15
    max_zero_volume_pct: int = 20

    # Costs are in currency per contract per round trip; slippage is in points per side.
    optimistic_fixed: Decimal = Decimal("1.00")
    optimistic_slippage: int = 5
    base_fixed: Decimal = Decimal("1.00")
    base_slippage: int = 10
    approval_fixed: Decimal = Decimal("2.00")
    approval_slippage: int = 20
    platform_fee: Decimal = Decimal("1.50")
    forced_close_fee: Decimal = Decimal("16.00")

    usual_point_value: Decimal = Decimal("0.20")
    starting_capital: Decimal = Decimal("10000.00")
    max_contracts: int = 1

    @classmethod
    def from_file(cls, path: str) -> "MarketConfig":
        """Load overrides from a TOML file. Raise ``ValueError`` on an unknown key or wrong type."""
        overrides = tomllib.loads(
            Path(path).read_text(encoding="utf-8"), parse_float=Decimal
        )
        field_types = {field.name: field.type for field in fields(cls)}
        for name, value in overrides.items():
            if name not in field_types:
                raise ValueError(f"{path}: there is no setting {name}")
            if field_types[name] is Decimal and isinstance(value, int):
                overrides[name] = Decimal(value)
            elif not isinstance(value, field_types[name]):
                raise ValueError(
                    f"{path}: {name} must be of type {field_types[name].__name__}"
                )
        return cls(**overrides)

    @classmethod
    def from_environment(cls) -> "MarketConfig":
        """Load the config file at ``BARFLOW_MARKET``, or return the defaults if it is unset."""
        path = os.environ.get(CONFIG_PATH_ENV_VAR)
        return cls.from_file(path) if path else cls()
