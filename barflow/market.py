"""Market constants and trading rules shared by all jobs.

Values that a trading desk may want to override come from ``barflow.config``.
"""

from dataclasses import dataclass
from datetime import time
from decimal import Decimal

from barflow.config import MarketConfig

CONFIG = MarketConfig.from_environment()

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MARKET_ZONE = CONFIG.zone

# Bar durations in minutes, coarsest first. Reports list timeframes in this order.
TIMEFRAME_MINUTES = {"D1": 1440, "H4": 240, "H1": 60, "M30": 30, "M15": 15, "M5": 5}
TIMEFRAMES = tuple(TIMEFRAME_MINUTES)
INTRADAY_TIMEFRAMES = ("H4", "H1", "M30", "M15", "M5")
# D1 and H4 bars start before the market opens, so only these are checked against trading hours.
SESSION_TIMEFRAMES = ("H1", "M30", "M15", "M5")

# Trades are decided at the close of an M15 bar and executed on M5 bars.
DECISION_TIMEFRAME = "M15"
EXECUTION_TIMEFRAME = "M5"
TRADING_TIMEFRAMES = (DECISION_TIMEFRAME, EXECUTION_TIMEFRAME)
DECISION_BAR_SECONDS = TIMEFRAME_MINUTES[DECISION_TIMEFRAME] * MINUTE
EXECUTION_BAR_SECONDS = TIMEFRAME_MINUTES[EXECUTION_TIMEFRAME] * MINUTE


def time_of_day(hour: int, minute: int = 0) -> int:
    """Convert an hour and minute to seconds since midnight."""
    return hour * HOUR + minute * MINUTE


def seconds_of(moment: time) -> int:
    """Convert a ``datetime.time`` to seconds since midnight."""
    return time_of_day(moment.hour, moment.minute) + moment.second


def format_time_of_day(seconds: int | None) -> str:
    """Format seconds since midnight as ``HH:MM``, or an empty string for ``None`` (open-ended)."""
    return (
        ""
        if seconds is None
        else f"{seconds // HOUR:02d}:{seconds % HOUR // MINUTE:02d}"
    )


@dataclass(frozen=True)
class TradingWindow:
    """A named time-of-day interval with inclusive bounds. Without an end, it runs to midnight."""

    name: str
    description: str
    start: int
    end: int | None = None


def _make_window(name: str, description: str, *bounds: time) -> TradingWindow:
    return TradingWindow(name, description, *map(seconds_of, bounds))


OFFICIAL_SESSION = _make_window(
    "official_session",
    "Regular trading hours",
    CONFIG.session_open,
    CONFIG.session_close,
)
OPENING_BLOCK = _make_window(
    "opening_block",
    "First hour, watched but not traded",
    CONFIG.session_open,
    CONFIG.opening_block_end,
)
DECISION_WINDOW = _make_window(
    "decision_window",
    "Signals may be acted on",
    CONFIG.first_decision,
    CONFIG.last_entry,
)
STOP_NEW_ENTRIES = _make_window(
    "stop_new_entries", "No new positions", CONFIG.last_entry
)
FLAT_DEADLINE = _make_window(
    "flat_deadline", "All positions must be closed", CONFIG.flat_deadline
)
SETTLEMENT_WINDOW = _make_window(
    "settlement_window",
    "Settlement is fixed",
    CONFIG.settlement_start,
    CONFIG.settlement_end,
)
OPERATIONAL_WINDOWS = (
    OFFICIAL_SESSION,
    OPENING_BLOCK,
    DECISION_WINDOW,
    STOP_NEW_ENTRIES,
    FLAT_DEADLINE,
    SETTLEMENT_WINDOW,
)

# Data quality thresholds, in percent.
MIN_SESSION_PCT = CONFIG.min_session_pct
MIN_CLOCK_LEAD_PCT = CONFIG.min_clock_lead_pct
MAX_ZERO_VOLUME_PCT = CONFIG.max_zero_volume_pct


@dataclass(frozen=True)
class CostScenario:
    """Transaction costs: a fixed round-trip fee per contract and slippage in points per side."""

    name: str
    fixed: Decimal
    slippage: int


# Additional per-contract fees for stress tests, and the three scenarios used to evaluate results.
PLATFORM_FEE = CONFIG.platform_fee
FORCED_CLOSE_FEE = CONFIG.forced_close_fee
STRESS_FEES = PLATFORM_FEE + FORCED_CLOSE_FEE
OPTIMISTIC = CostScenario(
    "optimistic", CONFIG.optimistic_fixed, CONFIG.optimistic_slippage
)
BASE = CostScenario("base", CONFIG.base_fixed, CONFIG.base_slippage)
APPROVAL = CostScenario("approval", CONFIG.approval_fixed, CONFIG.approval_slippage)
COST_SCENARIOS = (
    OPTIMISTIC,
    BASE,
    APPROVAL,
    CostScenario("platform", APPROVAL.fixed + PLATFORM_FEE, APPROVAL.slippage),
    CostScenario("forced_close", APPROVAL.fixed + FORCED_CLOSE_FEE, APPROVAL.slippage),
    CostScenario(
        "platform_forced_close", APPROVAL.fixed + STRESS_FEES, APPROVAL.slippage
    ),
)
# Round-trip cost of the approval scenario in points, at the typical point value.
APPROVAL_COST_POINTS = 2 * APPROVAL.slippage + float(
    APPROVAL.fixed / CONFIG.usual_point_value
)
STARTING_CAPITAL = CONFIG.starting_capital
MAX_CONTRACTS = CONFIG.max_contracts
