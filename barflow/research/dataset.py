"""Build the labelled decision dataset for research and detect trade setups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from barflow.functions.clocks import to_epoch_seconds
from barflow.market import DECISION_BAR_SECONDS
from barflow.operators.joins import lookup_join
from barflow.research import decisions, sessions, studies

DECISION_KEY = ["symbol", "decision_time"]


def build_labelled_decisions(
    raw: DataFrame, calendar: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return the ``label`` and ``label_end_time`` of each eligible decision within ``periods``.

    ``periods`` is the output of ``get_released_periods``.
    """
    events = decisions.decision_events(raw, calendar).filter(
        col("status") == decisions.ELIGIBLE
    )
    bar_start = to_epoch_seconds("decision_time") - DECISION_BAR_SECONDS
    released_events = lookup_join(events, periods, ["symbol"]).filter(
        bar_start.between(col("start"), col("end"))
    )
    labels = decisions.compute_triple_barrier_labels(raw).select(
        *DECISION_KEY, "label", "label_end_time"
    )
    return labels.join(released_events, DECISION_KEY, "left_semi")


def detect_setups(raw: DataFrame) -> DataFrame:
    """Return the ``setup`` and ``side`` of each decision that has a setup.

    A breakout takes precedence over a pullback.
    """
    bars = studies.with_breakouts(
        sessions.with_session_levels(studies.get_bars_with_pullbacks(raw))
    )
    return bars.select(
        "symbol",
        sessions.decision_time(),
        expr("if(breakout_side IS NULL, 'pullback', 'breakout') AS setup"),
        expr("coalesce(breakout_side, pullback_side) AS side"),
    ).filter("side IS NOT NULL")
