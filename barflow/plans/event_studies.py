"""Event studies and rule-based baselines that evaluate trading ideas without machine learning."""

from pyspark.sql import DataFrame, SparkSession

from barflow.research import studies
from barflow.sources.tables import Tables


def decision_window_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate start times for the decision window by spread, range, volume and gaps."""
    return studies.compare_decision_windows(Tables(spark, data_dir).raw_bars())


def breakout_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breakouts from the first hour's range, and report whether each held or reversed."""
    return studies.find_breakout_events(Tables(spark, data_dir).raw_bars())


def level_break_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether breaks of the session high, low, VWAP and previous close hold."""
    return studies.summarise_level_breaks(Tables(spark, data_dir).raw_bars())


def pullback_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether price resumes the last hourly bar's direction after a controlled pullback."""
    return studies.summarise_pullbacks(Tables(spark, data_dir).raw_bars())


def exhaustion_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure next-hour outcomes by the size of the day's move, to inform a late-entry filter."""
    return studies.summarise_exhaustion(Tables(spark, data_dir).raw_bars())


def time_of_day_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report times of day when the next hour's move is too small to cover costs, or too risky."""
    return studies.compute_time_of_day_risk(Tables(spark, data_dir).raw_bars())


def opening_gap_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly overnight price gaps are filled within the session."""
    return studies.summarise_opening_gaps(Tables(spark, data_dir).raw_bars())


def rule_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate simple rules as model baselines over the hour after each decision, net of costs."""
    return studies.rule_baselines(Tables(spark, data_dir).raw_bars())
