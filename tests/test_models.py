"""Tests for model event selection, holdout accuracy, look-ahead bias and saved artifacts."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from barflow.models import regimes, walk_forward
from barflow.models.metrics import yearly_metrics
from barflow.plans import learning
from barflow.plans.definitions import load_job_sql, with_shared_subqueries
from barflow.schemas import BOOLEAN, DATE, DOUBLE, INT, STRING, build_schema
from tests.builders import (
    bar,
    clock,
    make_df,
    make_raw_rows,
    seconds,
    values,
    write_tables,
)
from tests.compare import INPUT_TABLES, assert_same_rows, run_sql

# Reference SQL for each model's labelled events, with the event year and the outcome year.
GATE_EVENTS_SQL = """-- uses: decisions
    SELECT d.symbol, d.decision_time, max(n.high) - min(n.low) < 250 AS quiet,
        year(d.date) AS year, year(d.date) AS known
    FROM decisions AS d JOIN m15_bars AS n USING (symbol, date)
    WHERE n.time - d.time IN (900, 1800, 2700, 3600) GROUP BY ALL HAVING count(*) = 4
"""
BREAKOUT_EVENTS_SQL = f"""
    SELECT symbol, date, side, accepted, year(date) AS year, year(date) AS known
    FROM ({load_job_sql("breakout_event_study")}) WHERE accepted IS NOT NULL
"""
PULLBACK_EVENTS_SQL = """-- uses: decisions
    SELECT d.symbol, d.decision_time, sign(h1.close - h1.open)::INT AS side,
        side * (later.close - d.close) > 0 AS continued, year(d.date) AS year, year(d.date) AS known
    FROM decisions AS d
    ASOF JOIN (FROM sound_bars WHERE timeframe = 'H1') AS h1
        ON d.symbol = h1.symbol AND d.date = h1.date AND d.time >= h1.time + 3600
    JOIN m15_bars AS later ON later.symbol = d.symbol AND later.time = d.time + 3600
    WHERE side * (d.close - d.open) < 0 AND side * (d.close - h1.open) > 0
"""
TRADE_EVENTS_SQL = """-- uses: closed_trades
    SELECT trade_id, net > 0 AS profitable, year(entry_time) AS year,
        year(greatest(entry_time, exit_time)) AS known
    FROM closed_trades
"""
OPENING_POINTS_SQL = """-- uses: m5_bars
    SELECT symbol, date, least((max(high) - min(low)) / arg_min(open, time) * 100, 3) AS range_pct,
        greatest(least((arg_max(close, time) / arg_min(open, time) - 1) * 100, 3), -3) AS move_pct
    FROM m5_bars WHERE hour(clock) = 9 GROUP BY ALL
"""
MODELS = {
    "gate": (learning.no_trade_gate_model, GATE_EVENTS_SQL, "quiet", 0.78),
    "breakout": (
        learning.breakout_acceptance_model,
        BREAKOUT_EVENTS_SQL,
        "accepted",
        0.56,
    ),
    "pullback": (
        learning.pullback_continuation_model,
        PULLBACK_EVENTS_SQL,
        "continued",
        0.54,
    ),
    "meta": (learning.meta_label_model, TRADE_EVENTS_SQL, "profitable", 0.54),
}
EVENTS_SCHEMA = build_schema(year=INT, outcome_year=INT, x=DOUBLE, won=BOOLEAN)
TOY_TASK = walk_forward.ClassificationTask("toy", "won", ("x",))
CUTOFF_TIME = "2025-10-15 12:00"


def compute_auc(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    positives = np.sum(labels)
    u_statistic = ranks[np.asarray(labels)].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def assert_scores_expected_events(scored, events_sql, data_dir):
    expected = run_sql(
        f"""
        WITH events AS ({with_shared_subqueries(events_sql)})
        SELECT * EXCLUDE (year, known) FROM (
            SELECT *, (SELECT count(*) FROM events AS past WHERE past.known < events.year)
                AS train_rows
            FROM events
        ) WHERE train_rows > 0
        """,
        data_dir,
    )
    assert_same_rows(scored.select(expected.column_names), expected)
    assert scored["probability"].to_pandas().between(0, 1).all()


@pytest.mark.parametrize("name", MODELS)
def test_model_meets_min_auc_on_holdout_years(spark, sample_data, name):
    job, events_sql, label, min_auc = MODELS[name]
    scored = job(spark, sample_data["large"]).toArrow()
    assert_scores_expected_events(scored, events_sql, sample_data["large"])
    assert compute_auc(scored[label].to_numpy(), scored["probability"]) >= min_auc


@pytest.mark.parametrize("name", MODELS)
def test_model_handles_edge_case_data(spark, awkward_data, name):
    job, events_sql, *_ = MODELS[name]
    assert_scores_expected_events(
        job(spark, awkward_data).toArrow(), events_sql, awkward_data
    )


def test_each_fold_is_saved_and_fitted_on_known_outcomes_only(spark, tmp_path):
    rows = [
        (2020, 2020, 1.0, False),
        (2020, 2020, 3.0, False),
        (2020, 2021, 500.0, True),
    ]
    rows += [(2021, 2021, 9.0, None), (2023, 2023, None, True)]
    events = make_df(
        spark, EVENTS_SCHEMA, [dict(zip(EVENTS_SCHEMA.names, row)) for row in rows]
    )
    scored = walk_forward.walk_forward(events, TOY_TASK, str(tmp_path))
    assert values(scored, "year", "train_rows", "base_rate") == [
        (2021, 2, 0),
        (2023, 3, 1 / 3),
    ]
    folds = spark.read.parquet(str(tmp_path / "toy/folds"))
    assert values(folds, "year", "last_train_year") == [(2021, 2020), (2023, 2021)]
    scaler = PipelineModel.load(
        str(tmp_path / "toy/models/2021-trained-2020-to-2020")
    ).stages[1]
    assert scaler.std[0] == pytest.approx(np.std([1, 3], ddof=1))
    metrics = spark.read.parquet(str(tmp_path / "toy/metrics"))
    assert values(metrics, "year", "baseline_brier") == [(2023, pytest.approx(4 / 9))]


def test_walk_forward_returns_no_predictions_for_single_year(spark, tmp_path):
    events = make_df(
        spark, EVENTS_SCHEMA, [{"year": 2020, "outcome_year": 2020, "won": True}]
    )
    assert (
        values(
            walk_forward.walk_forward(events, TOY_TASK, str(tmp_path)), "probability"
        )
        == []
    )


def test_metrics_match_reference_calculation(spark):
    rng = np.random.default_rng(0)
    probabilities = rng.integers(1, 50, 500) / 50
    labels = rng.random(500) < probabilities
    pdf = pd.DataFrame(
        {"year": 2020, "won": labels, "probability": probabilities, "base_rate": 0.5}
    )
    metrics = yearly_metrics(spark.createDataFrame(pdf), "won").first()
    assert metrics.auc == pytest.approx(compute_auc(labels, probabilities))
    assert metrics.brier == pytest.approx(np.mean((probabilities - labels) ** 2))
    assert metrics.baseline_log_loss == pytest.approx(np.log(2))


def test_auc_distinguishes_nearly_equal_probabilities(spark):
    rows = [(2020, n >= 2, 0.5 + n * 1e-9, 0.5) for n in range(4)]
    predictions = spark.createDataFrame(
        rows, ["year", "won", "probability", "base_rate"]
    )
    assert yearly_metrics(predictions, "won").first().auc == 1


def test_categorical_encoding_has_no_collisions(spark, tmp_path):
    rows = [
        {
            "year": year,
            "outcome_year": year,
            "x": 0.0,
            "won": n % 2 == 0,
            "kind": str(n),
        }
        for year, num_categories in ((2020, 600), (2021, 601))
        for n in range(num_categories)
    ]
    events = make_df(spark, build_schema(EVENTS_SCHEMA, kind=STRING), rows)
    task = walk_forward.ClassificationTask("kinds", "won", ("x",), ("kind",))
    probabilities = dict(
        values(
            walk_forward.walk_forward(events, task, str(tmp_path)),
            "kind",
            "probability",
        )
    )
    assert probabilities.pop("600") == pytest.approx(0.5, abs=0.01)
    assert all(
        (prob > 0.5) == (int(kind) % 2 == 0) for kind, prob in probabilities.items()
    )


def test_year_without_model_reports_baselines_and_status(spark, tmp_path):
    starts = [
        seconds(f"{year}-03-01 10:00") + 900 * n
        for year in (2022, 2023)
        for n in range(5)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_bars=make_raw_rows(*[bar(time, timeframe="M15") for time in starts]),
    )
    comparison = learning.walk_forward_model_selection(spark, data_dir)
    actual = comparison.where("approach IN ('always_long', 'model')")
    assert values(actual, "year", "approach", "events", "net_total", "status") == [
        (2022, "always_long", 1, -50, None),
        (2022, "model", 0, None, "no_history"),
        (2023, "always_long", 1, -50, None),
        (2023, "model", 0, None, "short_history"),
    ]


def test_clustering_raises_on_high_unexplained_variance(spark, monkeypatch):
    monkeypatch.setattr(regimes, "MAX_UNEXPLAINED", 0.001)
    monkeypatch.setattr(regimes, "SEEDS", range(2))
    columns = (
        "string(id) AS symbol",
        "DATE '2024-01-02' AS date",
        "1D AS range_pct",
        "id / 9 AS move_pct",
    )
    with pytest.raises(ValueError, match="found no 4 regimes"):
        regimes.cluster_regimes(spark.range(20).selectExpr(*columns))


@pytest.fixture(scope="module")
def rewritten_future(sample_data, tmp_path_factory):
    """Write a copy of the sample data with bars and trade exits after ``CUTOFF_TIME`` modified."""
    tables = {
        name: pq.read_table(Path(sample_data["medium"], f"{name}.parquet")).to_pylist()
        for name in ("raw_bars", "trade_log", "instruments", "market_calendar")
    }
    for row in tables["raw_bars"]:
        close_time = (row["time"] or 0) + (3600 if row["timeframe"] == "H1" else 900)
        if close_time > seconds(CUTOFF_TIME):
            row.update(open=row["close"], close=row["open"], high=1e6, real_volume=1)
    for row in tables["trade_log"]:
        if row["exit_time"] and row["exit_time"] > clock(CUTOFF_TIME):
            row.update(
                exit_price=row["exit_price"] and row["entry_price"],
                exit_reason="forced",
            )
    return write_tables(tmp_path_factory.mktemp("future"), **tables)


@pytest.fixture(scope="module")
def chain_log(spark, sample_data):
    return learning.signal_decision_chain(spark, sample_data["medium"])


def test_chain_has_no_lookahead_bias(spark, chain_log, rewritten_future):
    rewritten = learning.signal_decision_chain(spark, rewritten_future)
    cutoff_filter = f"decision_time <= TIMESTAMP_NTZ '{CUTOFF_TIME}'"
    assert_same_rows(rewritten.where(cutoff_filter), chain_log.where(cutoff_filter))
    assert values(rewritten, "stage") != values(chain_log, "stage")


def test_meta_label_has_no_lookahead_bias(spark, sample_data, rewritten_future):
    trades = spark.read.parquet(f"{rewritten_future}/trade_log.parquet")
    entered_by_cutoff = trades.where(f"entry_time <= TIMESTAMP_NTZ '{CUTOFF_TIME}'")
    original, rewritten = (
        learning.meta_label_model(spark, data_dir).join(
            entered_by_cutoff, "trade_id", "left_semi"
        )
        for data_dir in (sample_data["medium"], rewritten_future)
    )
    assert_same_rows(rewritten.drop("profitable"), original.drop("profitable"))
    assert values(rewritten, "profitable") != values(original, "profitable")


def test_chain_stops_each_decision_at_first_failing_stage(chain_log, sample_data):
    events = run_sql(load_job_sql("decision_events"), sample_data["medium"]).to_pylist()
    statuses = {
        (event["symbol"], event["decision_time"]): event["status"] for event in events
    }
    known_symbols = set(
        run_sql("SELECT symbol FROM instruments", sample_data["medium"])[0].to_pylist()
    )
    seen_stages = set()
    for row in chain_log.collect():
        stage_passed = {
            "hard_filter": statuses.pop(tuple(row[:2])) == "eligible"
            and row.symbol in known_symbols,
            "no_trade_gate": row.quiet_probability is not None
            and row.quiet_probability < 0.5,
            "setup": row.setup is not None,
            "setup_model": (row.setup_probability or 0) >= 0.5,
            "meta_label": (row.meta_probability or 0) >= 0.5,
        }
        assert row.stage == next(
            (name for name, ok in stage_passed.items() if not ok), "accepted"
        )
        assert row.accepted == (row.reason is None) == (row.stage == "accepted")
        seen_stages.add(row.stage)
    assert not statuses
    assert seen_stages == {*stage_passed, "accepted"}


def test_model_selection_matches_rule_baselines_and_ignores_holdout_year(
    spark, sample_data, rewritten_future, tmp_path
):
    comparison = learning.walk_forward_model_selection(
        spark, sample_data["medium"], tmp_path / "a"
    )
    models = comparison.where("approach = 'model'").collect()
    fitted = [row for row in models if row.status == "fitted"]
    assert fitted and all(
        row.candidate and row.features and 0 <= row.brier <= 1 for row in fitted
    )
    baselines_sql = f"""
        SELECT year, rule AS approach, sum(events)::BIGINT AS events, sum(net_total) AS net_total
        FROM ({load_job_sql("rule_baselines")}) GROUP BY ALL
    """
    expected = run_sql(baselines_sql, sample_data["medium"])
    assert expected.num_rows > 0
    assert_same_rows(
        comparison.where("approach != 'model'").select(expected.column_names), expected
    )
    learning.walk_forward_model_selection(spark, rewritten_future, tmp_path / "b")
    choices = [
        spark.read.parquet(f"{tmp_path}/{run}/model_selection/choices") for run in "ab"
    ]
    assert_same_rows(*choices)


@pytest.mark.parametrize("size", ["small", "large"])
def test_regime_kmeans_converges_and_is_deterministic(
    spark, sample_data, tmp_path, size
):
    actual = learning.session_regime_clusters(spark, sample_data[size], tmp_path)
    expected = run_sql(with_shared_subqueries(OPENING_POINTS_SQL), sample_data[size])
    assert_same_rows(actual.select(expected.column_names), expected)
    days = actual.toPandas()
    points = days[list(regimes.COORDINATES)]
    centroids = points.groupby(days.regime).mean().to_numpy()
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4 and (np.diff(centroids[:, 1]) >= 0).all()
    assert np.allclose(days[["center_range", "center_move"]], centroids[days.regime])
    assert np.mean(distances.argmin(axis=1) == days.regime) >= 0.99
    assert distances[days.index, days.regime].mean() <= points.var(ddof=0).sum() / 2
    assert sum(
        values(spark.read.parquet(str(tmp_path / "regime_centres")), "days")
    ) == len(days)
    repartitioned = actual.select("symbol", "date", *regimes.COORDINATES).repartition(5)
    assert_same_rows(regimes.cluster_regimes(repartitioned)[0], actual)


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_few_distinct_points_form_separate_regimes(spark, distinct):
    schema = build_schema(symbol=STRING, date=DATE, range_pct=DOUBLE, move_pct=DOUBLE)
    moves = [0.0] * 200 + [0.001, 0.002, 3.0][: distinct - 1]
    rows = [
        {"symbol": str(n), "range_pct": 1.0, "move_pct": move}
        for n, move in enumerate(moves)
    ]
    _, centroids = regimes.cluster_regimes(make_df(spark, schema, rows))
    assert values(centroids, "regime") == list(range(distinct))


@pytest.mark.parametrize(
    "job",
    [
        learning.session_regime_clusters,
        learning.meta_label_model,
        learning.walk_forward_model_selection,
        learning.signal_decision_chain,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(
        spark, write_tables(tmp_path, **dict.fromkeys(INPUT_TABLES, ()))
    ).isEmpty()
