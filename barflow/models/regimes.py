"""Cluster trading days into regimes using k-means on the opening hour's range and move."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import avg, col, count, expr, greatest, least, lit

from barflow.functions.clocks import epoch_day_to_date
from barflow.models.walk_forward import repeatable_layout
from barflow.operators.joins import lookup_join
from barflow.research.features import summarise_first_hours
from barflow.schemas import DOUBLE, INT, LONG, build_schema
from barflow.sources.storage import create_literal_table, materialize

REGIMES = 4
COORDINATES = ("range_pct", "move_pct")
# Clip percentages so that an erroneous price cannot form its own cluster.
MAX_PCT = 3.0
# Retry with the next seed if a fit leaves a cluster empty or explains too little variance.
SEEDS = range(8)
MAX_UNEXPLAINED = 0.5
CENTRES = build_schema(
    cluster=INT, regime=INT, center_range=DOUBLE, center_move=DOUBLE, days=LONG
)


@dataclass(frozen=True)
class _ClusteringResult:
    model: KMeansModel
    clusters: list[Row]

    @property
    def squared_distance(self) -> float:
        return sum(cluster.days * cluster.variance for cluster in self.clusters)


def opening_hour_features(raw: DataFrame) -> DataFrame:
    """Return the first hour's range and move as percentages of its open, per symbol and date."""

    def clipped_pct(points_expr: str) -> Column:
        pct = expr(points_expr) / col("first_open") * 100
        return greatest(least(pct, lit(MAX_PCT)), lit(-MAX_PCT))

    return (
        summarise_first_hours(raw)
        .filter("bars > 0")
        .select(
            "symbol",
            epoch_day_to_date("day").alias("date"),
            clipped_pct("range_high - range_low").alias("range_pct"),
            clipped_pct("last_close - first_open").alias("move_pct"),
        )
    )


def cluster_regimes(
    features_df: DataFrame, num_regimes: int = REGIMES
) -> tuple[DataFrame, DataFrame]:
    """Return the ``opening_hour_features`` rows labelled by regime, and the regime centroids.

    Regimes are numbered by ascending move. The result does not depend on row order. Raises
    ``ValueError`` if every fit leaves a regime empty or explains too little variance.
    """
    features_df = materialize(features_df)
    vectors_df = VectorAssembler(
        inputCols=list(COORDINATES), outputCol="features"
    ).transform(features_df)
    overall_stats = features_df.agg(*_cluster_aggregates()).first()
    if overall_stats.days:
        with repeatable_layout(
            vectors_df, ("symbol", "date"), overall_stats.days
        ) as cached_df:
            result = _fit_clusters(cached_df, num_regimes, overall_stats)
        assigned_df = result.model.transform(vectors_df)
        clusters = result.clusters
    else:
        assigned_df = features_df.withColumn("cluster", lit(0))
        clusters = []
    sorted_clusters = sorted(
        clusters, key=lambda cluster: (cluster.center_move, cluster.center_range)
    )
    records = [
        {**cluster.asDict(), "regime": regime}
        for regime, cluster in enumerate(sorted_clusters)
    ]
    centroids_df = create_literal_table(features_df.sparkSession, records, CENTRES)
    labelled_df = lookup_join(assigned_df, centroids_df, ["cluster"])
    return (
        labelled_df.select(
            *features_df.columns, "regime", "center_range", "center_move"
        ),
        centroids_df.drop("cluster"),
    )


def _cluster_aggregates() -> list[Column]:
    return [
        count("*").alias("days"),
        avg("range_pct").alias("center_range"),
        avg("move_pct").alias("center_move"),
        expr("var_pop(range_pct) + var_pop(move_pct) AS variance"),
    ]


def _fit_clusters(
    vectors_df: DataFrame, num_regimes: int, overall_stats: Row
) -> _ClusteringResult:
    expected_clusters = (
        vectors_df.select(*COORDINATES).distinct().limit(num_regimes).count()
    )
    tolerance = overall_stats.variance**0.5 / 1000
    max_squared_distance = MAX_UNEXPLAINED * overall_stats.days * overall_stats.variance
    for seed in SEEDS:
        kmeans = KMeans(
            k=num_regimes,
            seed=seed,
            maxIter=300,
            tol=tolerance,
            predictionCol="cluster",
        )
        model = kmeans.fit(vectors_df)
        clusters_df = (
            model.transform(vectors_df).groupBy("cluster").agg(*_cluster_aggregates())
        )
        result = _ClusteringResult(model, clusters_df.collect())
        if (
            len(result.clusters) == expected_clusters
            and result.squared_distance <= max_squared_distance
        ):
            return result
    raise ValueError(
        f"found no {expected_clusters} regimes that leave at most {MAX_UNEXPLAINED:.0%} of the variance"
    )
