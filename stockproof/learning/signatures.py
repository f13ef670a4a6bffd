"""Unsupervised clustering of price mismatches into error types.

A misplaced decimal point, a flipped sign and a stale price each produce a typical ratio of booked price to lot price.
Mismatches are clustered by that ratio and by whether their lot was ever corrected.
"""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
)

from stockproof.audit.faults import find_mispriced_movements, with_correction_flag
from stockproof.config import AuditConfig
from stockproof.functions.numeric import ratio, signed_log
from stockproof.session import run_concurrently
from stockproof.sources.ledger import Ledger
from stockproof.workspace import materialize, materialize_with_metrics

Centres = Sequence[tuple[float, ...]]

FEATURE_COLUMNS = ("log_ratio", "corrected")
RESTARTS = 4
GRID_DECIMALS = 2
CONVERGENCE_THRESHOLD = 0.999


def cluster_fault_signatures(
    ledger: Ledger, cfg: AuditConfig, max_clusters: int = 6
) -> DataFrame:
    """Return ``log_ratio``, the ``corrected`` flag and ``cluster`` for each mismatch with a positive lot price.

    Runs k-means in two stages: several restarts on a histogram of the points, then iterations over all points
    from the best restart until convergence. Clusters are numbered in ascending order of ratio.
    """
    lots = with_correction_flag(
        ledger.lots.filter(col("unit_price") > 0), ledger.movements, cfg
    )
    points, metrics = materialize_with_metrics(
        find_mispriced_movements(ledger.movements, lots, cfg).select(
            "movement_id",
            signed_log(ratio(ratio("amount", "qty"), "lot_price")).alias("log_ratio"),
            col("is_corrected").cast("int").alias("corrected"),
        ),
        points=count("*"),
    )
    if not metrics["points"]:
        return points.withColumn("cluster", lit(0))
    return points.withColumn(
        "cluster",
        _nearest_centre(
            _refine_centres(points, _select_initial_centres(points, max_clusters))
        ),
    )


def _select_initial_centres(points: DataFrame, max_clusters: int) -> Centres:
    # The ledger's decimal precision bounds the log ratio to [-42, 42], so the histogram has fewer than 17,000 bins.
    bins = materialize(
        points.groupBy(
            *(
                F.round(feature, GRID_DECIMALS).alias(feature)
                for feature in FEATURE_COLUMNS
            )
        ).count()
    )
    histogram = (
        bins.coalesce(1)
        .sortWithinPartitions(*FEATURE_COLUMNS)
        .withColumn("features", array_to_vector(array(*FEATURE_COLUMNS)))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=max_clusters, weightCol="count", seed=seed).fit(histogram)

    best_model = min(
        run_concurrently(points.sparkSession, fit, range(RESTARTS)),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(tuple(centre.tolist()) for centre in best_model.clusterCenters())


def _refine_centres(points: DataFrame, centres: Centres) -> Centres:
    """Run Lloyd's algorithm until the fraction of unchanged assignments reaches ``CONVERGENCE_THRESHOLD``."""
    means, _ = _update_centres(points, centres, centres)
    while True:
        next_means, unchanged_fraction = _update_centres(points, means, centres)
        if unchanged_fraction >= CONVERGENCE_THRESHOLD:
            return centres
        centres, means = means, next_means


def _update_centres(
    points: DataFrame, centres: Centres, previous_centres: Centres
) -> tuple[Centres, float]:
    """Return the cluster means for ``centres`` and the fraction of assignments unchanged from ``previous_centres``."""
    # Decimal sums are independent of row order, which keeps the iterations deterministic.
    sums = [
        F.sum(col(feature).cast("decimal(20,17)")).alias(feature)
        for feature in FEATURE_COLUMNS
    ]
    cluster_stats = (
        points.withColumn("cluster", _nearest_centre(centres))
        .groupBy("cluster")
        .agg(
            *sums,
            count("*").alias("size"),
            count_if(col("cluster") == _nearest_centre(previous_centres)).alias(
                "unmoved"
            )
        )
        .collect()
    )
    means = list(centres)
    for row in cluster_stats:
        means[row.cluster] = tuple(
            float(row[feature] / row.size) for feature in FEATURE_COLUMNS
        )
    return means, sum(row.unmoved for row in cluster_stats) / sum(
        row.size for row in cluster_stats
    )


def _nearest_centre(centres: Centres) -> Column:
    distances = array(
        *(
            sum(
                (col(feature) - coord) ** 2
                for feature, coord in zip(FEATURE_COLUMNS, centre)
            )
            for centre in centres
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
