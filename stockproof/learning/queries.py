"""Entry points for running the machine learning jobs on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockproof.config import AuditConfig
from stockproof.defaults import DEFAULTS
from stockproof.learning import discovery, false_alarms, signatures
from stockproof.sources.ledger import read_ledger, read_table
from stockproof.sources.store import Store
from stockproof.workspace import materialize


def false_alarm_classifier(
    spark: SparkSession,
    source: str,
    cfg: AuditConfig = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Train a classifier on clerks' verdicts, save it, and score every price mismatch.

    Verdicts given in the month of the run date or later are held out as the ``test`` split.
    """
    signals = false_alarms.extract_mismatch_signals(read_ledger(spark, source), cfg)
    reviews = read_table(spark, source, "movement_reviews")
    mismatches = materialize(
        false_alarms.with_verdicts(signals, reviews, test_from=cfg.as_of.replace(day=1))
    )
    model = false_alarms.train(mismatches.filter(col("split") == "train"))
    false_alarms.publish_model(model, Store(spark, output))
    return false_alarms.score(mismatches, model)


def fault_signature_clusters(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Cluster price mismatches by error type."""
    return signatures.cluster_fault_signatures(read_ledger(spark, source), cfg)


def unknown_fault_discovery(
    spark: SparkSession, source: str, cfg: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return documents and lots that are outliers in their peer group, ranked by descending anomaly score."""
    return discovery.detect_anomalies(read_ledger(spark, source), cfg)
