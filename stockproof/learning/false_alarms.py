"""Classify price mismatches as real faults or false alarms, using clerks' verdicts as labels."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, max_by, when

from stockproof.audit.faults import line_totals
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.numeric import ratio, rounded_equal
from stockproof.operators.joins import join_group_summary, filter_by_ids
from stockproof.sources.ledger import Ledger
from stockproof.sources.store import Store
from stockproof.stock.prices import classify_price_mismatches
from stockproof.workspace import materialize, materialize_with_metrics

RELATIVE_GAPS = (0.02, 0.05, 0.1, 0.2, 0.5)
SIGNALS = (
    "explained_by_correction",
    "unexplained_by_correction",
    "line_is_unbalanced",
    "differs_from_line_price",
    "is_receipt",
    *(f"gap_above_{gap:.0%}" for gap in RELATIVE_GAPS),
)
REGULARIZATION = 0.01
MODEL_NAME = "false_alarm_model"


def extract_mismatch_signals(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return all price mismatches, regardless of date, with ``signals``: one binary feature per name in ``SIGNALS``."""
    mismatches = materialize(
        classify_price_mismatches(ledger, cfg).withColumnRenamed("owner_id", "line_id")
    )
    line_ids = mismatches.select("line_id")
    lines = filter_by_ids(ledger.doc_lines, "line_id", line_ids).select(
        "line_id", "unit_price", "net_value"
    )
    totals = line_totals(filter_by_ids(ledger.movements, "owner_id", line_ids), cfg)
    relative_gap = F.abs(ratio(rules.price_error(), col("qty") * col("lot_price")))
    signals = [
        col("verdict") == "explained",
        col("verdict") == "unexplained",
        ~rounded_equal("moved_amount", "net_value", cfg.money_scale),
        rules.price_is_off(cfg.price_tolerance, "unit_price"),
        col("qty") > 0,
        *(relative_gap > threshold for threshold in RELATIVE_GAPS),
    ]
    return join_group_summary(
        mismatches, lines.join(totals, "line_id"), "line_id"
    ).select(
        "movement_id",
        array(*(signal.eqNullSafe(True).cast("double") for signal in signals)).alias(
            "signals"
        ),
    )


def with_verdicts(
    mismatches: DataFrame, reviews: DataFrame, test_from: date
) -> DataFrame:
    """Add the latest valid verdict as ``label``, and a ``split`` of train, test (from ``test_from``) or unlabelled."""
    verdicts = (
        reviews.filter(col("reviewed_on").isNotNull() & col("is_fault").isin(0, 1))
        .groupBy("movement_id")
        .agg(
            *(
                max_by(name, "review_id").alias(name)
                for name in ("is_fault", "reviewed_on")
            )
        )
    )
    reviewed_on = col("reviewed_on")
    split = (
        when(reviewed_on < test_from, "train")
        .when(reviewed_on >= test_from, "test")
        .otherwise("unlabelled")
    )
    return mismatches.join(verdicts, "movement_id", "left").select(
        *mismatches.columns, split.alias("split"), col("is_fault").alias("label")
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on ``signals`` and ``label``. If either class is missing, the score is constant.

    Signals are binary, so any number of examples aggregates losslessly into a few thousand weighted rows. Fitting
    on those rows in a fixed order makes the model exactly reproducible.
    """
    weighted_examples, label_range = materialize_with_metrics(
        examples.groupBy("signals", "label").count(),
        least=F.min("label"),
        greatest=F.max("label"),
    )
    if label_range["least"] == label_range["greatest"]:
        weighted_examples = examples.sparkSession.range(2).select(
            lit([0.0] * len(SIGNALS)).alias("signals"),
            col("id").alias("label"),
            lit(1).alias("count"),
        )
    sorted_examples = weighted_examples.coalesce(1).sortWithinPartitions(
        "signals", "label"
    )
    estimator = LogisticRegression(weightCol="count", regParam=REGULARIZATION)
    return estimator.fit(
        sorted_examples.withColumn("features", array_to_vector("signals"))
    )


def score(mismatches: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace ``signals`` with ``score``, the predicted probability that the mismatch is a real fault."""
    scored = model.transform(
        mismatches.withColumn("features", array_to_vector("signals"))
    )
    return scored.select(
        *mismatches.columns, vector_to_array("probability")[1].alias("score")
    ).drop("signals")


def publish_model(model: LogisticRegressionModel, store: Store) -> None:
    """Save the model for later nightly runs, replacing the previous version."""
    with store.transaction():
        store.properties[MODEL_NAME] = store.new_folder(MODEL_NAME)
        model.save(f"{store.root}/{store.properties[MODEL_NAME]}")


def load_model(store: Store) -> LogisticRegressionModel:
    """Load the most recently published model."""
    return LogisticRegressionModel.load(f"{store.root}/{store.properties[MODEL_NAME]}")
