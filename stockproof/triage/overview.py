"""Aggregate, rank and group full-history audit findings for triage and repair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    first,
    grouping_id,
    lit,
    row_number,
    struct,
    when,
)

from stockproof.audit.faults import VALUE_DRIFT
from stockproof.audit.history import lot_findings
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.dates import year_month
from stockproof.functions.numeric import zero_if_null, ratio
from stockproof.functions.text import first_matching_case
from stockproof.operators.graph import connected_components
from stockproof.operators.joins import (
    join_group_summary_if_keyed,
    filter_by_ids,
    union_all,
    with_null_row,
    with_labels,
)
from stockproof.operators.narrowing import prefilter_by_ids
from stockproof.operators.ordered import collect_ordered_lists
from stockproof.sources.ledger import Ledger
from stockproof.workspace import materialize

ROLLUP_DIMENSIONS = ("check_no", "month", "warehouse_id")
GRAND_TOTAL_LEVEL = 2 ** len(ROLLUP_DIMENSIONS) - 1


def findings_rollup(findings: DataFrame, lots: DataFrame) -> DataFrame:
    """Aggregate findings, affected products and exposure by check, month and warehouse, with all subtotals.

    ``level`` is a bitmask of the rolled-up columns, which distinguishes subtotals from groups with a null key.
    """
    per_product = (
        with_labels(findings, lots.select("lot_id", "warehouse_id"))
        .withColumn("month", year_month("finding_date"))
        .groupBy(*ROLLUP_DIMENSIONS, "product_id")
        .agg(count("*").alias("findings"), F.sum("exposure").alias("exposure"))
    )
    return (
        with_null_row(per_product)
        .cube(*ROLLUP_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("level"),
            zero_if_null(F.sum("findings")).alias("findings"),
            count_distinct("product_id").alias("product_count"),
            zero_if_null(F.sum("exposure")).alias("exposure"),
        )
        .filter((col("findings") > 0) | (col("level") == GRAND_TOTAL_LEVEL))
        .select("level", *ROLLUP_DIMENSIONS, "findings", "product_count", "exposure")
    )


def worst_products(
    findings: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` products by exposure, with their ``share`` of the monthly total."""
    per_product = materialize(
        findings.dropna(subset=["finding_date", "product_id"])
        .groupBy(year_month("finding_date").alias("month"), "product_id")
        .agg(
            count("*").alias("findings"),
            count_distinct("check_no").cast("int").alias("checks"),
            F.sum("exposure").alias("exposure"),
        )
    )

    # Spark applies the rank limit per task before the shuffle, so no task has to process all of a month's products.
    rank_window = Window.partitionBy("month").orderBy(
        desc("exposure"), desc("findings"), "product_id"
    )
    top_products = per_product.withColumn(
        "rank", row_number().over(rank_window)
    ).filter(col("rank") <= top_n)
    monthly_totals = per_product.groupBy("month").agg(
        F.sum("exposure").alias("month_exposure")
    )
    share = ratio("exposure", "month_exposure")
    return with_labels(top_products.join(monthly_totals, "month"), products).select(
        "month",
        "rank",
        "product_id",
        "product_code",
        "findings",
        "checks",
        "exposure",
        share.alias("share"),
    )


def faulty_lot_evidence(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return evidence for lots with value drift or mispriced movements, one row per ``kind`` and ``item_id``.

    The kinds are ``drift``, ``mispriced`` (with ``doc_id`` and ``finding_date``) and ``correction``. This is the
    long-format version of :func:`faulty_lot_dossiers`, and stays distributed even when one lot has many rows.
    """
    kind = when(col("check_no") == VALUE_DRIFT, "drift").otherwise("mispriced")
    findings = materialize(
        lot_findings(ledger, cfg).select(
            "lot_id",
            kind.alias("kind"),
            col("entity_id").alias("item_id"),
            "doc_id",
            "finding_date",
        )
    )
    corrections = filter_by_ids(
        ledger.movements.filter(rules.is_correction(cfg)), "lot_id", findings
    ).select(
        "lot_id", lit("correction").alias("kind"), col("movement_id").alias("item_id")
    )
    return union_all([findings, corrections])


def faulty_lot_dossiers(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return one row per faulty lot with complete arrays of evidence ids and the lot's consumption ``stage``.

    A lot at stage ``before_first_issue`` can be repaired with no downstream impact.
    """
    evidence = faulty_lot_evidence(ledger, cfg)
    kind = col("kind")
    is_mispriced = col("kind") == "mispriced"
    id_cols = {
        "mispriced_ids": when(is_mispriced, col("item_id")),
        "doc_ids": col("doc_id"),
        "correction_ids": when(kind == "correction", col("item_id")),
    }
    evidence_ids = (
        evidence.withColumns(id_cols)
        .unpivot("lot_id", list(id_cols), "list", "id")
        .dropna()
        .distinct()
    )
    id_lists = (
        collect_ordered_lists(evidence_ids, ["lot_id", "list"], "id", "id", "ids")
        .groupBy("lot_id")
        .pivot("list", list(id_cols))
        .agg(first("ids"))
    )

    findings = evidence.filter(kind != "correction")
    lots = findings.groupBy("lot_id").agg(
        bool_or(kind == "drift").alias("value_drift"),
        F.min(when(is_mispriced, col("finding_date"))).alias("first_mispriced_on"),
    )
    issue_counts = (
        prefilter_by_ids(
            ledger.movements.filter(rules.is_issue(cfg)), "lot_id", findings
        )
        .groupBy("lot_id")
        .count()
    )
    stock = prefilter_by_ids(ledger.lots, "lot_id", findings).select(
        "lot_id", "on_hand_qty"
    )
    stage = first_matching_case(
        {"before_first_issue": col("count").isNull(), "in_use": col("on_hand_qty") > 0},
        otherwise="used_up",
    )
    return (
        lots.join(issue_counts, "lot_id", "left")
        .join(stock, "lot_id", "left")
        .join(id_lists, "lot_id", "left")
        .select(
            "lot_id",
            "value_drift",
            *(coalesce(name, array()).alias(name) for name in id_cols),
            "first_mispriced_on",
            zero_if_null("count").alias("issue_count"),
            stage.alias("stage"),
        )
    )


def repair_cases(findings: DataFrame) -> DataFrame:
    """Group findings connected through shared lots or documents into cases, each keyed by its first finding.

    To avoid a self-join on findings, each document is anchored to the minimum lot id among its findings.
    Only the few documents with findings on multiple lots produce edges for the connected components step.
    """
    finding_rows = materialize(
        findings.select("check_no", "entity_id", "exposure", "lot_id", "doc_id")
    )
    anchors = (
        finding_rows.dropna(subset=["lot_id", "doc_id"])
        .groupBy("doc_id")
        .agg(F.min("lot_id").alias("anchor_id"))
    )
    with_anchors = join_group_summary_if_keyed(
        finding_rows, anchors, "doc_id", "entity_id"
    )
    edges = (
        with_anchors.filter(col("lot_id") != col("anchor_id"))
        .select("lot_id", "anchor_id")
        .distinct()
    )
    components = connected_components(materialize(edges.toDF("left", "right")))

    # A case's grouping key is one of its lot ids or, if it has no lots, its only document id.
    case_lot_id = coalesce("component", "node")
    case_key = struct(
        case_lot_id.isNull().alias("is_document"),
        coalesce(case_lot_id, "doc_id").alias("id"),
    )
    with_nodes = with_anchors.withColumn("node", coalesce("lot_id", "anchor_id"))
    assignments = join_group_summary_if_keyed(
        with_nodes, components, "node", "entity_id"
    )
    assignments = materialize(
        assignments.withColumn("case", when(case_key["id"].isNotNull(), case_key))
    )
    cases = (
        assignments.dropna(subset="case")
        .groupBy("case")
        .agg(
            F.min(struct("check_no", "entity_id")).alias("first"),
            count("*").alias("size"),
            F.sum("exposure").alias("total"),
        )
    )
    return join_group_summary_if_keyed(assignments, cases, "case", "entity_id").select(
        "check_no",
        "entity_id",
        coalesce("first.check_no", "check_no").alias("case_check_no"),
        coalesce("first.entity_id", "entity_id").alias("case_entity_id"),
        coalesce("size", lit(1)).alias("case_size"),
        coalesce("total", "exposure").alias("case_exposure"),
    )
