"""Join helpers for the two most common cases in an audit: skewed keys and selective lookups in a large table."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from stockproof.operators.narrowing import prefilter_by_ids, select_ids

# Number of salt buckets that spread one key's findings across tasks before the evidence join fans them out.
EVIDENCE_SALT_BUCKETS = 128


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, which aggregates ignore, so that fixed groups appear even for empty input."""
    return union_all([df, df.sparkSession.range(0, 1, 1, 1).select()])


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each row to its group's single summary row, using null-safe key equality.

    Adaptive query execution (AQE) can split a skewed key across tasks only if the join has its own exchanges.
    A plain equi-join shares them with an adjacent ``groupBy`` on the same key, leaving the skewed key in one
    task. A null-safe join is partitioned differently from a ``groupBy``, so its exchanges are never shared.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_attached_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_group_summary_if_keyed(
    df: DataFrame, summary: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Like :func:`join_group_summary`, but null keys never match and are salted by ``row_id`` to avoid skew."""
    salt = when(col(key).isNull(), xxhash64(row_id)).otherwise(0)
    summary_key = col(f"_attached_{key}")
    keyed_summary = summary.dropna(subset=key).withColumnRenamed(
        key, f"_attached_{key}"
    )
    return df.join(
        keyed_summary,
        struct(col(key), salt) == struct(summary_key, lit(0).cast("long")),
        "left",
    ).drop(summary_key)


def filter_by_ids(df: DataFrame, key: str, lookup_df: DataFrame) -> DataFrame:
    """Return exactly the rows whose ``key`` is among the ids in ``lookup_df``, which is evaluated twice."""
    ids = select_ids(lookup_df, key)
    return join_group_summary(
        prefilter_by_ids(df, key, ids), ids.distinct(), key, "left_semi"
    )


def with_labels(findings: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Left join each lookup table to the findings on the lookup's first column, which must be unique.

    Unmatched findings are kept with null labels. A lookup's join key may be a column added by an earlier
    lookup.
    """
    return reduce(
        lambda acc, lookup: acc.join(lookup, lookup.columns[0], "left"),
        lookups,
        findings,
    )


def join_evidence(
    findings: DataFrame,
    evidence: DataFrame,
    keys: Sequence[str],
    finding_id: str,
    finding_keys: DataFrame | None = None,
) -> DataFrame:
    """Left join findings to evidence on ``keys``, returning one row per match or unmatched finding.

    The output can be far larger than either input, so hot keys must be split before the join fans out. Findings
    are salted by id across a fixed number of partitions, and evidence is replicated only to the salts present for
    its key. Deriving those salts re-evaluates ``findings``, or uses ``finding_keys`` if given: the same ids and
    keys without labels.
    """
    salt = pmod(xxhash64(finding_id), lit(EVIDENCE_SALT_BUCKETS)).alias("_salt")
    salts = (
        (findings if finding_keys is None else finding_keys)
        .select(*keys, salt)
        .dropna()
        .distinct()
    )
    num_partitions = findings.sparkSession.sparkContext.defaultParallelism
    salted = findings.select("*", salt).repartition(num_partitions, *keys, "_salt")
    return salted.join(
        join_group_summary(evidence, salts, keys, "inner"), [*keys, "_salt"], "left"
    ).drop("_salt")
