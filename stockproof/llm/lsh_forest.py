"""A MinHash LSH forest: sorted prefix tries that generate near-duplicate candidates for each text.

In each *tree*, a text is a leaf whose *label* is a string of MinHash digits. Two texts of similarity ``s`` share
a prefix of ``d`` digits with probability ``s**d``, so a shorter prefix gives higher recall but more false
positives. See Bawa, Condie and Ganesan, "LSH forest: self-tuning indexes for similarity search", 2005.

The search is tuned per text. With full labels, every tree may be needed to reach the target recall. Shorter
prefixes allow more trees to be skipped, starting with those where boilerplate puts the text under a large node.
Of the prefix lengths that reach the target, the one with the fewest candidates is used.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from stockproof.llm.batches import flatten, apply_text_udf, unflatten
from stockproof.llm.shingles import min_hashes, shingle_hashes
from stockproof.operators.joins import join_group_summary
from stockproof.workspace import materialize

_DIGIT_BYTES = 2


@dataclass(frozen=True)
class LshForest:
    """A forest of ``trees`` tries over ``width``-word shingles, with prefixes of ``least_depth`` to ``depth`` digits."""

    width: int = 5
    trees: int = 32
    depth: int = 6
    least_depth: int = 4

    def signature(self, text: Column | str) -> Column:
        """Return a text's MinHash signature: its labels in all trees, concatenated."""
        width = self.width
        num_digits = self.trees * self.depth

        def compute_signatures(texts: pa.Array) -> pa.Array:
            signatures = min_hashes(*shingle_hashes(texts, width), num_digits)
            return unflatten(
                signatures.ravel().view(np.uint8),
                np.arange(len(texts) + 1) * num_digits * _DIGIT_BYTES,
            )

        return apply_text_udf(compute_signatures, "binary", text)

    def spare_trees(self, threshold: float, recall: float) -> dict[int, int]:
        """Map each prefix length that reaches ``recall`` to the number of arbitrary trees a text may skip.

        A neighbour can then be missed only if it matches in at most that many trees. The false negative budget is
        split between the two texts of a pair and the prefix lengths available to each.
        """
        lengths = range(self.depth, self.least_depth - 1, -1)
        max_miss_rate = (1 - recall) / (2 * len(lengths))
        spare_by_length = {}
        for length in lengths:
            p_match = threshold**length
            pmf = (
                math.comb(self.trees, n)
                * p_match**n
                * (1 - p_match) ** (self.trees - n)
                for n in range(self.trees)
            )
            if num_within_budget := sum(
                cdf <= max_miss_rate for cdf in accumulate(pmf)
            ):
                spare_by_length[length] = num_within_budget - 1
        if not spare_by_length:
            raise ValueError(
                f"a recall of {recall} at similarity {threshold} needs more trees or shorter prefixes"
            )
        return spare_by_length

    def shared_nodes(self, texts: DataFrame) -> DataFrame:
        """Return one row per ``text_no`` and trie node (``prefix``, ``length``) that it shares with other texts.

        ``crowd`` is the number of texts under the node, and ``first`` is their minimum ``text_no``.
        """
        label_bytes = self.depth * _DIGIT_BYTES
        tree = explode(sequence(lit(0), lit(self.trees - 1))).alias("tree")
        leaves = texts.select("text_no", "signature", tree).select(
            "text_no",
            "tree",
            substring("signature", col("tree") * label_bytes + 1, label_bytes).alias(
                "label"
            ),
        )
        # The tries are interleaved in one sorted table. Ending the key in text_no splits skewed labels across partitions.
        sort_keys = [
            substring("label", 1, self.least_depth * _DIGIT_BYTES),
            "tree",
            "label",
            "text_no",
        ]
        pruned = leaves.orderBy(*sort_keys).mapInArrow(
            _prune_singleton_leaves(self.least_depth), leaves.schema
        )

        length = explode(sequence(lit(self.least_depth), lit(self.depth))).alias(
            "length"
        )
        prefix = xxhash64(
            "tree", substring("label", 1, col("length") * _DIGIT_BYTES)
        ).alias("prefix")
        paths = (
            materialize(pruned).select("*", length).select("text_no", "length", prefix)
        )
        nodes = paths.groupBy("prefix").agg(
            count("*").alias("crowd"), F.min("text_no").alias("first")
        )
        return join_group_summary(
            paths, nodes.filter(col("crowd") > 1), "prefix", "inner"
        )


def build_probes(shared_nodes: DataFrame, spare_trees: dict[int, int]) -> DataFrame:
    """Return the ``prefixes`` to probe for each ``text_no`` that has candidates.

    The blocking key, ``home``, is the minimum ``text_no`` under those prefixes.
    """

    def build_probe_plan(length: int) -> Column:
        largest_first = sort_array(
            F.filter("nodes", lambda node: node["length"] == length), asc=False
        )
        nodes = F.slice(largest_first, spare_trees[length] + 1, size("nodes"))
        num_candidates = aggregate(
            nodes, lit(0).cast("long"), lambda acc, node: acc + node["crowd"] - 1
        )
        return struct(
            num_candidates.alias("candidates"),
            lit(-length).alias("shortness"),
            nodes.alias("nodes"),
        )

    node = struct("crowd", "prefix", "length", "first")
    return (
        shared_nodes.groupBy("text_no")
        .agg(collect_list(node).alias("nodes"))
        .select(
            "text_no",
            array_min(array(*map(build_probe_plan, spare_trees)))["nodes"].alias(
                "nodes"
            ),
        )
        .select(
            "text_no",
            col("nodes.prefix").alias("prefixes"),
            array_min("nodes.first").alias("home"),
        )
        .dropna(subset="home")
    )


def _prune_singleton_leaves(
    prefix_length: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that drops leaves whose prefix is unique.

    The leaves are sorted, so only adjacent ones need comparing. The first and last leaves of a batch are always
    kept, since they may match a leaf in another batch.
    """

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            prefixes = flatten(batch["label"])[0].reshape(len(batch), -1)[
                :, : prefix_length * _DIGIT_BYTES
            ]
            matches_next = (prefixes[1:] == prefixes[:-1]).all(axis=1)
            yield batch.filter(
                np.append(True, matches_next) | np.append(matches_next, True)
            )

    return prune
