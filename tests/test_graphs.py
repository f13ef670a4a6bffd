"""Check transfers and cases against plain Python references, on graphs with long chains, cycles and high fan-out."""

import random
from collections import defaultdict

import pytest

from stockproof.defaults import DEFAULTS
from stockproof.operators import graph
from stockproof.stock import transfers
from stockproof.workspace import GrowingTable, materialize
from tests.support import rows, operator_row_counts, values

CHAIN = range(1000, 1300)


@pytest.fixture(scope="module")
def tables():
    """Build tables from (source lots, target lots) lines. Most point forward, so much of the graph is acyclic."""
    rng = random.Random(11)
    lines = [([lot], [lot + 1]) for lot in CHAIN]
    for _ in range(45):
        middle = rng.randrange(4, 116)
        upstream = range(middle - 4, middle + 1)
        downstream = range(middle, middle + 5)
        lines.append(
            (
                rng.choices(upstream, k=rng.randint(1, 3)),
                rng.choices(downstream, k=rng.randint(1, 3)),
            )
        )
    lines += [
        ([200], [201]),
        ([201], [202]),
        ([202], [201, 203]),
        ([210], [210]),
        ([220, 221], [220, 221, 222]),
    ]
    lines += [
        ([300, 301, 302], [302, 310, 311]),
        ([301, 303], [310, 311]),
        ([None, 320], [None]),
    ]
    lines += [
        (range(400, 420), [450, 451, 452, 453, 419]),
        (range(410, 425), [450, 451, 452, 454]),
    ]
    lines += [
        ([405, 424], [451]),
        (range(424, 436), [450, 452, 454]),
        ([400, 440], [450, 453, 455]),
    ]
    movements = [
        {
            "movement_type": 37,
            "owner_id": owner,
            "lot_id": lot,
            "qty": sign * rng.randint(1, 9),
        }
        for owner, sides in enumerate(lines)
        for sign, lots in zip((-1, 1), sides)
        for lot in lots
    ]
    lots = [
        {
            "lot_id": lot,
            "unit_price": rng.randint(1, 99),
            "qty": 1,
            "received_qty": 1,
            "on_hand_qty": 1,
        }
        | {
            "initial_value": 1,
            "current_value": (
                2 if lot in (5, 6, 40, 80, 202, 300, 303, 1000, 1290) else 1
            ),
        }
        for lot in [*range(330), *CHAIN]
        if lot % 31
    ]
    return {
        "lots": lots,
        "movements": [row | {"movement_id": i} for i, row in enumerate(movements)],
    }


@pytest.fixture(scope="module")
def ledger(ledger_of, tables):
    return ledger_of(**tables)


@pytest.fixture(scope="module")
def sources(tables):
    """Map each target lot to the quantity that each other lot issued on its inbound transfer lines."""
    line_targets = {
        (row["owner_id"], row["lot_id"])
        for row in tables["movements"]
        if row["qty"] > 0
    }
    weights = defaultdict(lambda: defaultdict(int))
    for row in tables["movements"]:
        for owner, target in line_targets:
            if (
                row["qty"] < 0
                and owner == row["owner_id"]
                and len({target, row["lot_id"]} - {None}) == 2
            ):
                weights[target][row["lot_id"]] -= row["qty"]
    return dict(weights)


def hops_from(start, sources):
    hops, frontier = {start: 0}, {start}
    while frontier := {
        lot
        for lot, parents in sources.items()
        if lot not in hops and frontier & parents.keys()
    }:
        hops |= dict.fromkeys(frontier, max(hops.values()) + 1)
    return hops


def test_lot_origins_match_breadth_first_search(ledger, sources):
    origins = {lot for parents in sources.values() for lot in parents} - sources.keys()
    expected = [
        (lot, origin, hops)
        for origin in origins
        for lot, hops in hops_from(origin, sources).items()
        if hops
    ]
    assert rows(
        transfers.lot_origins(ledger, DEFAULTS), "lot_id", "origin_lot_id", "hops"
    ) == sorted(expected)


def test_fault_spread_finds_nearest_seed_in_logarithmic_iterations(
    ledger, tables, sources, monkeypatch
):
    seeds = [lot["lot_id"] for lot in tables["lots"] if lot["current_value"] == 2]
    candidates = [
        (lot, hops, seed)
        for seed in seeds
        for lot, hops in hops_from(seed, sources).items()
    ]
    nearest = {
        candidate[0]: candidate for candidate in sorted(candidates, reverse=True)
    }

    iterations = GrowingTable()
    monkeypatch.setattr(graph, "GrowingTable", lambda: iterations)
    assert rows(
        transfers.fault_spread(ledger, DEFAULTS), "lot_id", "hops", "seed_lot_id"
    ) == sorted(nearest.values())
    assert len(iterations) - 1 <= len(CHAIN).bit_length() + 3
    resolved_df = iterations.read().filter("via IS NULL")
    assert resolved_df.count() == resolved_df.distinct().count()


def test_recosting_matches_evaluation_in_topological_order(ledger, tables, sources):
    prices = {lot["lot_id"]: lot["unit_price"] for lot in tables["lots"]}
    solved = {
        lot: (0, prices.get(lot))
        for parents in sources.values()
        for lot in parents
        if lot not in sources
    }
    while ready := [
        lot
        for lot, parents in sources.items()
        if lot not in solved and parents.keys() <= solved.keys()
    ]:
        for lot in ready:
            depths, costs = zip(*(solved[source] for source in sources[lot]))
            weights = sources[lot].values()
            mean = (
                None
                if None in costs
                else sum(cost * weight for cost, weight in zip(costs, weights))
                / sum(weights)
            )
            solved[lot] = (max(depths) + 1, mean)

    actual = rows(transfers.transfer_recosting(ledger, DEFAULTS))
    assert [row[0] for row in actual] == sorted(sources)
    for lot, *metrics in actual:
        assert metrics == pytest.approx(
            [len(sources[lot]), *solved.get(lot, (None, None)), prices.get(lot)]
        )
    assert {201, 202, 203, 220, 221, 222}.isdisjoint(solved) and {
        302,
        310,
        311,
    } <= solved.keys()


def test_wide_transfer_is_not_expanded_into_lot_pairs(ledger_of):
    base_row = {"movement_type": 37, "owner_id": 1}
    legs = [
        base_row | {"movement_id": lot, "lot_id": lot, "qty": (-1) ** lot}
        for lot in range(2000)
    ]
    assert transfers.build_transfer_arcs(
        ledger_of(movements=legs).movements, DEFAULTS
    ).count() < 2 * len(legs)


def test_recosting_wide_transfers_with_shared_targets_avoids_row_explosion(
    ledger_of, monkeypatch
):
    legs = [
        (line, lot, -1)
        for line in (0, 1)
        for lot in range(300 * line, 300 * line + 500)
    ]
    legs += [(line, lot, 1) for line in (0, 1) for lot in range(5000, 5500)]
    columns = ("movement_id", "movement_type", "owner_id", "lot_id", "qty")
    ledger = ledger_of(
        movements=[dict(zip(columns, (i, 37, *leg))) for i, leg in enumerate(legs)]
    )
    row_counts = []

    def materialize_spy(df):
        df.collect()
        row_counts.extend(operator_row_counts(df))
        return materialize(df)

    monkeypatch.setattr(transfers, "materialize", materialize_spy)
    assert (
        values(
            materialize_spy(transfers.transfer_recosting(ledger, DEFAULTS)),
            "source_count",
        )
        == [800] * 500
    )
    assert max(row_counts) <= 3 * len(legs)


def test_connected_components_of_long_path_star_and_self_loop(spark):
    groups = [range(0, 120), range(500, 700), range(900, 901)]
    edges = (
        [(node, node + 1) for node in groups[0][:-1]]
        + [(500, node) for node in groups[1]]
        + [(900, 900)]
    )
    members = defaultdict(list)
    for node, component in rows(
        graph.connected_components(
            spark.createDataFrame(edges, "left long, right long")
        )
    ):
        members[component].append(node)
    assert sorted(members.values()) == [list(group) for group in groups]
