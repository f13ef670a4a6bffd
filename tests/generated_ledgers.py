"""Generate random ledgers, either valid or with injected data quality issues. All data is synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count

from stockproof.sources.schemas import LEDGER_SCHEMAS
from tests.support import round_half_up

Tables = dict[str, list[dict]]

LAST_DAY = date(2024, 2, 1)
LOG_START = datetime(2024, 1, 31, 22, tzinfo=UTC)

# Synthetic strings that exercise text-handling edge cases.
EDGE_CASE_CODES = [
    *("", " ", "Żółć 1", " żółć\t1\r\n", "%s {0} {lot_id}", 'it\'s "x"', "L" * 1200),
    *("A/007", " b/7 ", "C/7\n", "D/"),
]
EDGE_CASE_FIELDS = [
    *(
        "",
        " 7 ",
        "007",
        "-0",
        "+5",
        "1e3",
        "٣",
        "7\n",
        "\t7",
        "1,5",
        "1.",
        ".5",
        "0.1234567",
        "movement_id",
    ),
    *(
        "2147483648",
        "-9223372036854775808",
        "9223372036854775808",
        "999999999999.999999",
        "1000000000000",
    ),
    *(
        "2023-02-29",
        "2024-02-29",
        "2023-9-1",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ),
]


def generate_valid_ledger(seed: int, documents: int, products: int = 6) -> Tables:
    """Generate receipts, issues, transfers and reservations that pass every check."""
    rng = random.Random(seed)
    tables: Tables = {name: [] for name in LEDGER_SCHEMAS}
    tables["products"] = [
        {"product_id": i, "product_code": f"P-{i}"} for i in range(products)
    ]
    tables["warehouses"] = [
        {"warehouse_id": i, "warehouse_code": f"W-{i}"} for i in range(2)
    ]
    lots = tables["lots"]
    lines = tables["doc_lines"]
    movements = tables["movements"]

    def next_id(rows: list[dict], key: str) -> int:
        """Return the next ID. IDs start negative and have gaps of varying size, to cross many block boundaries."""
        return rows[-1][key] + rng.choice([1, 1, 1, 900, 70_000, 2**35]) if rows else -3

    def post_movement(line: dict, lot: dict, qty: Decimal) -> None:
        amount = round_half_up(qty * lot["unit_price"])
        movements.append(
            {
                "movement_id": next_id(movements, "movement_id"),
                "movement_type": 37,
                "movement_subtype": 71,
                "flags": 0,
            }
            | {
                "owner_id": line["line_id"],
                "lot_id": lot["lot_id"],
                "product_id": lot["product_id"],
            }
            | {"movement_date": line["line_date"], "qty": qty, "amount": amount}
        )
        line.update(
            qty=line["qty"] + qty,
            net_value=line["net_value"] + amount,
            unit_price=lot["unit_price"],
        )
        lot.update(
            on_hand_qty=lot["on_hand_qty"] + qty,
            current_value=lot["current_value"] + amount,
        )

    def receive_lot(line: dict, qty: Decimal, price: Decimal) -> None:
        lots.append(
            {
                "lot_id": next_id(lots, "lot_id"),
                "lot_code": f"LOT-{len(lots)}",
                "lot_date": line["line_date"],
            }
            | {
                "product_id": line["product_id"],
                "warehouse_id": rng.randrange(2),
                "unit_price": price,
                "qty": qty,
            }
            | {
                "received_qty": qty,
                "on_hand_qty": 0,
                "initial_value": qty * price,
                "current_value": 0,
            }
        )
        post_movement(line, lots[-1], qty)

    for doc_id in range(documents):
        day = LAST_DAY - timedelta(days=round(160 * (1 - doc_id / documents) ** 3))
        tables["stock_docs"].append(
            {
                "doc_id": doc_id,
                "doc_code": f"DOC/{doc_id}",
                "doc_date": day,
                "doc_subtype": 71,
            }
        )
        for _ in range(rng.randint(1, 4)):
            product_id = rng.randrange(products)
            lines.append(
                {
                    "line_id": next_id(lines, "line_id"),
                    "doc_id": doc_id,
                    "product_id": product_id,
                    "line_date": day,
                }
                | {
                    "product_code": f"P-{product_id}",
                    "line_type": 0,
                    "flags": 0,
                    "qty": 0,
                    "net_value": 0,
                }
            )
            available_lots = [
                lot
                for lot in lots
                if lot["product_id"] == product_id and lot["on_hand_qty"] >= 10
            ]
            if not available_lots or rng.random() < 0.35:
                receive_lot(
                    lines[-1],
                    Decimal(rng.randint(10, 30)),
                    Decimal(rng.randint(1000, 1100)) / 100,
                )
                continue
            lot, qty = rng.choice(available_lots[-2:]), Decimal(rng.choice([2, 5, 10]))
            post_movement(lines[-1], lot, -qty)
            if rng.random() < 0.4:
                receive_lot(lines[-1], qty, lot["unit_price"])

    for line in rng.sample(lines, len(lines) // 3):
        lot = rng.choice(lots[:12])
        tables["reservation_owners"].append({"owner_id": line["line_id"]})
        movements.append(
            {
                "movement_id": next_id(movements, "movement_id"),
                "movement_type": 26,
                "movement_subtype": 0,
                "flags": 0,
            }
            | {
                "owner_id": line["line_id"],
                "lot_id": lot["lot_id"],
                "product_id": lot["product_id"],
            }
            | {
                "movement_date": line["line_date"],
                "qty": Decimal(rng.randint(1, 4)),
                "amount": Decimal(0),
            }
        )
    tables["line_index"] = [
        {"line_id": line["line_id"], "line_date": line["line_date"]} for line in lines
    ]
    return tables


def generate_messy_ledger(seed: int, documents: int = 160) -> Tables:
    """Generate a ledger, change logs, export and orders with many faults, ties, nulls, duplicates and edge values."""
    rng = random.Random(seed)
    tables = generate_valid_ledger(seed, documents)
    tables["movement_export"] = _generate_export(rng, tables["movements"])
    _inject_faults(rng, tables)
    _add_logs(rng, tables)
    for name, schema in LEDGER_SCHEMAS.items():
        tables[name] = [
            _with_nulls(rng, row, schema.names[1:])
            for row in tables[name]
            if rng.random() > 0.06
        ]
        rng.shuffle(tables[name])
    tables["reservation_owners"] += [
        {"owner_id": None},
        *tables["reservation_owners"][:5],
    ]
    tables["line_index"] += [
        _with_nulls(rng, entry, ["line_date"], 0.3)
        for entry in tables["line_index"][:15]
    ]

    prices = [
        0.1,
        0.2,
        0.3,
        1.005,
        2.675,
        -1.005,
        1.01,
        1e12,
        float("nan"),
        float("inf"),
        None,
    ]
    tables["orders"] = [
        {"o_orderkey": key, "o_totalprice": rng.choice(prices)} for key in range(80)
    ]
    tables["lineitem"] = [
        {"l_orderkey": rng.randrange(90), "l_extendedprice": rng.choice(prices)}
        for _ in range(120)
    ]
    tables["movement_reviews"] = [
        {
            "review_id": review_id,
            "movement_id": rng.choice(tables["movements"])["movement_id"],
        }
        | {"is_fault": rng.choice([0, 1, 1, 2, None])}
        | {"reviewed_on": rng.choice([date(2023, 12, 31), date(2024, 1, 1), None])}
        for review_id in range(600)
    ]
    return tables


def _inject_faults(rng: random.Random, tables: Tables) -> None:
    lots, lines, movements, docs = (
        tables[name] for name in ("lots", "doc_lines", "movements", "stock_docs")
    )
    prices = {lot["lot_id"]: lot["unit_price"] for lot in lots}

    def sample_rows(rows: list[dict], fraction: float) -> list[dict]:
        return [row for row in rows if rng.random() < fraction]

    def random_delta() -> Decimal:
        return Decimal(
            rng.choice(
                ["0.0004", "0.0005", "0.004", "0.005", "-0.005", "1", "-1", "-40"]
            )
        )

    def random_doc_date() -> date:
        return rng.choice(docs)["doc_date"]

    for column in ("current_value", "current_value", "on_hand_qty", "received_qty"):
        for lot in sample_rows(lots, 0.12):
            lot[column] += random_delta()
    for lot in sample_rows(lots, 0.05):
        lot["unit_price"] *= rng.choice([10, 0, -1])
    for row in sample_rows(movements, 0.2):
        row["qty"] = rng.choice(
            [row["qty"]] * 5
            + [Decimal("0.9"), Decimal("-0.900001"), Decimal(0), Decimal(3)]
        )
        row["amount"] = row["qty"] * (
            prices[row["lot_id"]]
            + Decimal(rng.choice(["0.2", "-0.2", "0.200001", "3"]))
        )
    for row in sample_rows(movements, 0.12):
        row.update(movement_subtype=89, flags=rng.choice([16, 20, 48]))
    for row in sample_rows(movements, 0.1):
        row.update(
            movement_date=random_doc_date(), lot_id=rng.choice(lots[-30:])["lot_id"]
        )
    for row in sample_rows(movements, 0.06):
        row.update(
            owner_id=rng.choice(lines[-6:])["line_id"],
            movement_type=rng.choice([37, 37, 37, 26, 12]),
        )
    new_ids = count(movements[-1]["movement_id"] + 1, 40_000)
    for row in sample_rows(movements, 0.05):
        movements += [
            row | {"movement_id": next(new_ids)} for _ in range(rng.randint(1, 3))
        ]

    for line in sample_rows(lines, 0.15):
        line["net_value"] += random_delta()
    for line in sample_rows(lines, 0.2):
        line.update(line_type=rng.randrange(3), flags=rng.choice([1, 4096, 4097, 8192]))
    for line in sample_rows(lines, 0.06):
        line.update(
            qty=Decimal(rng.choice(["0.0001", "-0.000101"])),
            unit_price=Decimal("0.001"),
        )
    for line in sample_rows(lines, 0.08):
        line.update(line_date=random_doc_date(), doc_id=docs[-1]["doc_id"])
    for line in sample_rows(lines, 0.08):
        line["line_id"] = next(new_ids) + 2**50
        lines += [
            line | {"line_id": next(new_ids) + 2**50} for _ in range(rng.randrange(3))
        ]
    for doc in sample_rows(docs, 0.2):
        doc["doc_subtype"] = rng.choice([0, 89])
    for rows, column in (
        (docs, "doc_code"),
        (lots, "lot_code"),
        (lines, "product_code"),
    ):
        for row in sample_rows(rows, 0.15):
            row[column] = rng.choice(EDGE_CASE_CODES)
    for product, code in zip(tables["products"], EDGE_CASE_CODES[2:5]):
        product["product_code"] = code


def _add_logs(rng: random.Random, tables: Tables) -> None:
    """Add change logs with many changes to few rows, overlapping change IDs and timestamps at or near each boundary."""
    lines = tables["doc_lines"][20:50]
    line_ids = [line["line_id"] for line in lines]
    movements = [row for row in tables["movements"] if row["owner_id"] in line_ids]
    log_specs = {
        "line_changes": (
            lines,
            "line_id",
            "net_value",
            {"doc_id": [8, 9], "flags": [4096], "line_type": [1]},
        ),
        "movement_changes": (
            movements,
            "movement_id",
            "amount",
            {"owner_id": line_ids, "movement_type": [26, 12], "lot_id": [-3, 77]}
            | {"movement_date": [date(2024, 1, 28), date(2024, 1, 29)]},
        ),
    }
    for name, (source_rows, key, amount_column, alternatives) in log_specs.items():
        log = []
        for sequence_number in rng.sample(range(400), 170):
            row = dict(rng.choice(source_rows))
            row[amount_column] += Decimal(rng.choice(["0", "0", "0", "0.004", "1"]))
            for column, choices in {**alternatives, key: [-10, -11, -12]}.items():
                if rng.random() < 0.1:
                    row[column] = rng.choice(choices)
            changed_at = LOG_START + timedelta(
                minutes=10 * rng.randrange(24), microseconds=rng.choice([0, 0, 1, -1])
            )
            metadata = {"change_id": sequence_number * 9_000, "changed_at": changed_at}
            metadata["op"] = rng.choice(
                ["insert", "insert", "insert", "update", "delete", "delete", "DELETE"]
            )
            log.append(
                metadata
                | _with_nulls(rng, row, [column for column in row if column != key])
            )
        log += rng.choices(log, k=20)
        rng.shuffle(log)
        tables[name] = log


def _generate_export(rng: random.Random, movements: list[dict]) -> list[dict]:
    """Serialize the early movements as delimited text, including deliberately malformed records."""
    columns = LEDGER_SCHEMAS["movements"].names
    early_rows = [row for row in movements if row["movement_date"] < date(2023, 10, 5)]
    raw_lines = [";".join(columns), "movement_id;x", "", None, ";" * 9, ";" * 10]
    raw_lines += [
        ";".join(str(row[column]) for column in columns)
        for row in rng.choices(early_rows, k=len(early_rows))
    ]
    for field in EDGE_CASE_FIELDS:
        for index in (0, 1, 4, 7, 8):
            fields = [str(early_rows[0][column]) for column in columns]
            raw_lines.append(";".join([*fields[:index], field, *fields[index + 1 :]]))
    rng.shuffle(raw_lines)
    return [
        {"record_id": i, "file_name": "export.txt", "raw_text": text}
        for i, text in enumerate(raw_lines)
    ]


def _with_nulls(
    rng: random.Random, row: dict, columns: list[str], null_rate: float = 0.03
) -> dict:
    return row | {column: None for column in columns if rng.random() < null_rate}
