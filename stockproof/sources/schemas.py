"""Schema definitions and validation for the ledger and its auxiliary tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from stockproof.functions.numeric import AMOUNT_TYPE, TOTAL_TYPE

ID = LongType()
CODE = IntegerType()
TEXT = StringType()
DAY = DateType()


class SchemaError(ValueError):
    """Raised for missing tables, missing columns or type mismatches. ``problems`` lists every error."""

    def __init__(self, problems: list[str]) -> None:
        super().__init__("; ".join(problems))
        self.problems = problems


def schema_of(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The first column of each table is its id.
LEDGER_SCHEMAS = {
    "lots": schema_of(
        lot_id=ID,
        lot_code=TEXT,
        lot_date=DAY,
        product_id=ID,
        warehouse_id=ID,
        unit_price=AMOUNT_TYPE,
        qty=AMOUNT_TYPE,
        received_qty=AMOUNT_TYPE,
        on_hand_qty=AMOUNT_TYPE,
        initial_value=AMOUNT_TYPE,
        current_value=AMOUNT_TYPE,
    ),
    "movements": schema_of(
        movement_id=ID,
        movement_type=CODE,
        movement_subtype=CODE,
        flags=CODE,
        owner_id=ID,
        lot_id=ID,
        product_id=ID,
        movement_date=DAY,
        qty=AMOUNT_TYPE,
        amount=AMOUNT_TYPE,
    ),
    "stock_docs": schema_of(doc_id=ID, doc_code=TEXT, doc_date=DAY, doc_subtype=CODE),
    "doc_lines": schema_of(
        line_id=ID,
        doc_id=ID,
        product_id=ID,
        product_code=TEXT,
        line_date=DAY,
        line_type=CODE,
        flags=CODE,
        qty=AMOUNT_TYPE,
        unit_price=AMOUNT_TYPE,
        net_value=AMOUNT_TYPE,
    ),
    "line_index": schema_of(line_id=ID, line_date=DAY),
    "products": schema_of(product_id=ID, product_code=TEXT),
    "warehouses": schema_of(warehouse_id=ID, warehouse_code=TEXT),
    "reservation_owners": schema_of(owner_id=ID),
}

_CHANGE_HEADER = schema_of(change_id=ID, changed_at=TimestampType(), op=TEXT)

SCHEMAS = LEDGER_SCHEMAS | {
    "line_changes": StructType([*_CHANGE_HEADER, *LEDGER_SCHEMAS["doc_lines"]]),
    "movement_changes": StructType([*_CHANGE_HEADER, *LEDGER_SCHEMAS["movements"]]),
    "movement_export": schema_of(record_id=ID, file_name=TEXT, raw_text=TEXT),
    "movement_reviews": schema_of(
        review_id=ID, movement_id=ID, is_fault=CODE, reviewed_on=DAY
    ),
}

# The monetary value column of each table. These may also use the wider ``TOTAL_TYPE``, as in a repaired copy.
MONEY_COLUMNS = {
    "movements": "amount",
    "doc_lines": "net_value",
    "lots": "current_value",
}


def conform(df: DataFrame, name: str, schema: StructType) -> DataFrame:
    """Validate ``df`` and select columns in schema order, or raise :class:`SchemaError`. Extra columns are dropped."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        allowed_types = (
            (field.dataType, TOTAL_TYPE)
            if field.name == MONEY_COLUMNS.get(name)
            else (field.dataType,)
        )
        if field.name not in actual_types:
            errors.append(f"{name}.{field.name} is missing")
        elif actual_types[field.name] not in allowed_types:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{name}.{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(errors)
    return df if df.columns == schema.names else df.select(*schema.names)
