"""Load the warehouse system's text export of movements.

Each line is one record: the ``movements`` columns in schema order, semicolon-delimited and unquoted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_csv,
    lit,
    replace,
    size,
    split,
    when,
)

from stockproof.functions.numeric import AMOUNT_TYPE
from stockproof.functions.text import first_matching_case
from stockproof.operators.joins import join_group_summary_if_keyed
from stockproof.sources.schemas import CODE, DAY, ID, SCHEMAS
from stockproof.sources.store import Store
from stockproof.workspace import materialize

MOVEMENT_SCHEMA = SCHEMAS["movements"]
QUARANTINE_STATUSES = ("bad_shape", "bad_value")

# Valid format for each field type. Spark's casts alone would also accept "1e3", "+5" or "2023-9".
FIELD_PATTERNS = {
    ID: r"-?[0-9]+",
    CODE: r"-?[0-9]+",
    DAY: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    AMOUNT_TYPE: r"-?[0-9]{1,12}([.,][0-9]{1,6})?",
}
RECORD_PATTERN = (
    r"\A"
    + ";".join(
        f" *+(?:{FIELD_PATTERNS[field.dataType]})? *+" for field in MOVEMENT_SCHEMA
    )
    + r"\z"
)
HEADER_PATTERN = r"\A *movement_id *;"


def parse_records(records: DataFrame) -> DataFrame:
    """Add the typed movement columns and, for invalid records, a ``rejection``: bad_shape, header or bad_value.

    Malformed records never raise an error. A rejected record has nulls in all movement columns.
    """
    text = col("raw_text")
    normalized = replace(replace(text, lit(" ")), lit(","), lit("."))

    # A well-formed value can still overflow or be an invalid date. The CSV parser flags those records as corrupt.
    options = {
        "sep": ";",
        "columnNameOfCorruptRecord": "unreadable",
        "enableDateTimeParsingFallback": "false",
    }
    parsed = when(
        text.rlike(RECORD_PATTERN),
        from_csv(normalized, f"{MOVEMENT_SCHEMA.toDDL()}, unreadable STRING", options),
    )
    is_valid = col("parsed.movement_id").isNotNull() & col("parsed.unreadable").isNull()
    rejection_reason = first_matching_case(
        {
            "bad_shape": text.isNull()
            | (size(split(text, ";")) != len(MOVEMENT_SCHEMA)),
            "header": text.rlike(HEADER_PATTERN),
        },
        otherwise="bad_value",
    )
    return records.withColumn("parsed", parsed).select(
        *records.columns,
        when(~is_valid, rejection_reason).alias("rejection"),
        *(
            when(is_valid, col("parsed")[name]).alias(name)
            for name in MOVEMENT_SCHEMA.names
        ),
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Assign each record a ``status``: its rejection reason, ``superseded`` by a later record, or ``loaded``."""
    rejected_text = when(col("rejection").isNotNull(), col("raw_text"))
    parsed = materialize(parse_records(records).withColumn("raw_text", rejected_text))
    duplicates = materialize(
        parsed.dropna(subset="movement_id")
        .groupBy("movement_id")
        .agg(F.max("record_id").alias("last_record_id"), count("*").alias("records"))
        .filter(col("records") > 1)
    )
    load_status = when(
        col("record_id") < col("last_record_id"), "superseded"
    ).otherwise("loaded")
    return join_group_summary_if_keyed(
        parsed, duplicates, "movement_id", "record_id"
    ).select(
        "record_id",
        "file_name",
        "raw_text",
        coalesce("rejection", load_status).alias("status"),
        *MOVEMENT_SCHEMA.names,
    )


def get_loaded_movements(classified: DataFrame) -> DataFrame:
    """Return the latest valid record for each exported movement."""
    return classified.filter(col("status") == "loaded").select(*MOVEMENT_SCHEMA.names)


def load_export(records: DataFrame, store: Store) -> DataFrame:
    """Atomically publish the ``movements`` and ``quarantine`` tables, and return each record's status."""
    classified = classify_records(records)
    quarantine = classified.filter(col("status").isin(*QUARANTINE_STATUSES)).drop(
        *MOVEMENT_SCHEMA.names
    )
    with store.transaction():
        store.replace_all(
            {"movements": get_loaded_movements(classified), "quarantine": quarantine}
        )
    return classified.drop("file_name", "raw_text")
