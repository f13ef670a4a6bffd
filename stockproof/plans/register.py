"""A register that tracks each finding from first detection to resolution."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from stockproof.functions.text import first_matching_case
from stockproof.sources.store import Store

TABLE = "register"
KEYS = ["check_no", "entity_id"]


def latest_run(store: Store) -> date | None:
    """Return the date of the last run merged into the register, or ``None`` if there is none."""
    iso_date = store.properties.get("latest_run")
    return date.fromisoformat(iso_date) if iso_date else None


def register_run(store: Store, findings: DataFrame, run_date: date) -> DataFrame:
    """Upsert the findings of one full-history audit into the stored register, and return the register.

    A finding is ``new`` in the run that first reports it, ``open`` while later runs report it, and ``resolved``
    once they don't. Resolved findings are retained. Merging the latest run again is idempotent.
    """
    previous_date = latest_run(store)
    if previous_date and run_date < previous_date:
        raise ValueError(
            f"the register has moved on to {previous_date} and cannot take the run of {run_date}"
        )

    incoming = findings.select(
        *KEYS, lit(run_date).alias("seen_now"), col("exposure").alias("exposure_now")
    )
    if previous_date:
        combined = store.read(TABLE).join(incoming, KEYS, "full")
    else:
        combined = incoming.withColumns(
            dict.fromkeys(["first_seen", "last_seen", "exposure"], lit(None))
        )
    first_seen = coalesce("first_seen", "seen_now")
    status = first_matching_case(
        {"resolved": col("seen_now").isNull(), "new": first_seen == run_date}, "open"
    )
    merged = combined.select(
        *KEYS,
        status.alias("status"),
        first_seen.alias("first_seen"),
        coalesce("seen_now", "last_seen").alias("last_seen"),
        coalesce("exposure_now", "exposure").alias("exposure"),
    )
    with store.transaction():
        store.properties["latest_run"] = run_date.isoformat()
        return store.replace(TABLE, merged)
