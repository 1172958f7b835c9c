"""Data quality reports on ingest requests and their contract validation results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    when,
)

from triplake.functions.measures import percentage
from triplake.functions.rules import has_valid_time_order
from triplake.functions.times import utc_date
from triplake.operators.frames import alias_columns
from triplake.operators.gate import MALFORMED, SCHEMA_FAILED, validate_requests
from triplake.operators.payloads import IS_FIRST_ELEMENT, json_type, explode_elements
from triplake.schema import EVENT_FIELDS


def list_payload_elements(requests: DataFrame) -> DataFrame:
    """Return one row per request element with its JSON type (null if malformed) and text."""
    return explode_elements(requests).select(
        "request_id",
        "element_no",
        *alias_columns(
            json_type=json_type("element"),
            payload=expr("nvl(own_text, to_json(element))"),
        ),
    )


def find_field_errors(requests: DataFrame) -> DataFrame:
    """Dry-run validation and return one row per invalid field with its error type and value."""
    return (
        validate_requests(requests)
        .selectExpr("request_id", "element_no", "inline(errors)")
        .selectExpr(
            "request_id",
            "element_no",
            "loc[0] AS field_name",
            "type AS error_type",
            "msg AS message",
            "input AS offending_value",
        )
    )


def compute_daily_funnel(requests: DataFrame) -> DataFrame:
    """Count elements per ingest date by outcome: rejected (per stage), superseded or kept."""
    reject_reason = coalesce("reason_code", when(~has_valid_time_order(), lit("guard")))
    elements = validate_requests(requests, keep_empty_lists=True).withColumn(
        "stopped_by", reject_reason
    )
    is_valid = "element_no IS NOT NULL AND stopped_by IS NULL"
    conditions = {
        "requests": IS_FIRST_ELEMENT,
        "received": "element_no IS NOT NULL",
        "malformed": f"element_no IS NOT NULL AND stopped_by = '{MALFORMED}'",
        "schema_failed": f"stopped_by = '{SCHEMA_FAILED}'",
        "temporal_rejected": "stopped_by = 'guard'",
        "passed": is_valid,
    }
    trip_days = elements.groupBy(
        utc_date("received_at").alias("ingest_date"),
        expr(f"if({is_valid}, trip_id, NULL) AS trip_id"),
    ).agg(
        F.max("event_timestamp").alias("newest"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ),
    )

    # Each trip counts as kept once, on the first ingest date that received its latest event.
    trip_window = Window.partitionBy("trip_id").orderBy(desc("newest"), "ingest_date")
    kept_count = expr("count_if(trip_id IS NOT NULL AND day_rank = 1)")
    return (
        trip_days.withColumn("day_rank", row_number().over(trip_window))
        .groupBy("ingest_date")
        .agg(
            *(F.sum(name).alias(name) for name in conditions if name != "passed"),
            *alias_columns(superseded=F.sum("passed") - kept_count, kept=kept_count),
        )
    )


def profile_schema_drift(requests: DataFrame) -> DataFrame:
    """Profile top-level payload keys and their JSON types, including keys that validation drops."""
    objects = explode_elements(requests).selectExpr(
        "received_at", "try_cast(element AS MAP<STRING, VARIANT>) AS members"
    )
    return (
        objects.selectExpr("received_at", "explode_outer(members) AS (key_name, value)")
        .filter("key_name IS NOT NULL")
        .groupBy("key_name", json_type("value").alias("json_type"))
        .agg(
            *alias_columns(
                in_contract=col("key_name").isin(*EVENT_FIELDS),
                elements=count("*"),
                first_seen=F.min("received_at"),
                last_seen=F.max("received_at"),
            )
        )
    )


def profile_dead_letter_errors(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters by date, reason, field and error type, with their share of each day."""
    rejects = dead_letters.withColumn("reject_date", utc_date("rejected_at"))
    daily_totals = rejects.groupBy("reject_date").agg(count("*").alias("day_total"))
    field_errors = "array_distinct(zip_with(errors.loc, errors.type, (l, t) -> struct(get(l, 0), t)))"
    return (
        rejects.selectExpr(
            "*", f"inline_outer({field_errors}) AS (field_name, error_type)"
        )
        .groupBy("reject_date", "reason_code", "field_name", "error_type")
        .agg(count("*").alias("envelopes"))
        .join(daily_totals, "reject_date")
        .withColumn("share_pct", percentage("envelopes", "day_total"))
        .drop("day_total")
    )
