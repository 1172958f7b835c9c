"""Validate JSON elements against the event contract.

Validation is a projection: it never shuffles, never fails on bad input, and behaves the same in
batch and streaming queries.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from triplake.functions.text import strip
from triplake.functions.times import parse_epoch, parse_timestamp, null_if_out_of_range
from triplake.operators.frames import with_pushdown_barrier
from triplake.operators.payloads import explode_elements
from triplake.schema import EVENT_CONTRACT, EVENT_FIELDS, TIME_FIELDS, Field, Kind

# Stage, reason codes and fixed message written to dead-letter records.
STAGE = "ingestion_schema_validation"
SCHEMA_FAILED = "SCHEMA_VALIDATION_FAILED"
MALFORMED = "MALFORMED_PAYLOAD"
MALFORMED_MESSAGE = "payload is not a JSON object"

# Message for each field error type.
ERROR_MESSAGES = {
    "missing": "required field is absent",
    "null": "field must not be null",
    "not_text": "value must be a JSON string",
    "blank": "mandatory identifier is empty or blank",
    "bad_time": "value must be ISO-8601 text or an epoch time in the years 1 to 9999",
    "bad_integer": "value must be a whole number",
    "out_of_range": "count must be at least 0 and fit in 64 bits",
}


def validate_requests(requests: DataFrame, keep_empty_lists: bool = False) -> DataFrame:
    """Explode request bodies and validate each element; see `validate_elements` for the columns."""
    return validate_elements(explode_elements(requests, keep_empty_lists))


def validate_elements(
    elements: DataFrame, repairs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Validate each element, replacing `element` and `own_text` with the result columns.

    A valid event has a null `reason_code` and its 15 normalized fields. A rejected element has a
    `reason_code`, its text in `original_payload` and, if it is an object, `errors`: one entry per
    invalid field, in contract order. `repairs` maps a field name to a string column whose non-null
    values override the original value.
    """
    df = elements.withColumns(
        {
            "_json": _extract_contract_fields("VARIANT"),
            "_text": _extract_contract_fields("STRING"),
        }
    )
    for name, repair in (repairs or {}).items():
        df = df.withColumns(
            {
                struct_col: col(struct_col).withField(
                    name, coalesce(value, f"{struct_col}.{name}")
                )
                for struct_col, value in (
                    ("_json", repair.cast("variant")),
                    ("_text", repair),
                )
            }
        )
    df = (
        df.selectExpr(
            "*", *(f"schema_of_variant(_json.{n}) AS _{n}_type" for n in EVENT_FIELDS)
        )
        .withColumns({field.name: _normalize_field(field) for field in EVENT_CONTRACT})
        .withColumns({name: null_if_out_of_range(name) for name in TIME_FIELDS})
        .withColumns(
            {f"_{field.name}_error": _error_type(field) for field in EVENT_CONTRACT}
        )
    )

    error_cols = ", ".join(f"_{name}_error" for name in EVENT_FIELDS)
    reason = f"""CASE WHEN _json IS NULL THEN '{MALFORMED}'
                      WHEN coalesce({error_cols}) IS NOT NULL THEN '{SCHEMA_FAILED}' END"""
    error_entries = ", ".join(_error_entry_sql(name) for name in EVENT_FIELDS)
    validation_results = df.withColumn("reason_code", expr(reason)).selectExpr(
        *(name for name in elements.columns if name not in ("element", "own_text")),
        "reason_code",
        f"if(reason_code = '{SCHEMA_FAILED}', array_compact(array({error_entries})), NULL) AS errors",
        "if(reason_code IS NULL, NULL, nvl(own_text, to_json(element))) AS original_payload",
        *EVENT_FIELDS,
    )
    return with_pushdown_barrier(
        validation_results, ["reason_code", "errors", "original_payload", *EVENT_FIELDS]
    )


def select_accepted_events(validation_results: DataFrame) -> DataFrame:
    """Return the valid events with their source metadata columns."""
    return validation_results.filter("reason_code IS NULL").drop(
        "reason_code", "errors", "original_payload"
    )


def build_dead_letters(validation_results: DataFrame) -> DataFrame:
    """Build a dead letter per rejected element: stage, reason code, errors, messages, payload."""
    messages = expr(
        f"coalesce(transform(errors, e -> e.loc[0] || ': ' || e.msg), array('{MALFORMED_MESSAGE}'))"
    )
    return (
        validation_results.filter("reason_code IS NOT NULL")
        .drop(*EVENT_FIELDS)
        .withColumns({"rejected_at_stage": lit(STAGE), "reasons_human": messages})
    )


def _extract_contract_fields(sql_type: str) -> Column:
    """Return the contract fields of `element` as a struct, or null if it is not a JSON object."""
    fields = ", ".join(f"{name}: {sql_type}" for name in EVENT_FIELDS)
    return expr(f"try_cast(element AS STRUCT<{fields}>)")


def _normalize_field(field: Field) -> Column:
    """Return the field's typed value, or null if it is missing, null or unparseable."""
    text = f"_text.{field.name}"
    json_type = f"_{field.name}_type"
    # Accept JSON numbers in any notation, but treat a string as numeric only if it is all digits.
    numeric_text = (
        rf"if({json_type} != 'STRING' OR {text} RLIKE r'^\d++\z', {text}, NULL)"
    )
    match field.kind:
        case Kind.IDENTIFIER:
            return strip(text)
        case Kind.TEXT:
            return (
                col(text)
                if field.default is None
                else coalesce(text, lit(field.default))
            )
        case Kind.TIME:
            return coalesce(parse_timestamp(text), parse_epoch(numeric_text))
        case Kind.COUNT:
            number = f"try_cast({numeric_text} AS DECIMAL(38, 18))"
            return expr(
                f"""CASE WHEN {json_type} = 'BOOLEAN' THEN if({text} = 'true', 1L, 0L)
                         WHEN {json_type} = 'BIGINT' THEN try_cast({text} AS BIGINT)
                         WHEN {number} % 1 = 0 AND try_cast({text} AS DOUBLE) % 1 = 0
                         THEN try_cast({number} AS BIGINT) END"""
            )


def _error_type(field: Field) -> Column:
    """Return the error type of the field's first failed check, or null if it is valid."""
    value = field.name
    text = f"_text.{field.name}"
    json_type = f"_{field.name}_type"
    string_check = f"WHEN {json_type} != 'STRING' THEN 'not_text'"
    value_checks = {
        Kind.TEXT: string_check,
        Kind.IDENTIFIER: f"{string_check} WHEN {value} = '' THEN 'blank'",
        Kind.TIME: f"WHEN {value} IS NULL THEN 'bad_time'",
        Kind.COUNT: rf"""WHEN {value} >= 0 THEN NULL
                         WHEN {value} < 0 OR {text} RLIKE r'^-?\d++\z' THEN 'out_of_range'
                         ELSE 'bad_integer'""",
    }
    missing_error = "'missing'" if field.required else "NULL"
    null_error = "NULL" if field.nullable else "'null'"
    return expr(f"""CASE WHEN {json_type} IS NULL THEN {missing_error}
                 WHEN {json_type} = 'VOID' THEN {null_error}
                 {value_checks[field.kind]} END""")


def _error_entry_sql(name: str) -> str:
    messages = ", ".join(
        f"'{kind}', '{message}'" for kind, message in ERROR_MESSAGES.items()
    )
    return f"""CASE WHEN _{name}_error IS NOT NULL THEN named_struct(
                   'type', _{name}_error, 'loc', array('{name}'),
                   'msg', map({messages})[_{name}_error], 'input', to_json(_json.{name})) END"""
