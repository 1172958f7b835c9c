"""Parse raw request bodies into JSON elements, represented as Spark variants."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    posexplode_outer,
    size,
    try_parse_json,
    when,
)

from triplake.operators.frames import with_pushdown_barrier
from triplake.operators.odd_json import read_pieces

# Maps the first three letters of a variant's Spark SQL type to its JSON type.
_JSON_TYPES = """map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
                     'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object')"""

# Matches a number with an exponent or more than 38 digits, or an unpaired surrogate.
_LOSSY_PARSE_PATTERN = (
    r"\d(?:[\d.]{38}|[eE][+-]?\d++\s*+[,\]}])"
    r"|\\u[dD](?:[89abAB]..(?!\\u[dD][c-fC-F])|(?<![^\\]\\u[dD][89abAB]..\\u[dD])[c-fC-F])"
)

# True for exactly one row per request, provided that `keep_empty_lists` is set.
IS_FIRST_ELEMENT = "nvl(element_no, 0) = 0"


def json_type(variant: str) -> Column:
    """Return a variant's JSON type: `'null'` for a JSON null, SQL null for a missing value."""
    return expr(f"{_JSON_TYPES}[substr(schema_of_variant({variant}), 1, 3)]")


def get_string_field(variant: str, key: str) -> Column:
    """Return the field `key` of a variant object if it is a JSON string, otherwise null."""
    field = f"try_variant_get({variant}, '$.{key}')"
    return expr(
        f"if(schema_of_variant({field}) = 'STRING', CAST({field} AS STRING), NULL)"
    )


def with_parsed_json(rows: DataFrame, name: str, text: str) -> DataFrame:
    """Parse the column `text` into the variant column `name`; invalid JSON becomes null.

    For duplicate keys, the last value is kept.
    """
    fallback_elements = _parse_elements_fallback(
        when(isnull("_parsed"), col(text)), split_lists=False
    )
    value = coalesce("_parsed", try_parse_json(fallback_elements[0]["stand_in"]))
    return with_pushdown_barrier(
        _parsed(rows, text).withColumn(name, value).drop("_parsed"), [name]
    )


def explode_elements(requests: DataFrame, keep_empty_lists: bool = False) -> DataFrame:
    """Explode each request's `body` into one row per element.

    A JSON array yields one element per top-level item. Any other body is a single element, even if
    null or malformed. `body` is replaced by a 0-based `element_no`, the variant `element` and
    `own_text`: the original text, or null for an array item that the variant represents exactly.
    With `keep_empty_lists`, a request with no elements yields one row with a null `element_no`.

    Only bodies that Spark rejects or might parse lossily are passed to the Python UDF.
    """
    passthrough_cols = [name for name in requests.columns if name != "body"]
    needs_fallback = isnull("_parsed") | (
        isnotnull("items") & col("body").rlike(_LOSSY_PARSE_PATTERN)
    )
    fallback_values = "transform(odd.stand_in, text -> try_parse_json(text))"
    values = f"coalesce({fallback_values}, items, array(_parsed))"
    # Drop an array's raw text before exploding, to avoid copying it to every item.
    raw_texts = "coalesce(odd.own_text, array(if(items IS NULL, body, NULL)))"
    elements = (
        _parsed(requests, "body")
        .withColumn("items", expr("try_cast(_parsed AS ARRAY<VARIANT>)"))
        .withColumn(
            "odd",
            _parse_elements_fallback(
                when(needs_fallback, col("body")), split_lists=True
            ),
        )
        .selectExpr(
            *passthrough_cols, f"{values} AS element", f"{raw_texts} AS own_text"
        )
        .withColumn("own_text", F.slice("own_text", 1, size("element")))
        .select(*passthrough_cols, posexplode_outer(arrays_zip("element", "own_text")))
        .selectExpr(*passthrough_cols, "pos AS element_no", "col.*")
    )
    return elements if keep_empty_lists else elements.filter("element_no IS NOT NULL")


def _parsed(rows: DataFrame, text: str) -> DataFrame:
    """Parse the column `text` into `_parsed` with Spark's native parser; failures become null.

    Spark ignores trailing content after the first JSON value. To detect it, the text is wrapped in
    an array with its own hash appended as a sentinel. The sentinel is the second item only if the
    text contains exactly one value.
    """
    wrapped = expr(f"try_parse_json('[' || {text} || ',' || xxhash64({text}) || ']')")
    value = expr(
        f"""CASE WHEN try_variant_get(_sealed, '$[1]', 'BIGINT') = xxhash64({text})
                 THEN variant_get(_sealed, '$[0]') END"""
    )
    parsed_df = (
        rows.withColumn("_sealed", wrapped).withColumn("_parsed", value).drop("_sealed")
    )
    return with_pushdown_barrier(parsed_df, ["_parsed"])


def _parse_elements_fallback(text: Column, split_lists: bool) -> Column:
    @arrow_udf("array<struct<own_text: string, stand_in: string>>")
    def read_odd_json(payloads: pa.Array) -> pa.Array:
        return read_pieces(payloads, split_lists)

    return read_odd_json(text)
