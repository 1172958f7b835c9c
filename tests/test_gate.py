"""Tests for schema validation. Malformed bodies and edge-case values are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import plain_gate
from tests.builders import ABSENT, at, payload, collect_as_dicts, requests, rows
from triplake.operators import odd_json, payloads
from triplake.operators.gate import build_dead_letters, validate_requests
from triplake.quality.intake import list_payload_elements, find_field_errors
from triplake.schema import EVENT_FIELDS

# Each case is (field, input value, expected normalized value or error type).
ACCEPTED_VALUES = [
    ("trip_id", " \tT1\u00a0\u2003\x1c\n", "T1"),
    ("trip_id", "T  1\u200b", "T  1\u200b"),
    ("operator", ABSENT, "ÖBB"),
    ("operator", "", ""),
    ("platform", " 3A ", " 3A "),
    ("platform", None, None),
    ("passengers_count", 0, 0),
    ("passengers_count", "0412", 412),
    ("passengers_count", 412.0, 412),
    ("passengers_count", True, 1),
    ("passengers_count", 2**63 - 1, 2**63 - 1),
    ("event_timestamp", 1772448065, at("10:41:05")),
    ("event_timestamp", "1772448065", at("10:41:05")),
    ("event_timestamp", 1772448065250, at("10:41:05.25")),
    ("event_timestamp", -0.5, at("1969-12-31T23:59:59.5")),
    ("event_timestamp", 20_000_000_000, at("2603-10-11T11:33:20")),
    ("event_timestamp", 20_000_000_001, at("1970-08-20T11:33:20.001")),
    ("event_timestamp", "2026-03-02", at("00:00")),
    ("event_timestamp", "2026-03-02 10:41Z", at("10:41")),
    ("event_timestamp", "2026-03-02T23:59:00.9999999+23:59", at("00:00:00.999999")),
    ("actual_arrival", "2026-03-02T01:00:00Z", at("01:00")),
]
REJECTED_VALUES = [
    ("trip_id", ABSENT, "missing"),
    ("trip_id", "", "blank"),
    ("trip_id", "\t", "blank"),
    ("trip_id", 12, "not_text"),
    ("current_station_id", None, "null"),
    ("operator", None, "null"),
    ("platform", ["3"], "not_text"),
    ("passengers_count", -1, "out_of_range"),
    ("passengers_count", 2**63, "out_of_range"),
    ("passengers_count", 1.5, "bad_integer"),
    ("passengers_count", 1e-30, "bad_integer"),
    ("passengers_count", "4.0", "bad_integer"),
    ("passengers_count", " 4", "bad_integer"),
    ("passengers_count", "true", "bad_integer"),
    ("event_timestamp", None, "null"),
    ("event_timestamp", True, "bad_time"),
    ("event_timestamp", 1e15, "bad_time"),
    ("event_timestamp", "-5", "bad_time"),
    ("actual_arrival", "10:30", "bad_time"),
    ("actual_arrival", "2026-02-30T00:00:00Z", "bad_time"),
    ("actual_arrival", "2026-03-02T10:41:00Z\n", "bad_time"),
    ("actual_arrival", "9999-12-31T23:30:00-01:00", "bad_time"),
]
MALFORMED_BODIES = [None, "", " ", "{bad", "[1,]", "NaN", "{'a': 1}", "01"]
MALFORMED_BODIES += ["{}" + trailing for trailing in (" x", "{}", ",{}", "]")]


def _validate_cases(spark, cases):
    elements = [payload(**{field: value}) for field, value, _ in cases]
    return collect_as_dicts(
        validate_requests(requests(spark, elements)).orderBy("element_no")
    )


@pytest.fixture(scope="module")
def accepted(spark):
    return _validate_cases(spark, ACCEPTED_VALUES)


@pytest.fixture(scope="module")
def refused(spark):
    return _validate_cases(spark, REJECTED_VALUES)


@pytest.mark.parametrize("case_no", range(len(ACCEPTED_VALUES)))
def test_valid_value_is_accepted_and_normalized(accepted, case_no):
    field, _, expected = ACCEPTED_VALUES[case_no]
    assert accepted[case_no]["reason_code"] is None
    assert accepted[case_no][field] == expected


@pytest.mark.parametrize("case_no", range(len(REJECTED_VALUES)))
def test_invalid_value_is_rejected_with_error_details(refused, case_no):
    field, value, error_type = REJECTED_VALUES[case_no]
    (error,) = refused[case_no]["errors"]
    assert refused[case_no]["reason_code"] == "SCHEMA_VALIDATION_FAILED"
    assert (error["loc"], error["type"]) == ([field], error_type)
    assert (
        error["input"] is None
        if value is ABSENT
        else json.loads(error["input"]) == value
    )


def test_malformed_body_becomes_one_dead_letter_with_original_payload(spark):
    dead_letters = build_dead_letters(
        validate_requests(requests(spark, *MALFORMED_BODIES))
    )
    assert rows(
        dead_letters, "request_id", "reason_code", "reasons_human", "original_payload"
    ) == [
        (request_id, "MALFORMED_PAYLOAD", ["payload is not a JSON object"], body)
        for request_id, body in enumerate(MALFORMED_BODIES)
    ]


def test_only_top_level_arrays_are_exploded(spark):
    requests_df = requests(spark, [], [None, 3, [1], "{}", {}], ' {"a": 1} ', "{")
    assert rows(list_payload_elements(requests_df)) == [
        (1, 0, "null", "null"),
        (1, 1, "number", "3"),
        (1, 2, "array", "[1]"),
        (1, 3, "string", '"{}"'),
        (1, 4, "object", "{}"),
        (2, 0, "object", ' {"a": 1} '),
        (3, 0, None, "{"),
    ]


def test_all_field_errors_are_reported(spark):
    requests_df = requests(spark, {"TRIP_ID": "T1", "platform": 3})
    assert rows(
        find_field_errors(requests_df), "field_name", "error_type", "offending_value"
    ) == [
        ("current_station_id", "missing", None),
        ("event_timestamp", "missing", None),
        ("platform", "not_text", "3"),
        ("trip_id", "missing", None),
    ]


def test_duplicate_json_key_uses_last_value(spark):
    body = json.dumps(payload("first"))
    requests_df = requests(
        spark, body[:-1] + ', "trip\\u005fid": "last"}', body[:-1] + ', "trip_id": 1}'
    )
    assert rows(
        validate_requests(requests_df), "request_id", "nvl(reason_code, trip_id)"
    ) == [
        (0, "last"),
        (1, "SCHEMA_VALIDATION_FAILED"),
    ]


# JSON values that exceed the limits of Spark's parser or that it would alter.
EXTREME_ITEMS = {
    "long number": "1" * 1001,
    "long key": json.dumps({"k" * 60_000: 1}),
    "deep list": "[" * 1000 + "]" * 1000,
    "very deep object": '{"a": [' * 20_000 + '"]}"' + "]}" * 20_000,
    "infinite": '{"x": -1e999}',
    "long count": json.dumps(payload(passengers_count=10**40 + 1)),
    "long fraction": "0." + "123456789" * 5,
    "half a pair": r'["\ud83d", "\\ud83d\ude00"]',
}


@pytest.mark.parametrize("item", EXTREME_ITEMS.values(), ids=EXTREME_ITEMS)
def test_extreme_item_is_preserved_without_affecting_valid_elements(spark, item):
    valid = json.dumps(payload())
    requests_df = requests(
        spark, f"[{valid}, {item} ]", f'{valid[:-1]}, "x": {item}}}', f"[{item},]"
    )
    assert rows(
        validate_requests(requests_df), "request_id", "element_no", "original_payload"
    ) == [
        (0, 0, None),
        (0, 1, item),
        (1, 0, None),
        (2, 0, f"[{item},]"),
    ]


def test_deeply_nested_syntax_error_rejects_entire_body(spark):
    bodies = [
        f"[{{}}, {'[' * 2000}{fragment}{']' * 2000}]"
        for fragment in ("1 2", "}", "[", '"', "1]")
    ]
    assert rows(
        validate_requests(requests(spark, *bodies)), "original_payload"
    ) == sorted(zip(bodies))


def test_ordinary_bodies_skip_python_fallback_and_leave_spark_conf_unchanged(
    spark, monkeypatch
):
    def fail_on_non_null_input(texts, split_lists):
        if texts.null_count < len(texts):
            raise AssertionError(texts)
        return odd_json.read_pieces(texts, split_lists)

    monkeypatch.setattr(payloads, "read_pieces", fail_on_non_null_input)
    ordinary_body = [payload("🙂", event_id="4e5", passengers_count=2**63), 0.5, [[]]]
    assert (
        len(
            rows(validate_requests(requests(spark, ordinary_body, payload(), None, [])))
        )
        == 5
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


_timestamp_strings = st.from_regex(
    r"(0000|0001|1969|2026|9999)-(02|12|13)-(01|29|31)"
    r"([Tt ](00|23|24):(00|59|60)(:(00|59|60)(\.[0-9]{0,9})?)?"
    r"(Z|z|[+-](00|18|23|24):(00|30|60))?)?",
    fullmatch=True,
)
_scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(10**21), 10**21),
    st.integers(-(10**15), 10**15).map(str),
    st.integers(-(10**12), 10**12).map(lambda eighths: eighths / 8),
    st.text(' \t\x1f\x85\u3000\ufeff\x00a1٣𝒳"\\', max_size=4),
    _timestamp_strings,
)
_values = (
    _scalars | st.lists(_scalars, max_size=2) | st.fixed_dictionaries({"a": _scalars})
)
_keys = st.sampled_from([*EVENT_FIELDS, "x"])
_field_overrides = st.dictionaries(_keys, _values | st.just(ABSENT), max_size=2)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(changes=st.lists(_field_overrides, min_size=100, max_size=100))
@pytest.mark.parametrize("last_item", [0, 1e300], ids=["ordinary", "odd"])
def test_validation_matches_python_reference(spark, last_item, changes):
    body = json.dumps(
        [*(payload(**overrides) for overrides in changes), last_item],
        ensure_ascii=False,
    )
    results = collect_as_dicts(
        validate_requests(requests(spark, body)).orderBy("element_no")
    )
    for element, result in zip(
        plain_gate.parse_body_elements(body), results, strict=True
    ):
        reason, failed_fields, event = plain_gate.validate_element(element)
        assert result["reason_code"] == reason, element
        if reason:
            assert [error["loc"][0] for error in result["errors"] or []] == (
                failed_fields or []
            )
            assert plain_gate.parse_json(result["original_payload"]) == element
        else:
            assert {name: result[name] for name in EVENT_FIELDS} == event
