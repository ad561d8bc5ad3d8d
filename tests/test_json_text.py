"""Compare JSON decoding with Python's JSON parser. The malformed inputs are intentionally corrupted."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from auditweir.functions.json_text import (
    BOOLEAN,
    INT,
    STRING,
    STRINGS,
    Field,
    decode,
    decode_members,
    might_contain,
)
from tests.builders import make_df
from tests.support import collect_rows, collect_tuples

FIELDS = {
    "name": Field.at("a"),
    "names": Field.at("b", STRINGS),
    "inner_name": Field.at("c.a"),
    "code": Field.at("c.b", INT),
    "flag": Field(("c", "x.y/z"), BOOLEAN),
}

EDGE_CASE_JSON = [
    None,
    "",
    " ",
    "null",
    "5",
    '"a"',
    '""',
    "[]",
    '[{"a":"x"}]',
    "{}",
    ' {"a":"x"}\r\n',
    '\ufeff{"a":"x"}',
    '{"a":"x"} y',
    '{"a":"x"}]',
    '{"a":"x"}]}',
    '{"a":"x"},{"a":"y"}',
    '{"a":"x"}{"a":"y"}',
    '{"a":"x",}',
    '{"a":"x"}],"pair":[{"a":"y"}',
    '{"a":"x"}],"other":[{"a":"y"}',
    '],"pair":[{"a":"y"}',
    "{'a':'x'}",
    '{a:"x"}',
    '{"a":"x"',
    '{"a":"x',
    '{"a":"tab\there"}',
    '{"a":"\\q"}',
    '{"z":"\\q","a":"x"}',
    '{"a":NaN}',
    '{"z":Infinity}',
    '{"a":01}',
    '{"a":"x"/**/}',
    '{"c":{"b":tru},"a":"x"}',
    '{"a":5}',
    '{"a":"5"}',
    '{"a":1e999}',
    '{"a":-0.5E-3}',
    '{"a":true}',
    '{"a":"true"}',
    '{"a":{}}',
    '{"a":"{}"}',
    '{"a":["x"]}',
    '{"A":"x"}',
    '{"\\u0061":"\\u00e4\\ud83d\\ude00"}',
    '{"a":"line\\n5\\n"}',
    '{"a":"x","a":"y"}',
    '{"a":"x","a":5}',
    '{"a":"x","a":null}',
    '{"c":{"a":"x"},"c":{"b":1}}',
    '{"c":{"b":1},"c":3}',
    '{"c":{"b":1,"b":"2"}}',
    '{"b":"x"}',
    '{"b":["x",1,null,{"y":1},["z"]]}',
    '{"b":[]}',
    '{"b":""}',
    '{"c":""}',
    '{"c":{"b":"200"}}',
    '{"c":{"b":200.0}}',
    '{"c":{"b":2e2}}',
    '{"c":{"b":99999999999}}',
    '{"c":{"b":-7}}',
    '{"c":[{"a":"x"}]}',
    '{"c":{"x.y/z":false}}',
    '{"c":{"x.y/z":"false"}}',
    '{"c":{"x.y/z":0}}',
    '{"flaw":"x"}',
]

_KEYS = st.sampled_from(["a", "b", "c", "x.y/z"]).map(json.dumps)
_SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(),
    st.floats(),
    st.text('a5"\\{\né', max_size=3),
)
_VALUES = st.recursive(
    _SCALARS.map(json.dumps),
    lambda children: st.one_of(
        st.lists(children, max_size=3).map(lambda items: f"[{','.join(items)}]"),
        st.lists(st.tuples(_KEYS, children).map(":".join), max_size=4).map(
            lambda members: f"{{{','.join(members)}}}"
        ),
    ),
)
_CORRUPTED_JSON = st.tuples(
    _VALUES, st.integers(0, 30), st.text('{}[]",: ', max_size=2)
).map(lambda edit: edit[0][: edit[1]] + edit[2] + edit[0][edit[1] + 1 :])


def _reject_constant(constant: str) -> None:
    raise ValueError(constant)


def _coerce_to_type(value: object, data_type: str) -> object:
    if data_type == STRINGS:
        return (
            [_coerce_to_type(item, STRING) for item in value]
            if isinstance(value, list)
            else None
        )
    if type(value) is not {STRING: str, INT: int, BOOLEAN: bool}[data_type]:
        return None
    return value if data_type != INT or -(2**31) <= value < 2**31 else None


def _expected_row(text: str | None) -> dict:
    try:
        parsed = json.loads(text, parse_constant=_reject_constant)
        json_form = "object" if isinstance(parsed, dict) else "other_value"
    except (TypeError, ValueError):
        parsed, json_form = None, "invalid"
    row = {"text": text, "json_form": json_form}
    for name, field in FIELDS.items():
        value = parsed
        for key in field.path:
            value = value.get(key) if isinstance(value, dict) else None
        row[name] = _coerce_to_type(value, field.kind)
    return row


def _assert_decodes_as_expected(spark, texts: list[str | None]) -> None:
    decoded = collect_rows(
        decode(
            make_df(spark, [{"text": text} for text in texts], "text string"),
            "text",
            FIELDS,
        )
    )
    assert len(decoded) == len(texts)
    for row in decoded:
        assert row == _expected_row(row["text"])


def test_decode_matches_python_on_edge_cases(spark):
    _assert_decodes_as_expected(spark, EDGE_CASE_JSON)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_VALUES | _CORRUPTED_JSON, min_size=80, max_size=80))
def test_decode_matches_python_on_random_input(spark, texts):
    _assert_decodes_as_expected(spark, texts)


def test_decode_does_not_truncate_long_strings(spark):
    long_text = "é" * 2_000_000
    _assert_decodes_as_expected(
        spark,
        [
            json.dumps({"a": long_text}),
            json.dumps({"a": long_text, "b": 5}),
            json.dumps({"a": long_text}) + "x",
        ],
    )


def test_decode_matches_python_beyond_parser_limits(spark):
    nested_template = '[{"k":"]},\\"","n":' * 550 + "INNER" + "},1]" * 550
    long_key = "k\\u00e4" * 30_000
    valid = [
        nested_template.replace("INNER", "[]"),
        "9" * 1100,
        f"-0.{'1' * 1100}e{'0' * 1100}",
        f'{{"{long_key}":1}}',
    ]
    malformed = [
        nested_template.replace("INNER", inner)
        for inner in ("", "[}", "[1,]", '{"a"}', "[] []", "1],[2", "tru", "[[", '"')
    ]
    malformed += [
        valid[0] + "]",
        valid[0][:-1],
        "0" + "9" * 1100,
        "9" * 1100 + "x",
        f'{{"{long_key}\\q":1}}',
    ]
    texts = [
        f'{{"a":"{"7" * 1100}","z":{value},"b":["x"],"c":{{"b":5}}}}'
        for value in valid + malformed
    ]
    texts += [
        f'{{"a":{value},"b":[{value},"x"],"c":{{"b":{value}}}}}' for value in valid
    ]
    _assert_decodes_as_expected(spark, [*texts, *valid, *malformed])


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(_VALUES | _CORRUPTED_JSON, st.sampled_from([197, 198, 199, 1001])),
        min_size=60,
        max_size=60,
    )
)
def test_decode_matches_python_on_deeply_nested_random_input(spark, cases):
    _assert_decodes_as_expected(
        spark,
        [
            f'{{"z":{"[" * depth}{text}{"]" * depth},"n":{"1" * 1001},"a":"x"}}'
            for text, depth in cases
        ],
    )


@pytest.mark.parametrize(
    "key", ["", "it's", 'say "hi"', "back\\slash", "${env:HOME}", "[0]", "a?b", "`"]
)
def test_decode_members_supports_arbitrary_keys(spark, key):
    df = make_df(spark, [{"text": json.dumps({"outer": {key: 7}})}], "text string")
    assert collect_tuples(
        decode_members(df, "text", {"found": ("outer", key)}).selectExpr("int(found)")
    ) == [(7,)]


def test_might_contain_matches_unicode_escaped_words(spark):
    texts = ['{"a":"exec"}', '{"a":"ex\\u0065c"}', '{"a":"list"}', '{"a":"x\\u0026y"}']
    df = make_df(spark, [{"text": text} for text in texts], "text string")
    assert {
        text
        for (text,) in collect_tuples(df.filter(might_contain(col("text"), "exec")))
    } == set(texts[:2])
