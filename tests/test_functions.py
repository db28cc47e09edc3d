"""JSON decoding and Java-compatible text rules on hand-made values."""

from pyspark.sql import functions as F

from practicelab.functions import json as J
from practicelab.functions.text import is_blank, utf16_length


def _one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_verdict_message_needs_an_object_with_a_text_message(spark):
    values = [
        '{"message":"成功","memory":1}',
        '{"time": 3, "message": "答案错误"}',
        '{"message":5}',
        '{"message":"成功","memory":1',
        '["成功"]',
        "{}",
        None,
        '{"memory": 12}',
    ]
    assert _one(spark, J.verdict_message("v"), values) == ["成功", "答案错误", None, None, None, None, None, None]


def test_integer_fields_reject_other_types(spark):
    v = J.parse("v")
    got = _one(spark, J.integer_field(v, "time"), ['{"time": 7}', '{"time": 7.5}', '{"time": "7"}', '{"x": 1}'])
    assert got == [7, None, None, None]


def test_text_arrays_and_elements(spark):
    v = J.parse("v")
    values = ['["a","b","a"]', '["a",1,null]', "[]", "a,b", None, '{"a":1}']
    assert _one(spark, J.text_array(v), values) == [["a", "b", "a"], None, [], None, None, None]
    assert _one(spark, J.text_elements(v), values) == [["a", "b", "a"], ["a"], [], None, None, None]


def test_case_list_requires_objects(spark):
    v = J.parse("v")
    values = ['[{"input":"1 2","output":"3"},{"output":"x"}]', '[{"input":"1"}, 2]', "[]", "{}"]
    got = _one(spark, J.case_list(v), values)
    assert [[tuple(c) for c in r] if r is not None else None for r in got] == [
        [("1 2", "3"), (None, "x")], None, [], None,
    ]


def test_utf16_length_counts_supplementary_characters_twice(spark):
    # Made-up strings: plain text, an emoji outside the BMP, and CJK text.
    assert _one(spark, utf16_length("v"), ["abc", "a😀", "简单", ""]) == [3, 3, 2, 0]


def test_blank_follows_java_whitespace(spark):
    values = ["", " \t\n", "　", " ", " x ", None, " "]
    assert _one(spark, is_blank("v"), values) == [True, True, True, False, False, True, False]


def test_schema_of_numbers_is_not_text(spark):
    v = J.parse(F.lit('{"a": 1}'))
    assert spark.range(1).select(J.text_field(v, "a")).first()[0] is None


def test_json_must_be_one_whole_value(spark):
    from practicelab.sources.tables import accept_repeated_keys

    accept_repeated_keys(spark)
    # Deliberately malformed JSON among valid values.
    texts = {'{"a":1}': True, ' {"a":"x"} ': True, '{"a":1,"a":2}': True, '{"a":1} {"b":2}': False, '{"a":1} junk': False,
             '{"a":1': False, "": False, "5": False, '{"a":1},{"b":2}': False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", J.is_object("t").alias("ok")).collect()} == texts
