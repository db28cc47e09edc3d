"""Strict decoding of the JSON text columns.

The tables keep nested values as JSON text. Each column is decoded once with
``try_parse_json`` into a VARIANT, which is JVM-side and null for text that is
not valid JSON, so every shape check below stays inside whole-stage codegen.
Type tests use ``schema_of_variant`` so that a number is never mistaken for a
text value (``from_json`` would silently turn ``5`` into ``"5"``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


#: Follows the text in an array; the parser stops after a first value, so only this shows that nothing else came before it.
_END = "~end~"


def parse(text: Column | str) -> Column:
    """VARIANT of the JSON text, or null when the text is null or is not one whole JSON value."""
    framed = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(f',"{_END}"]'))).try_cast("array<variant>")
    whole = F.filter(F.array(framed), lambda a: (F.size(a) == 2) & (F.get(a, F.lit(1)).try_cast("string") == _END))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def as_object(v: Column) -> Column:
    """MAP<STRING, VARIANT> when the variant is a JSON object, else null."""
    return v.try_cast("map<string,variant>")


def as_array(v: Column) -> Column:
    """ARRAY<VARIANT> when the variant is a JSON array, else null."""
    return v.try_cast("array<variant>")


def kind(v: Column) -> Column:
    """Upper-case JSON type of a variant: OBJECT, ARRAY, STRING, BIGINT, ..., VOID for null."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_text(v: Column) -> Column:
    return F.schema_of_variant(v) == F.lit("STRING")


_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def text_value(v: Column) -> Column:
    """The text of a JSON string variant; null for any other JSON type."""
    return F.when(is_text(v), v.cast("string"))


def integer_value(v: Column) -> Column:
    """The value of a JSON integer that fits 64 bits; null for any other JSON type."""
    return F.when(F.schema_of_variant(v).isin(*_INTEGRAL), v.try_cast("bigint"))


def field(v: Column, name: str) -> Column:
    """Variant of an object's field, null when absent or when ``v`` is not an object."""
    return as_object(v)[F.lit(name)]


def text_field(v: Column, name: str) -> Column:
    return text_value(field(v, name))


def integer_field(v: Column, name: str) -> Column:
    return integer_value(field(v, name))


def text_array(v: Column) -> Column:
    """ARRAY<STRING> when the variant is an array whose elements are all strings, else null."""
    arr = as_array(v)
    return F.when(F.forall(arr, lambda x: is_text(x)), F.transform(arr, lambda x: x.cast("string")))


def text_elements(v: Column) -> Column:
    """The string elements of a JSON array, in order, skipping elements of other types.

    Null when the variant is not an array.
    """
    arr = as_array(v)
    return F.transform(F.filter(arr, lambda x: is_text(x)), lambda x: x.cast("string"))


def case_list(v: Column) -> Column:
    """ARRAY<STRUCT<input, output>> when the variant is an array of JSON objects, else null.

    ``input`` and ``output`` are the text of the fields (numbers rendered as text),
    null when a field is absent or JSON null.
    """
    arr = as_array(v)
    objs = F.transform(arr, lambda x: as_object(x))
    return F.when(
        F.forall(objs, lambda o: o.isNotNull()),
        F.transform(
            objs,
            lambda o: F.struct(
                _scalar_text(o[F.lit("input")]).alias("input"),
                _scalar_text(o[F.lit("output")]).alias("output"),
            ),
        ),
    )


def _scalar_text(v: Column) -> Column:
    # JSON null and absent fields both read as null; strings keep their text.
    return F.when(kind(v) != F.lit("VOID"), v.try_cast("string"))


def is_object(text: Column | str) -> Column:
    return as_object(parse(text)).isNotNull()


def is_text_array(text: Column | str) -> Column:
    return text_array(parse(text)).isNotNull()


def is_case_list(text: Column | str) -> Column:
    return case_list(parse(text)).isNotNull()


def is_object_array(text: Column | str) -> Column:
    arr = as_array(parse(text))
    return F.coalesce(F.forall(arr, lambda x: as_object(x).isNotNull()), F.lit(False))


def verdict_message(judge_info: Column | str) -> Column:
    """judgeInfo.message when judgeInfo is a JSON object whose message is text, else null."""
    return text_field(parse(judge_info), "message")
