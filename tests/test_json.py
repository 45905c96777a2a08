"""Payloads as texts: one whole JSON value, white space aside."""

import pytest
from pyspark.sql import functions as F

from tickline.functions.json import json_kind, numeric_text_value, with_json
from tickline.runtime import prepare

KINDS = [
    ("2", "number"), (" \t3\n", "number"), ("2 3", None), ("2 abc", None), ("2, 3", None), ('"3"', "string"), ("null", "null"),
    ('{"a": 1}', "object"), ('\n\t{"a": 1}', "object"), ('{"a": 1} junk', None), ('{"a": 1, "a": 2}', "object"), ("[1]", "array"), ("", None), (None, None), ('{"a"', None),
]


@pytest.mark.parametrize("text, kind", KINDS)
def test_kind_of_whole_text(spark, text, kind):
    rows = prepare(spark).createDataFrame([(text,)], "payload string")
    assert with_json(rows, "payload", "v").select(json_kind(F.col("v"))).first()[0] == kind


def test_numeric_text(spark):
    rows = spark.createDataFrame([("\t1.5 ",), ("1e3",), ("x1",), ("1 2",)], "t string")
    assert [r[0] for r in rows.select(numeric_text_value(F.col("t"))).collect()] == [1.5, 1000.0, None, None]
