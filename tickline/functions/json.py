"""JSON typing of message payloads, using Spark's variant parser.

``json_kind`` names a JSON value's type: object, array, string, number,
boolean or null; SQL null means the text did not parse (or the path is absent).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


SPACES = " \t\n\r\x0b\x0c"
END = "end of payload"


def with_json(rows: DataFrame, text: str, out: str) -> DataFrame:
    """Adds ``out``: the text's JSON value as a variant, null unless the whole text is one value.

    The parser stops behind the first value and ignores what follows. So the text is parsed as the
    first item of a list with a known second one, which must be found in its place.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(f', "{END}"]')))
    whole = F.try_variant_get(F.col("_listed"), "$[1]", "string") == END
    return rows.withColumn("_listed", listed).withColumn(out, F.when(whole, F.try_variant_get(F.col("_listed"), "$[0]", "variant"))).drop("_listed")


def json_kind(v: Column) -> Column:
    """Type name of a variant value: object, array, string, number, boolean or null.

    ``schema_of_variant`` is evaluated once; its leading type word is mapped to
    a kind. Pass a column reference (not a nested parse) so the parse is not
    repeated.
    """
    word = F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)
    kinds = F.create_map(
        F.lit("OBJECT"), F.lit("object"),
        F.lit("ARRAY"), F.lit("array"),
        F.lit("STRING"), F.lit("string"),
        F.lit("BOOLEAN"), F.lit("boolean"),
        F.lit("VOID"), F.lit("null"),
    )
    return F.when(v.isNotNull(), F.coalesce(F.element_at(kinds, word), F.lit("number")))


def numeric_text_value(text: Column) -> Column:
    """The double value of text that, trimmed, is a decimal number; else null."""
    t = F.trim(text, F.lit(SPACES))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
