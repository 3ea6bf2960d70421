"""JSON texts as variants, read strictly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_json(text: Column) -> Column:
    """The one JSON value that ``text`` holds, as a variant; NULL if it holds
    none, or if one of its objects has the same name twice.

    Spark's parser stops after the first value, so ``{} x`` would pass. Here
    the text must also be a value inside an array and inside an object: what
    may follow it in the one may not in the other."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(named.isNotNull() & listed.isNotNull(), F.variant_get(named, "$.v", "variant"))


def json_type(value: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``;
    NULL without a value."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    known = F.when(name == "VOID", "null").when(name.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(name))
    return F.when(value.isNotNull(), known.otherwise("number"))
