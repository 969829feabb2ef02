"""Scoring requests: loosely typed JSON bodies turned into typed, checked columns.

A body is parsed once into Spark's VARIANT type. For every required key the JSON
type is kept (absent, null, boolean, string, integer, decimal, object, array), so
that validation can tell ``2010`` from ``2010.0`` or ``"2010"``, and an explicit
null from a missing key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.schema import REQUIRED_FEATURES

_V = "_body"

# JSON white space trimmed around a body.
_WHITE_SPACE = " \t\n\r\f\u000b"


def _t(key: str) -> str:
    return f"_type_{key}"


def _value(key: str) -> Column:
    return F.variant_get(F.col(_V), f"$.{key}", "variant")


def json_type(value: Column) -> Column:
    """JSON type of a variant value; null when the value is absent (SQL null).

    Numbers written without fraction or exponent are 'integer', others 'decimal'.
    The parser normalises ``2.0`` to a scale-0 decimal, so only BIGINT (and
    decimals too wide for a long) count as integers."""
    s = F.schema_of_variant(value)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s == "VOID", "null")
            .when(s == "BOOLEAN", "boolean")
            .when(s == "STRING", "string")
            .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
            .when(s.rlike(r"^DECIMAL\((19|[2-9][0-9]),0\)$"), "integer")
            .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), "decimal")
            .when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array"))


def single_object(text: Column) -> Column:
    """The variant of a text that is exactly one JSON object; else null.

    The parser stops after the first value, so the text is read as the first of two
    array items: anything after the object then breaks the array or adds to it. The
    second item is a digest of the text, which no text can hold to end the array itself."""
    mark = F.sha2(text, 256)
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    first = F.try_variant_get(items, "$[0]", "variant")
    alone = F.coalesce(F.try_variant_get(items, "$[1]", "string") == mark, F.lit(False))
    return F.when(alone & F.try_variant_get(first, "$", "map<string,variant>").isNotNull(), first)


def parse_bodies(df: DataFrame, body_col: str = "body", keys=REQUIRED_FEATURES) -> DataFrame:
    """Adds ``body_ok`` and, per key, its JSON type (null when absent).

    A body counts only if, trimmed of outer white space, it is one JSON object (one with
    a bare NaN or Infinity isn't JSON); otherwise every key is absent."""
    staged = df.withColumn(_V, single_object(F.btrim(F.col(body_col), F.lit(_WHITE_SPACE))))
    staged = staged.withColumn("body_ok", F.col(_V).isNotNull())
    return staged.withColumns({_t(k): json_type(_value(k)) for k in keys})


def is_number(key: str) -> Column:
    return F.col(_t(key)).isin("integer", "decimal")


def number(key: str) -> Column:
    """The key's value as a double when it is a JSON number, else null."""
    return F.when(is_number(key), F.try_variant_get(F.col(_V), f"$.{key}", "double"))


def text(key: str) -> Column:
    """The key's value when it is a JSON string, else null."""
    return F.when(F.col(_t(key)) == "string", F.variant_get(F.col(_V), f"$.{key}", "string"))


def value_text(key: str) -> Column:
    """The value as compact JSON text, strings without quotes; null when absent or null."""
    t = F.col(_t(key))
    v = _value(key)
    return (F.when(t.isin("string", "integer"), F.variant_get(F.col(_V), f"$.{key}", "string"))
            .when(t == "decimal", number(key).cast("string"))
            .when(t == "boolean", F.variant_get(F.col(_V), f"$.{key}", "string"))
            .when(t.isin("object", "array"), F.to_json(v)))


def spa_value(key: str = "hasSpa") -> Column:
    """Spa flag: true 1, false 0, an integer as is, a decimal's integer part; else null."""
    t = F.col(_t(key))
    return (F.when(t == "boolean",
                   F.when(F.variant_get(F.col(_V), f"$.{key}", "boolean"), 1).otherwise(0))
            .when(t.isin("integer", "decimal"), F.try_variant_get(F.col(_V), f"$.{key}", "int")))


def missing_keys(keys=REQUIRED_FEATURES) -> Column:
    """Absent keys in declared order (a key holding null is present)."""
    flagged = F.array(*[F.when(F.col(_t(k)).isNull(), F.lit(k)) for k in keys])
    return F.filter(flagged, lambda k: k.isNotNull())


def field_rows(keys=REQUIRED_FEATURES) -> Column:
    """One struct per key: feature, present, json_type, value_text (for ``inline``)."""
    return F.array(*[F.struct(F.lit(k).alias("feature"),
                              F.col(_t(k)).isNotNull().alias("present"),
                              F.col(_t(k)).alias("json_type"),
                              value_text(k).alias("value_text")) for k in keys])


def drop_parsed(df: DataFrame, keys=REQUIRED_FEATURES) -> DataFrame:
    return df.drop(_V, *[_t(k) for k in keys])
