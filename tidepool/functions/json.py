"""Strict parsing of JSON text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands after each line when it is parsed, to show that the line was one value.
END_MARK = "_end"
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_record(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """``lines`` with ``ok`` (true when ``line`` is exactly one JSON object) and the object as ``record``.

    The line is parsed as the first element of an array that a mark closes, so
    text after the object, or a second one, shows."""
    elements = T.ArrayType(T.StructType([*schema.fields, T.StructField(END_MARK, T.StringType())]))
    wrapped = F.concat(F.lit("["), F.col("line"), F.lit(f',{{"{END_MARK}":"1"}}]'))
    parsed = lines.select("*", F.from_json(wrapped, elements, STRICT_JSON).alias("_elements"))
    first, second = F.get("_elements", 0), F.get("_elements", 1)
    ok = (F.size("_elements") == 2) & (second[END_MARK] == "1") & first.isNotNull() & F.col("line").rlike(r"^\s*\{")
    return parsed.select(*lines.columns, F.coalesce(ok, F.lit(False)).alias("ok"), first.alias("record"))
