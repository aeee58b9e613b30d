"""Reading the array of records out of JSON response bodies.

A body is parsed once. The parse tells whether the whole text is JSON and gives the records of
the expected array, with text leaves that callers cast. A record whose fields have
unexpected types has NULLs there; a record of another kind than expected costs no other record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PARSED = "__parsed"


def _parse(field: str | None, element: T.DataType) -> Column:
    """Parses ``body`` as a member of an object; text after a complete value would hide the member ``end``."""
    items = T.ArrayType(element)
    kind = items if field is None else T.StructType([T.StructField(field, items)])
    wrapped = F.concat(F.lit('{"body":'), F.col("body"), F.lit(',"end":1}'))
    return F.from_json(wrapped, T.StructType([T.StructField("body", kind), T.StructField("end", T.IntegerType())]), {"allowSingleQuotes": "false"})


def with_items(responses: DataFrame, field: str | None, element: T.StructType | None = None) -> DataFrame:
    """Parses ``body`` and adds ``valid`` (all of it is one JSON value) and ``items``.

    ``items`` holds the elements of the array ``field`` of the body, or of the body itself if
    None, each read as ``element``, or as JSON text without one. It is NULL if there is no such array.
    """
    def items(parsed: Column) -> Column:
        body = parsed.getField("body")
        return body if field is None else body.getField(field)

    rows = responses.withColumn(_PARSED, _parse(field, element or T.StringType()))
    found = items(F.col(_PARSED))
    if element is not None:
        # An element that is no object voids the array, which is then read again element by element.
        each = F.transform(items(_parse(field, T.StringType())), lambda item: F.from_json(item, element))
        found = F.coalesce(found, each)
    valid = F.coalesce(F.col(f"{_PARSED}.end") == 1, F.lit(False))
    return rows.withColumn("valid", valid).withColumn("items", F.when(F.col("valid"), found)).drop(_PARSED)
