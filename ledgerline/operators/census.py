"""Which fields and JSON types the payloads of a topic hold, and since when.

The service drops records whose payload has a form it does not know.  A census of
the forms shows when a producer began to send another one.  Records are counted per
distinct payload first, those in the usual compact form as one, so that Python reads
only what is unusual, and each such text once.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from ledgerline.functions.payloads import usual_form
from ledgerline.session import ship_package

UNREADABLE = {"": "unreadable"}
BLANKS = " \t\n\r"
TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


# Integers are told apart by how they are written; their value, of any length, does not matter.
_DECODER = json.JSONDecoder(parse_int=lambda digits: 0, parse_constant=_no_constant)


def field_types(payload: bytes | None) -> dict[str, str]:
    """The type at each path (JSON Pointer) of the first JSON value of a payload.

    Objects are entered, arrays are not; a repeated key keeps its last occurrence.
    Text after the value is ignored, but a bare number or word must end at white
    space.  A payload that is null, empty, not UTF-8 or without a complete first value
    has the type ``unreadable``, as has one nested too deeply for Python's parser
    (thousands of levels).  Half a surrogate pair in a key is shown as U+FFFD.
    """
    try:
        text = (payload or b"").decode("utf-8").lstrip(BLANKS)
        value, end = _DECODER.raw_decode(text)
    except (ValueError, RecursionError):
        return UNREADABLE
    if not isinstance(value, (dict, list, str)) and text[end:end + 1] not in ("", *BLANKS):
        return UNREADABLE
    types, open_values = {}, [("", value)]
    while open_values:
        path, value = open_values.pop()
        types[path] = TYPES[type(value)]
        if isinstance(value, dict):
            open_values += [(f"{path}/{_step(key)}", inner) for key, inner in value.items()]
    return types


def _step(key: str) -> str:
    return re.sub("[\ud800-\udfff]", "�", key.replace("~", "~0").replace("/", "~1"))


@F.pandas_udf(MapType(StringType(), StringType()))
def _field_types(payloads: pd.Series) -> pd.Series:
    return payloads.map(field_types)


def payload_schema_census(records: DataFrame) -> DataFrame:
    """Records per topic, JSON path and type, with the time of the first and the last.

    ``records`` are envelope rows; copies of a record count once.  Columns: topic,
    path, type, ``records``, ``first_ts`` and ``last_ts``.  The rows of a topic with
    the empty path, the payload itself, add up to its records.
    """
    ship_package(records.sparkSession)
    once = records.select("topic", "partition", "offset", "timestamp", usual_form(F.col("value")).alias("form")).distinct()
    forms = once.groupBy("topic", "form").agg(F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    fields = forms.select("topic", "n", "first", "last", F.explode(_field_types("form")).alias("path", "type"))
    return fields.groupBy("topic", "path", "type").agg(
        F.sum("n").alias("records"), F.min("first").alias("first_ts"), F.max("last").alias("last_ts"))
