"""JSON payload checks and typed field access."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, StringType


def _reject_constant(name):
    raise ValueError(name)


def _is_object(text) -> bool | None:
    if not isinstance(text, str):
        return None
    try:
        return isinstance(json.loads(text, parse_constant=_reject_constant), dict)
    except (ValueError, RecursionError):
        return False


@pandas_udf(BooleanType())
def is_json_object(texts: pd.Series) -> pd.Series:
    """True when a text is exactly one complete JSON object (strict: no trailing
    text, no NaN/Infinity literals); null for null input.  Spark's own JSON
    readers tolerate trailing text, so strictness needs this check."""
    return texts.map(_is_object)


def _plain_object(text) -> str | None:
    return json.dumps(json.loads(text)) if _is_object(text) else None


@pandas_udf(StringType())
def json_object(texts: pd.Series) -> pd.Series:
    """The text of a complete JSON object with each key once, the last of repeated ones; else null."""
    return texts.map(_plain_object)


INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_field(variant: Column, path: str, kind: str) -> Column:
    """Field at ``path`` of a parsed variant as ``kind`` ('string', 'int' or 'bigint');
    null when absent, JSON null, or of another JSON type."""
    sub = F.try_variant_get(variant, path, "variant")
    t = F.schema_of_variant(sub)
    if kind == "string":
        return F.when(t == "STRING", F.try_variant_get(sub, "$", "string"))
    return F.when(t.isin(*INTEGRAL), F.try_variant_get(sub, "$", kind))
