"""Setting malformed values aside instead of failing a load.

Each column is cast to its declared type with ``try_cast`` and checked
against an optional rule; a value that fails either way is replaced by NULL
and kept, as text, in a ``_rescued_data`` JSON object keyed by column name
(NULL when the row is clean). Downstream layers drop the column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RESCUED = "_rescued_data"


def rescue(df: DataFrame, schema: StructType, rules: Mapping[str, Column] | None = None) -> DataFrame:
    rules = dict(rules or {})
    out, bad = [], []
    for field in schema.fields:
        raw = F.col(field.name)
        typed = raw.try_cast(field.dataType)
        ok = typed.isNotNull() | raw.isNull()
        if field.name in rules:
            ok = ok & F.coalesce(rules[field.name], F.lit(True))
        out.append(F.when(ok, typed).alias(field.name))
        bad.append(F.when(~ok, F.struct(F.lit(field.name).alias("k"), raw.cast("string").alias("v"))))
    kept = [c for c in df.columns if c not in schema.fieldNames()]
    entries = F.filter(F.array(*bad), lambda x: x.isNotNull())
    rescued = F.when(F.size(entries) > 0, F.to_json(F.map_from_entries(entries)))
    return df.select(*out, *[F.col(c) for c in kept], rescued.alias(RESCUED))
