"""One row per key: the latest landed version.

Implemented as ``max(struct(order..., rest...))`` per key rather than a
``row_number`` window: the aggregate is partially computed before the
shuffle, so a key that holds a large share of the rows is collapsed on the
map side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.time import as_watermark_ts
from encore.tables import EXTRACTED_AT, TableSpec


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order`` (NULL lowest).

    Remaining ties are broken by the other columns, so the choice is
    deterministic; identical rows collapse to one.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_exprs = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_exprs, *[F.col(c) for c in rest])
    out = df.groupBy(*keys).agg(F.max(packed).alias("_r"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*df.columns)


def current_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key, the landed row with the latest watermark (NULL lowest), then
    the latest extract; values as landed."""
    return latest_per_key(df, [spec.key], [as_watermark_ts(spec.watermark, spec.watermark_is_date), F.col(EXTRACTED_AT)])
