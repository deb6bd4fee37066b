"""Which labelled rows a model may learn from, and which are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str) -> Column:
    """A fixed quarter of all ids, chosen by their checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def training_labels(labels: DataFrame, label: str, rows: int, id_col: str = "doc_id") -> DataFrame:
    """Up to ``rows`` labelled ids outside the held-out quarter, in hash order.

    Returns (id, label). Rows without id or label teach nothing; of an id's
    several labels the larger counts.
    """
    known = labels.where(~held_out(id_col) & F.col(id_col).isNotNull() & F.col(label).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label).cast("double").alias("label"))
    return known.orderBy(F.xxhash64("id"), "id").limit(rows)
