"""Content hash used for change detection.

The hash is the lowercase hex SHA-256 of the non-key columns, each cast to its
Spark string form (dates as yyyy-MM-dd, timestamps as yyyy-MM-dd HH:mm:ss with
a fraction only when it is non-zero), NULL as empty text, joined by '~'. It is
order dependent and, by construction, NULL and '' hash alike; the merge
therefore compares every column as well as the hash.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "~"


def hash_diff(columns: Iterable[str | Column]) -> Column:
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in columns]
    return F.sha2(F.concat_ws(SEPARATOR, *parts), 256)
