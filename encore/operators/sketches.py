"""Bounded-memory summaries: heavy hitters.

Misra-Gries with ``k`` counters runs on every partition over Arrow batches;
the summaries (at most ``k`` rows per partition) are added up by key. Each
estimate undercounts by at most N / (k + 1), summed over partitions, so the
merged estimate is within N / (k + 1) of the true count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        for batch in batches:
            for item, n in batch.iloc[:, 0].value_counts(sort=False).items():
                if item in counters:
                    counters[item] += n
                    continue
                counters[item] = n
                while len(counters) > k:
                    dec = min(counters.values())
                    counters = {key: c - dec for key, c in counters.items() if c > dec}
        yield pd.DataFrame({"item": list(counters.keys()), "count": list(counters.values())}, dtype="int64")

    return summarize


def heavy_hitters(values: DataFrame, column: str, k: int) -> DataFrame:
    """Candidate (item, estimated count) pairs; NULL items are skipped."""
    col = values.select(F.col(column).cast("bigint").alias("item")).where(F.col("item").isNotNull())
    summary = col.mapInPandas(_misra_gries(k), "item bigint, count bigint")
    return summary.groupBy("item").agg(F.sum("count").alias("est"))
