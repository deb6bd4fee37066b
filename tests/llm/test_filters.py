import numpy as np
from pyspark.sql import functions as F

from encore.llm import filters
from encore.llm.flat import words


def test_more_text_gets_more_bits_within_bounds(spark, monkeypatch):
    monkeypatch.setattr(filters, "LEAST_BITS", 1 << 15)
    monkeypatch.setattr(filters, "MOST_BITS", 1 << 18)
    rows = spark.range(64).select(F.expr("repeat('word ', 4096)").alias("text"))
    assert [filters.bits_for(rows.limit(n)) for n in (0, 1, 32, 64)] == [1 << 15, 1 << 15, 1 << 16, 1 << 17]
    assert filters.bits_for(rows.crossJoin(spark.range(64)).select("text")) == 1 << 18


def test_repeated_keys_are_found_at_every_size(spark):
    texts = spark.createDataFrame([(f"own{i} twice{i // 2}",) for i in range(2000)], "text string").repartition(3)
    for bits in (1 << 20, 1 << 26, 1 << 28):
        bitmap = filters.repeated_keys(texts, lambda chunk: words(chunk).codes, bits)
        assert len(bitmap) == bits // 8
        # Each of the 1000 repeated words sets a bit; few share one, and words that occur once set next to none.
        assert 990 <= np.bitwise_count(bitmap).sum() <= 1010
