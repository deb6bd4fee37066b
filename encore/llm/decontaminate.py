"""Find documents that contain benchmark items, also with other numbers and names.

Words become templates: numbers, units after a number and names turn into typed
placeholders, case and punctuation go. Windows of five template words are joined
on their hash. Matches of one document and item on
one alignment belong together. There, the new value that most windows give for
an old one is its exchange, and windows with another value for it don't count.
A document contains an item if the others cover at least three quarters of the
item's windows.

An item's capitals tell its names, also at the start of a sentence. Documents may
be in another letter case, so any one or two words of their windows are tried as
names; three or more are only if they have capitals. Items have windows with that
many names as plain words too, which finds unchanged ones in every letter case.

A bitmap of fixed size, built from the items, drops most windows of documents
before the join; it lets through every window that an item has.

Null or empty texts and texts shorter than a window match nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.filters import key_bitmap, maybe_in
from encore.llm.flat import Chunk, byte_hash, chunks, mix, signed, words
from encore.llm.tables import written
from encore.sources.landing import read_table

WINDOW = 5
COVERED = 0.75
BITMAP_BITS = 1 << 23
# Units of measure, time and money.
UNITS = "mm cm m km mg g kg t ml cl l ms s sec min h second seconds minute minutes hour hours day days week weeks month months year years inch inches foot feet yard yards mile miles ounce ounces pound pounds ton tons gallon gallons degree degrees percent cent cents dollar dollars euro euros"
NUMBER, UNIT, NAME = np.arange(1, 4, dtype=np.uint64)
# So many words of any window of a document are tried as names.
TRIED_NAMES = 2
FACTORS = np.random.default_rng(20240301).integers(2**62, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)

IS_DIGIT = np.array([48 <= i <= 57 for i in range(256)])
IS_LETTER = np.array([chr(i).isascii() and chr(i).isalpha() or i >= 0x80 for i in range(256)])
# Bytes of the UTF-8 character that a byte starts.
CHARACTER_BYTES = np.array([1 + (i >= 0xC0) + (i >= 0xE0) + (i >= 0xF0) for i in range(256)])


def plain_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Codes of lower-cased words without punctuation."""
    kept = IS_LETTER[data] | IS_DIGIT[data]
    at = np.append(0, np.cumsum(kept))
    return byte_hash(data[kept]).of(at[start], at[end])


def first_characters(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Where the first letter or digit of each word is, after quotes and brackets."""
    kept = IS_LETTER[data] | IS_DIGIT[data]
    return np.flatnonzero(kept)[np.append(0, np.cumsum(kept))[start]]


def capitalised(chunk: Chunk, start: np.ndarray, lower: Chunk, lower_start: np.ndarray) -> np.ndarray:
    """Which words lose a capital letter at their start in the lower-cased text."""
    at, lower_at = first_characters(chunk.data, start), first_characters(lower.data, lower_start)
    size = CHARACTER_BYTES[chunk.data[at]]
    changed = np.zeros(len(at), bool)
    for k in range(4):
        longer = np.flatnonzero(size > k)
        changed[longer] |= chunk.data[at[longer] + k] != lower.data[np.minimum(lower_at[longer] + k, len(lower.data) - 1)]
    return changed


def template_windows(chunk: Chunk, lower: Chunk, bitmap: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Windows of a chunk: document, position, template hash, and the values of its words (0: no slot).

    ``lower`` is the chunk with small letters only. With a bitmap these are a document's windows that it lets through, else an item's.
    """
    w = words(lower)
    letters, digits = (np.append(0, np.cumsum(flags[lower.data])) for flags in (IS_LETTER, IS_DIGIT))
    has_letter, has_digit = letters[w.end] > letters[w.start], digits[w.end] > digits[w.start]
    real = has_letter | has_digit
    start, end, has_letter = w.start[real], w.end[real], has_letter[real]
    values = plain_codes(lower.data, start, end)
    doc = np.searchsorted(lower.offsets, start, "right") - 1
    n = len(values) - WINDOW + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, WINDOW), np.uint64)
    number = ~has_letter
    unit = np.zeros(len(values), bool)
    unit[1:] = number[:-1] & (doc[1:] == doc[:-1])
    unit &= np.isin(values, UNIT_CODES)
    word = ~number & ~unit
    capital = capitalised(chunk, words(chunk).start[real], lower, start)
    # Capitals tell nothing in a text without small letters.
    name = word & capital & (np.bincount(doc[word & ~capital], minlength=len(chunk)) > 0)[doc]
    codes = np.where(number, NUMBER, np.where(unit, UNIT, values))
    plain = sum(codes[k : n + k] * FACTORS[k] for k in range(WINDOW))
    renamed = [(NAME - codes[k : n + k]) * FACTORS[k] for k in range(WINDOW)]
    names, nameable = (sum(flags[k : n + k].astype(np.uint8) << k for k in range(WINDOW)) for flags in (name, word))
    whole = doc[WINDOW - 1 :] == doc[:n]
    found = []
    for slots in range(1 << WINDOW):
        if bitmap is not None and slots.bit_count() <= TRIED_NAMES:
            chosen = nameable & slots == slots
        else:
            chosen = names == slots
            if slots == 0:
                chosen |= np.bitwise_count(names) > TRIED_NAMES
        at = np.flatnonzero(chosen & whole)
        window = mix(sum((renamed[k][at] for k in range(WINDOW) if slots >> k & 1), plain[at]))
        if bitmap is not None:
            known = maybe_in(bitmap, window)
            at, window = at[known], window[known]
        every = at[:, None] + np.arange(WINDOW)
        is_slot = ~word[every] | (slots >> np.arange(WINDOW) & 1 == 1)
        found.append((at, window, np.where(is_slot, values[every], np.uint64(0))))
    at, window, exchanged = map(np.concatenate, zip(*found))
    return doc[at], at - np.searchsorted(doc, doc[at]), window, exchanged


_units = np.frombuffer(UNITS.encode(), np.uint8)
_gaps = np.flatnonzero(_units == 0x20)
UNIT_CODES = plain_codes(_units, np.append(0, _gaps + 1), np.append(_gaps, len(_units)))


def lists(slots: np.ndarray) -> pa.ListArray:
    """The values in each row of a matrix, without zeros."""
    filled = slots != 0
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(filled.sum(1))).astype(np.int32), signed(slots[filled]))


def windows(texts: DataFrame, id_col: str, text_col: str, name: str, bitmap: np.ndarray | None = None) -> DataFrame:
    """(name, name_pos, window, name_slots) for the windows of every text that ``bitmap`` lets through."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                lower = next(chunks(pc.utf8_lower(batch.column(1).slice(chunk.first, len(chunk))), 1 << 60))
                doc, position, window, slots = template_windows(chunk, lower, bitmap)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc + chunk.first)), pa.array(position), pa.array(signed(window)), lists(slots)], [name, f"{name}_pos", "window", f"{name}_slots"])

    kind = texts.schema[id_col].dataType.simpleString()
    return texts.select(id_col, text_col).mapInArrow(cut, f"{name} {kind}, {name}_pos long, window long, {name}_slots array<long>")


def consistent_places(hits: list[dict]) -> set[int]:
    """Item positions of one alignment's windows that exchange every value as most windows do."""
    votes = Counter(pair for hit in hits for pair in zip(hit["item_slots"], hit["doc_slots"]))
    exchange = {old: new for (old, new), _ in sorted(votes.items(), key=lambda vote: (vote[1], vote[0]))}
    return {hit["item_pos"] for hit in hits if all(exchange[old] == new for old, new in zip(hit["item_slots"], hit["doc_slots"]))}


def found_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, item, size, alignments) to (doc, item, share of the item's windows found)."""
    for batch in batches:
        places = [set().union(*map(consistent_places, alignments.as_py())) for alignments in batch.column(3)]
        share = np.array([len(p) for p in places]) / batch.column(2).to_numpy()
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(share)], ["doc", "item", "share"])


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Which documents contain which items: (id_col, item_col, share of the item's windows found)."""
    known = written(windows(items.where(F.col(item_col).isNotNull()), item_col, item_text_col, "item").distinct(), "item-windows")
    sizes = known.groupBy("item").agg(F.countDistinct("item_pos").alias("size"))
    found = windows(docs, id_col, text_col, "doc", key_bitmap(known.select("window"), BITMAP_BITS)).join(known, "window")
    hit = F.struct("item_pos", "item_slots", "doc_slots")
    aligned = found.groupBy("doc", "item", (F.col("doc_pos") - F.col("item_pos")).alias("shift")).agg(F.collect_set(hit).alias("hits"))
    matched = aligned.groupBy("doc", "item").agg(F.collect_list("hits").alias("alignments")).join(sizes, "item")
    # Exchanges are only compared where enough windows match at all.
    matched = matched.where(F.size(F.array_distinct(F.flatten("alignments")["item_pos"])) / F.col("size") >= COVERED)
    kinds = dict(matched.dtypes)
    shares = matched.select("doc", "item", "size", "alignments").mapInArrow(found_shares, f"doc {kinds['doc']}, item {kinds['item']}, share double")
    return shares.where(F.col("share") >= COVERED).select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "share")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents would leak which benchmark items into training?"""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that contain an item."""
    found = written(contained_items(docs, items, id_col, text_col).select(F.col(id_col).alias("leaking_id")).distinct(), "leaking")
    return docs.join(found, docs[id_col] == found["leaking_id"], "left_anti")
