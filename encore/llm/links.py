"""Groups of documents whose shingle sets are similar, from keys that similar sets share.

An operator describes every document: the size and a hash of its set, keys of
which two similar sets share at least one, and a small signature that tells
unlike sets apart. The documents of one key form a tile, and only documents in
one tile and of similar size are compared:

1. Documents with equal sets are joined to one representative.
2. Every document of a tile is compared with the tile's first one. This settles
   large groups of copies with as many comparisons as rows.
3. Tiles that still hold several components are cut into bands by set size. In
   a band, signatures tell which documents may link with another component. The
   texts of these come together, and their exact sets are compared. A tile
   returns only links that join two of its components, so at most one fewer
   than it has documents.

Which of the links between two components are returned can differ between runs,
the components can't.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.filters import key_bitmap, maybe_in
from encore.llm.flat import LOWER, Chunk, SequenceHash, chunks, signed, words
from encore.llm.tables import discard, written
from encore.operators.graph import connected_components

# Bytes of text whose shingles are hashed at a time; a task's memory grows with some sixty times as much.
TEXT_BYTES = 1 << 18
# Bits of the filter for documents whose texts are wanted.
WANTED_BITS = 1 << 23
# Rows and shingles of a tile that are compared in one piece; larger tiles become several.
TILE_ROWS, TILE_SHINGLES = 4000, 1 << 22


@dataclass(frozen=True)
class Rule:
    """When two documents link: at ``percent`` of common shingles of ``width`` words.

    ``may_link`` takes sizes and signatures of two sets (as rows of 64-bit words)
    and is false only where they can't link. Sets from ``wide_from`` shingles on
    use the longer signature ``wide`` in step 3.
    """

    width: int
    percent: int
    may_link: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    wide_from: int | None = None

    def similar_size(self, a: str, b: str) -> str:
        return f"100 * least({a}, {b}) >= {self.percent} * greatest({a}, {b})"

    def linked(self, shingles: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
        """Which of several sorted sets are similar enough to the first."""
        size = np.array([len(o) for o in others])
        every = np.concatenate(others)
        at = np.minimum(np.searchsorted(shingles, every), len(shingles) - 1)
        common = np.append(0, np.cumsum(shingles[at] == every))
        ends = np.cumsum(size)
        both = common[ends] - common[ends - size]
        return 100 * both >= self.percent * (len(shingles) + size - both)


def shingle_sets(chunk: Chunk, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each document's lower-cased shingles; a shorter text is one shingle."""
    w = words(Chunk(chunk.first, LOWER[chunk.data], chunk.offsets))
    hashes, out = SequenceHash(w.codes), []
    every = hashes.of(np.arange(max(0, len(w.codes) - width + 1)), np.arange(width, max(width, len(w.codes) + 1)))
    for a, b in zip(w.first[:-1], w.first[1:]):
        if 0 < b - a < width:
            out.append(hashes.of(np.array([a]), np.array([b])))
        else:
            out.append(np.unique(every[a : max(a, b - width + 1)]))
    return out


def lists(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(x) for x in arrays])), pa.int32()), pa.array(signed(np.concatenate(arrays))))


def bit_rows(signatures: pa.Array) -> np.ndarray:
    rows = signatures.to_pylist()
    return np.frombuffer(b"".join(rows), np.uint64).reshape(len(rows), -1) if rows else np.zeros((0, 1), np.uint64)


def within_bound(pairs: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """The pairs (a, b) of ids whose sizes and signatures allow the similarity."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in ((4, 5), (6, 7)):
                both = np.asarray(batch.column(x).is_valid()) & np.asarray(batch.column(y).is_valid())
                some = batch.filter(pa.array(both))
                near = rule.may_link(some.column(2).to_numpy(), some.column(3).to_numpy(), bit_rows(some.column(x)), bit_rows(some.column(y)))
                both[both] = ~near
                batch = batch.filter(pa.array(~both))
            yield batch.select([0, 1])

    rows = pairs.join(sets.alias("x"), F.expr("a = x.id")).join(sets.alias("y"), F.expr("b = y.id"))
    kind = sets.schema["id"].dataType.simpleString()
    return rows.selectExpr("a", "b", "x.n", "y.n as m", "x.bits", "y.bits as bits2", "x.wide", "y.wide as wide2").mapInArrow(check, f"a {kind}, b {kind}")


def texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The texts of the documents in the single column ``id``, once each."""
    bitmap = docs.sparkSession.sparkContext.broadcast(key_bitmap(ids.select(F.xxhash64("id")), WANTED_BITS))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([0, 1]).filter(pa.array(maybe_in(bitmap.value, batch.column(2).to_numpy().view(np.uint64))))

    kind = docs.schema["id"].dataType.simpleString()
    texts = docs.withColumn("key", F.xxhash64("id")).mapInArrow(wanted, f"id {kind}, text string")
    return texts.join(ids.distinct(), "id", "left_semi").dropDuplicates(["id"])


def sets_in(texts: pa.Array, rule: Rule) -> Iterator[np.ndarray]:
    return chain.from_iterable(shingle_sets(chunk, rule.width) for chunk in chunks(texts, TEXT_BYTES))


def confirmed(pairs: DataFrame, docs: DataFrame, rule: Rule) -> DataFrame:
    """The pairs (a, b) of ids whose shingle sets are similar enough, computed from their texts.

    Texts travel instead of the sets, as they compress to half the size.
    """
    pairs = written(pairs, "candidate-pairs")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [bool(rule.linked(x, [y])[0]) for x, y in zip(sets_in(batch.column(2), rule), sets_in(batch.column(3), rule))]
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    kind = docs.schema["id"].dataType.simpleString()
    texts = texts_of(pairs.selectExpr("a as id").union(pairs.selectExpr("b as id")), docs)
    rows = pairs.join(texts.alias("x"), F.expr("a = x.id")).join(texts.alias("y"), F.expr("b = y.id"))
    return written(rows.selectExpr("a", "b", "x.text", "y.text as text2").mapInArrow(check, f"a {kind}, b {kind}"), "links")


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by tile, as tables of whole tiles with the index of each one's first row and the table's end."""
    rest: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        every = [*rest, batch] if batch is not None else rest
        if not every:
            continue
        table = pa.Table.from_batches(every)
        tile = table["tile"].to_numpy()
        starts = np.append(0, np.flatnonzero(tile[1:] != tile[:-1]) + 1)
        # The last tile may go on in the next batch.
        end = int(starts[-1]) if batch is not None else len(table)
        rest = table.slice(end).to_batches()
        if end:
            yield table.slice(0, end).combine_chunks(), np.append(starts[starts < end], end)


def possible(rows: DataFrame, rule: Rule) -> DataFrame:
    """The rows, sorted by tile and set size, that may link with another component of their tile."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_tiles(batches):
            n, component, bits = table["n"].to_numpy(), table["component"].to_numpy(), bit_rows(table["bits"])
            stop, found = np.repeat(starts[1:], np.diff(starts)), np.zeros(len(table), bool)
            left, shift = np.arange(len(table)), 0
            while len(left):
                shift += 1
                left = left[left + shift < stop[left]]
                left = left[100 * n[left] >= rule.percent * n[left + shift]]
                a = left[component[left] != component[left + shift]]
                a = a[~(found[a] & found[a + shift])]
                a = a[rule.may_link(n[a], n[a + shift], bits[a], bits[a + shift])]
                found[a] = found[a + shift] = True
            yield from table.filter(pa.array(found)).to_batches()

    return rows.mapInArrow(compare, rows.schema)


def joining_links(rows: DataFrame, rule: Rule) -> DataFrame:
    """Links (a, b) that join the components of a tile, from rows with texts sorted by tile."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_tiles(batches):
            n, ids, bits = table["n"].to_numpy(), table["id"].to_pylist(), bit_rows(table["bits"])
            groups, found = np.unique(table["component"].to_numpy(), return_inverse=True)[1], []
            for lo, hi in zip(starts[:-1], starts[1:]):
                sets, group = list(sets_in(table["text"].slice(lo, hi - lo).combine_chunks(), rule)), groups[lo:hi]
                for i in range(hi - lo - 1):
                    others = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
                    x = np.broadcast_to(bits[lo + i], (len(others), bits.shape[1]))
                    others = others[rule.may_link(np.full(len(others), n[lo + i]), n[lo + others], x, bits[lo + others])]
                    for j in others[rule.linked(sets[i], [sets[j] for j in others])] if len(others) else ():
                        if group[j] != group[i]:
                            found.append((ids[lo + i], ids[lo + j]))
                            group[group == group[j]] = group[i]
            kind = table.schema.field("id").type
            yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], kind) for i in (0, 1)], ["a", "b"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(link, f"a {kind}, b {kind}")


def distinct_tiles(tiles: DataFrame) -> DataFrame:
    """One of several tiles with the same documents: the smallest key, so that a repeated task chooses the same."""
    return tiles.groupBy(*[c for c in tiles.columns if c != "key"]).agg(F.min("key").alias("key"))


def equal_sets(every: DataFrame) -> DataFrame:
    """(id, n, first) with the smallest id that has the same set; frequent sets are settled where they are read."""
    known = every.where("n > 0 and id is not null")
    equal = written(known.groupBy("n", "h1", "h2").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"), "repeated-sets")
    # At most a thousand sets can take more than a thousandth of the rows each.
    often = equal["copies"] > known.count() / 1000
    frequent, rare = F.broadcast(equal.where(often).drop("copies")), equal.where(~often).drop("copies")
    rows = every.select("id", "n", "h1", "h2")
    rest = rows.join(frequent, ["n", "h1", "h2"], "left_anti").join(rare, ["n", "h1", "h2"], "left")
    found = rows.join(frequent, ["n", "h1", "h2"]).unionByName(rest)
    return written(found.selectExpr("id", "n", "case when id is not null then coalesce(first, id) end as first"), "equal-sets")


def groups(every: DataFrame, docs: DataFrame, rule: Rule) -> DataFrame:
    """(id, n, component) of all documents, with the smallest id that links reach.

    ``every`` is a written table (id, n, h1, h2, keys, bits, wide) that this function
    deletes; ``docs`` has (id, text).
    """
    members = equal_sets(every)
    sets = every.where("size(keys) > 0").join(members.where("id = first").select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    sets = written(sets, "representatives")
    discard(every)
    every_key = rows = written(sets.select("id", "n", F.explode("keys").alias("key")), "tiles")

    tiles = rows.groupBy("key").agg(F.min(F.struct("id", "n")).alias("head"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    # Keys that only equal sets share have one row left; all later steps leave them out.
    tile_rows = rows = written(rows.join(tiles, "key").select("id", "n", "key", "head"), "shared-tiles")
    discard(every_key)
    pairs = rows.where("id <> head.id").where(rule.similar_size("n", "head.n")).selectExpr("head.id as a", "id as b").distinct()
    links = confirmed(within_bound(pairs, sets, rule), docs, rule)

    parts = written(connected_components(links).withColumnRenamed("node", "id"), "components")
    rows = rows.drop("head").join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_tiles = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    # Sizes that may link lie in one band or in two neighbouring ones, which meet in the upper band's tile.
    step = np.log(100 / rule.percent)
    band = F.floor(F.log(F.col("n")) / step + 1e-9)
    rows = rows.join(open_tiles, "key").withColumn("band", F.explode(F.array(band, band + 1)))
    # The shingles of one passage lead to tiles of the same documents; one of these tiles is enough.
    who = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"who{i}") for i in (0, 1)]
    sizes = F.count(F.lit(1)).alias("rows"), F.sum("n").alias("shingles"), F.min("component").alias("low"), F.max("component").alias("high")
    found = rows.groupBy("key", "band").agg(*sizes, *who).where("low < high")
    pieces = F.greatest(F.ceil(F.col("rows") / TILE_ROWS), F.ceil(F.col("shingles") / TILE_SHINGLES)).alias("pieces")
    pieces = distinct_tiles(found.select("key", "band", "rows", "who0", "who1", pieces)).select("key", "band", "pieces")
    own = F.pmod(F.xxhash64("id"), F.col("pieces"))
    rows = rows.join(pieces, ["key", "band"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    wide = F.lit(False) if rule.wide_from is None else F.col("band") >= int(np.log(rule.wide_from) / step) + 2
    rows = written(rows.select("id", "n", "component", wide.alias("is_wide"), F.xxhash64("key", "band", F.least("own", "other"), F.greatest("own", "other")).alias("tile")), "open-tiles")
    discard(tile_rows)

    for chosen, bits in (("not is_wide", "bits"), ("is_wide", "wide")):
        part = rows.where(chosen).drop("is_wide")
        if part.isEmpty():
            continue
        part = part.join(sets.select("id", F.col(bits).alias("bits")), "id")
        near = written(possible(part.repartition("tile").sortWithinPartitions("tile", "n"), rule), "possible-links")
        again = near.groupBy("tile").agg(F.count(F.lit(1)).alias("rows"), *who).select(F.col("tile").alias("key"), "rows", "who0", "who1")
        near = near.join(distinct_tiles(again).select(F.col("key").alias("tile")), "tile", "left_semi")
        near = near.join(texts_of(near.select("id"), docs), "id")
        links = links.union(written(joining_links(near.repartition("tile").sortWithinPartitions("tile", "n", "id"), rule), "joining-links"))

    parts = connected_components(links).withColumnRenamed("node", "first")
    return members.join(parts, "first", "left").select("id", "n", F.coalesce("component", "first").alias("component"))
