"""Byte-level BPE: encode texts by a rank file and decode token ids.

Texts are split by the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

with array operations on code points. The distinct pieces of a partition then
go to DuckDB inside the task: rows of (piece, position, token) join the table
of merges, and a recursive query contracts the leftmost pair of minimum rank
of every piece until none can be merged. An ordered aggregation of token bytes
decodes the ids.

A very long piece is encoded in windows that overlap by half, and these are
joined at a token that both have. That gives the piece's own ids: a sequence of
tokens is the one that BPE finds exactly if this holds for each two neighbours,
and all neighbours come from one window. Windows without a common token are
doubled in width.

A null or empty text has no ids. Texts are valid UTF-8, as Spark stores them.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.flat import Chunk, byte_hash, chunks, ragged
from encore.sources.landing import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPACE, LETTER, NUMBER, OTHER = range(4)
# Distinct pieces remembered by one Python worker before it starts anew.
REMEMBERED_PIECES = 200_000
# Bytes of text encoded at a time, and of a longer piece's windows.
TEXT_BYTES, WINDOW = 1 << 19, 512

# Rows that one recursive query may produce; longer contractions go on in the next query.
STEP_ROWS = 1_000_000

# Each step joins neighbouring tokens with the merges and contracts one pair of every piece:
# the one with the smallest rank, the leftmost of several. ``key`` orders pairs that way.
ENCODE_SQL = """
WITH RECURSIVE step(piece, pos, id, stop, n) AS (
    SELECT piece, pos, id, stop, 0 FROM start
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT l.piece, l.pos, r.pos AS cut, r.stop, merged, merged::BIGINT << 32 | l.pos AS key
            FROM step l JOIN step r ON l.piece = r.piece AND l.stop = r.pos JOIN merges ON l.id = a AND r.id = b
            WHERE l.n < $steps
        ), best AS MATERIALIZED (SELECT piece, arg_min({'pos': pos, 'cut': cut, 'stop': stop, 'id': merged}, key) AS p FROM pairs GROUP BY piece)
        SELECT piece, pos, CASE WHEN pos = p.pos THEN p.id ELSE id END, CASE WHEN pos = p.pos THEN p.stop ELSE stop END, n + 1
        FROM step JOIN best USING (piece) WHERE pos <> p.cut
    )
)
SELECT * FROM step JOIN (SELECT piece, max(n) AS n FROM step GROUP BY piece) USING (piece, n) ORDER BY piece, pos
"""

DECODE_SQL = "SELECT doc, string_agg(chars, '' ORDER BY pos) AS chars FROM ids JOIN vocabulary USING (id) GROUP BY doc ORDER BY doc"


@lru_cache(1)
def char_classes() -> np.ndarray:
    """Class of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((SPACE, r"\p{White_Space}"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        table[np.frombuffer("".join(regex.findall(pattern + "+", every)).encode("utf-32-le"), np.uint32)] = kind
    return table


def piece_starts(chunk: Chunk) -> np.ndarray:
    """Byte offsets in the chunk at which the pieces of its texts start."""
    chars = np.frombuffer(chunk.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    if not len(chars):
        return np.zeros(0, np.int64)
    at = np.flatnonzero((chunk.data & 0xC0) != 0x80)
    kind = char_classes()[chars]
    first = np.zeros(len(chars) + 1, bool)
    first[np.searchsorted(at, chunk.offsets)] = True
    start = first[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white-space character before another kind stands alone, or leads the next piece if it is a blank.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:-1])
    start[last] = True
    start[last[chars[last] == 0x20] + 1] = False
    # An apostrophe that starts a piece takes one of the endings s, t, m, d, re, ve, ll from the letters after it.
    quote = np.flatnonzero((chars == 0x27) & start)
    ahead = np.zeros((2, len(quote)), np.uint32)
    for k in (1, 2):
        near = quote + k < len(chars)
        near[near] &= ~first[quote[near] + k]
        ahead[k - 1, near] = chars[quote[near] + k]
    ahead[1, ahead[0] == 0] = 0
    one = np.isin(ahead[0], [ord(c) for c in "stmd"])
    two = np.isin(ahead[0].astype(np.uint64) << np.uint64(32) | ahead[1], [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
    for hit, size in ((one, 2), (two, 3)):
        start[quote[hit] + 1] = False
        rest = quote[hit] + size
        start[rest[rest < len(chars)]] = True
    return at[start]


class Codec:
    """Encodes pieces and decodes ids by one rank file, in one Python process."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.ranks = ranks
        self.bytes_ids = np.array([ranks[bytes([i])] for i in range(256)])
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(t) for t in ranks]
        merges = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.tables = {
            "merges": pd.DataFrame(merges, columns=["a", "b", "merged"], dtype="int32"),
            # One character per byte, so that parts of a character can be joined as text.
            "vocabulary": pd.DataFrame({"id": list(ranks.values()), "chars": [t.decode("latin-1") for t in ranks]}),
        }
        self.db = None
        self.reset()

    def reset(self) -> None:
        """Free what earlier partitions left in this process."""
        if self.db:
            self.db.close()
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "100MB"})
        for name, frame in self.tables.items():
            self.db.register("given", frame)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self._forget()
        pa.default_memory_pool().release_unused()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.starts, self.counts, self.pool = (np.zeros(0, np.int64) for _ in range(3))

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in one array, and how many each piece has."""
        ids, counts = self.contract([p if len(p) <= WINDOW else b"" for p in pieces])
        long = {i: self.encode_long(p) for i, p in enumerate(pieces) if len(p) > WINDOW}
        if long:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            parts = [long.get(i, own) for i, own in enumerate(parts)]
            ids, counts = np.concatenate(parts), np.array([len(own) for own in parts])
        return ids, counts

    def encode_long(self, piece: bytes, width: int = WINDOW) -> np.ndarray:
        """Token ids of one piece from those of its windows."""
        half, out, before, first = width // 2, [], np.zeros(0, np.int64), np.zeros(0, np.int64)
        starts = range(0, max(1, len(piece) - half), half)
        at_once = max(1, TEXT_BYTES // width)
        for lo in range(0, len(starts), at_once):
            group = starts[lo : lo + at_once]
            ids, counts = self.contract([piece[a : a + width] for a in group])
            for a, own in zip(group, np.split(ids, np.cumsum(counts)[:-1])):
                start = a + np.cumsum(self.sizes[own]) - self.sizes[own]
                if a:
                    common = first[self.same(first, before, start, own)]
                    if not len(common):
                        return self.encode_long(piece, 2 * width)
                    cut = common[len(common) // 2]
                    out.append(before[first < cut])
                    start, own = start[start >= cut], own[start >= cut]
                before, first = own, start
        return np.concatenate([*out, before])

    @staticmethod
    def same(first: np.ndarray, before: np.ndarray, start: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Which tokens of one window start in another one, too, and are equal there."""
        at = np.minimum(np.searchsorted(start, first), len(start) - 1)
        return (start[at] == first) & (own[at] == before)

    def contract(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pieces, each contracted as a whole, and how many each piece has."""
        whole = np.array([self.ranks.get(p, -1) for p in pieces], np.int64)
        rest = np.flatnonzero(whole < 0)
        size = np.array([len(pieces[i]) for i in rest], np.int64)
        pos = ragged(np.zeros(len(rest), np.int64), size)
        start = pd.DataFrame({"piece": np.repeat(rest, size), "pos": pos, "id": self.bytes_ids[np.frombuffer(b"".join(pieces[i] for i in rest), np.uint8)], "stop": pos + 1})
        start, done = start.astype("int32"), [pd.DataFrame({"piece": [], "id": []})]
        while len(start):
            steps = max(1, STEP_ROWS // len(start))
            self.db.register("start", start)
            found = self.db.execute(ENCODE_SQL, {"steps": steps}).df()
            done.append(found[found["n"] < steps])
            start = found[found["n"] == steps]
        found = pd.concat(done)
        piece = np.concatenate([np.flatnonzero(whole >= 0), found["piece"]]).astype(np.int64)
        ids = np.concatenate([whole[whole >= 0], found["id"]]).astype(np.int64)
        return ids[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(pieces))

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a chunk's documents in one array, and how many each document has."""
        start = piece_starts(chunk)
        end = np.append(start[1:], len(chunk.data)) if len(start) else start
        codes, keys = pd.factorize(byte_hash(chunk.data).of(start, end))
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        slots = np.fromiter((self.known.get(k, -1) for k in keys.tolist()), np.int64, len(keys))
        new = np.flatnonzero(slots < 0)
        if len(new):
            at = np.empty(len(keys), np.int64)
            at[codes[::-1]] = np.arange(len(codes))[::-1]
            text = chunk.data.tobytes()
            ids, counts = self.encode_pieces([text[start[i] : end[i]] for i in at[new]])
            slots[new] = np.arange(len(new)) + len(self.known)
            self.known.update(zip(keys[new].tolist(), slots[new].tolist()))
            self.starts = np.concatenate([self.starts, np.cumsum(counts) - counts + len(self.pool)])
            self.counts, self.pool = np.concatenate([self.counts, counts]), np.concatenate([self.pool, ids])
        slots = slots[codes]
        counts = self.counts[slots]
        ids = self.pool[ragged(self.starts[slots], counts)]
        sums = np.append(0, np.cumsum(counts))
        return ids, np.diff(sums[np.searchsorted(start, chunk.offsets)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes that each document's ids stand for."""
        out = [b""] * len(counts)
        self.db.register("ids", pd.DataFrame({"doc": np.repeat(np.arange(len(counts)), counts), "pos": np.arange(len(ids)), "id": ids}))
        for doc, chars in self.db.execute(DECODE_SQL).fetchall():
            out[doc] = chars.encode("latin-1")
        return out


@lru_cache(1)
def codec(path: str) -> Codec:
    return Codec(path)


def each_chunk(docs: DataFrame, path: str, id_col: str, text_col: str, columns: str, convert: Callable[[Chunk, Codec], list[pa.Array]]) -> DataFrame:
    """The ids of ``docs`` with the columns that ``convert`` makes of their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), TEXT_BYTES):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(chunk)), *convert(chunk, codec(path))], ["id", *[c.split()[0] for c in columns.split(", ")]])
        codec(path).reset()

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), text_col)
    return rows.mapInArrow(run, f"id {kind}, {columns}").withColumnRenamed("id", id_col)


def token_digests(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode its ids again and describe both.

    Returns (id_col, n_tokens, ids_sha256, decoded_sha256); ids are digested as
    little-endian unsigned 32-bit integers.
    """

    def digest(chunk: Chunk, own: Codec) -> list[pa.Array]:
        ids, counts = own.encode(chunk)
        raw, ends = ids.astype("<u4").tobytes(), 4 * np.cumsum(counts)
        return [
            pa.array(counts, pa.int64()), pa.array([hashlib.sha256(raw[e - 4 * n : e]).hexdigest() for e, n in zip(ends, counts)], pa.string()),
            pa.array([hashlib.sha256(t).hexdigest() for t in own.decode(ids, counts)], pa.string()),
        ]

    return each_chunk(docs, path, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def token_ids(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: (id_col, n_tokens, ids, restored); ``restored`` tells whether the ids decode to the text."""

    def encode(chunk: Chunk, own: Codec) -> list[pa.Array]:
        ids, counts = own.encode(chunk)
        same = [t == chunk.text(i) for i, t in enumerate(own.decode(ids, counts))]
        offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
        return [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), pa.array(same, pa.bool_())]

    return each_chunk(docs, path, id_col, text_col, "n_tokens long, ids array<int>, restored boolean", encode)


def rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens has each document, and do its ids decode to its text?"""
    return token_digests(read_table(spark, data_dir, "documents"), rank_file())
