"""Incremental extraction: source rows changed since the stored cursor.

For each configured table: old = stored cursor (or the floor); new = the
greatest watermark in the source (or the floor); the rows with
old < watermark <= new are counted first, and only a non-empty range is
copied. The copy lands as one bronze file set named for ``new``; the cursor
advances to ``new`` only after that write. NULL watermarks are never
extracted; rows that land at or below an already stored cursor are missed by
design of cursor extraction.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import as_watermark_ts
from encore.session import new_work_dir
from encore.sources.bronze import extract_dir, land_extract
from encore.sources.cursors import CursorStore, seed_cursors
from encore.sources.landing import read_table
from encore.tables import CURSOR_FLOOR

REPORT_SCHEMA = (
    "table_name string, old_watermark timestamp_ntz, new_watermark timestamp_ntz, rows_read bigint, cursor_after timestamp_ntz"
)


@dataclass
class ExtractResult:
    table: str
    old: datetime
    new: datetime
    rows_read: int
    path: str | None
    rows_landed: int = 0
    error: Exception | None = None

    @property
    def cursor_after(self) -> datetime:
        return self.new if self.rows_read > 0 and self.error is None else self.old

    @property
    def status(self) -> str:
        if self.error is not None:
            return "failed"
        return "done" if self.rows_read else "empty"


def _floor() -> datetime:
    return datetime.fromisoformat(CURSOR_FLOOR)


def land_increment(source: DataFrame, table: str, watermark_column: str, old: datetime, bronze_root: str) -> ExtractResult:
    """Land one table's rows above the cursor ``old`` in bronze; the cursor stays as it is."""
    wm = as_watermark_ts(watermark_column, dict(source.dtypes)[watermark_column] == "date")
    # One scan finds the new cursor and whether anything lies above the old one.
    new, rows = source.agg(F.max(wm), F.count_if(wm > F.lit(old))).first()
    new = new or _floor()
    if rows == 0:
        return ExtractResult(table, old, new, 0, None)
    path, written = land_extract(source.where((wm > F.lit(old)) & (wm <= F.lit(new))), bronze_root, table, new)
    if written and path != extract_dir(bronze_root, table, new):
        # Part of the range had landed before.
        return ExtractResult(table, old, new, rows, path, source.sparkSession.read.parquet(path).count())
    return ExtractResult(table, old, new, rows, path, rows if written else 0)


def extract_increment(
    source: DataFrame,
    schema: str,
    table: str,
    watermark_column: str,
    cursors: CursorStore,
    bronze_root: str,
) -> ExtractResult:
    """Extract one table's changed rows into bronze and advance its cursor."""
    result = land_increment(source, table, watermark_column, cursors.get(schema, table) or _floor(), bronze_root)
    if result.rows_read:
        cursors.advance(schema, table, result.new)
    return result


def extract_side_by_side(sources: dict[str, DataFrame], specs: DataFrame, cursors: CursorStore, bronze_root: str) -> list[ExtractResult]:
    """Extract all tables of ``specs`` at the same time, each with its own outcome.

    A table's cursor advances as soon as its rows have landed. A table that fails
    reports its ``error`` and keeps its cursor, so the next run takes the range
    again: it writes an unfinished file anew and a finished one not at all.
    """
    entries = specs.orderBy("load_order").select("schema_name", "table_name", "watermark_column").collect()
    known = {(r.schema_name, r.table_name): r.watermark for r in cursors.read().collect()}
    results: dict[str, ExtractResult] = {}
    with ThreadPoolExecutor(max_workers=max(1, len(entries))) as pool:
        jobs = {}
        for schema, table, column in entries:
            old = known.get((schema, table)) or _floor()
            jobs[pool.submit(land_increment, sources[table], table, column, old, bronze_root)] = (schema, table, old)
        # Cursors are stored here, one at a time, while other tables are still landing.
        for job in as_completed(jobs):
            schema, table, old = jobs[job]
            result = ExtractResult(table, old, old, 0, None)
            try:
                result = job.result()
                if result.rows_read:
                    cursors.advance(schema, table, result.new)
            except Exception as error:  # reported with its table, so that the others go on
                result.error = error
            results[table] = result
    return [results[table] for _, table, _ in entries]


def prepare_cursors(spark: SparkSession, data_dir: str, work: str) -> tuple[DataFrame, CursorStore]:
    """The load configuration, and its seeded cursors stored below ``work``."""
    specs = read_table(spark, data_dir, "source_specs")
    stored = read_table(spark, data_dir, "extract_cursors")
    store = CursorStore(spark, f"{work}/cursors")
    store.write(seed_cursors(specs, stored, reset=False))
    return specs, store


def seed_extract_cursors(spark: SparkSession, data_dir: str, reset: bool = False) -> DataFrame:
    """Seed every configured table's cursor, keeping stored ones unless ``reset``."""
    specs = read_table(spark, data_dir, "source_specs")
    stored = read_table(spark, data_dir, "extract_cursors")
    store = CursorStore(spark, f"{new_work_dir(spark, 'cursors')}/cursors")
    store.write(seed_cursors(specs, stored, reset=reset))
    return store.read()


def extract_table_increment(spark: SparkSession, data_dir: str, table: str = "plays") -> DataFrame:
    """Extract one table's rows above its cursor into bronze; returns the landed rows."""
    work = new_work_dir(spark, f"extract-{table}")
    specs, store = prepare_cursors(spark, data_dir, work)
    spec = specs.where(F.col("table_name") == table).select("schema_name", "watermark_column").collect()[0]
    source = read_table(spark, data_dir, table)
    result = extract_increment(source, spec[0], table, spec[1], store, f"{work}/bronze")
    if result.path is None:
        return source.limit(0)
    return spark.read.parquet(result.path)


def extract_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction for every configured table, side by side."""
    work = new_work_dir(spark, "extract-all")
    specs, store = prepare_cursors(spark, data_dir, work)
    sources = {r.table_name: read_table(spark, data_dir, r.table_name) for r in specs.select("table_name").collect()}
    results = extract_side_by_side(sources, specs, store, f"{work}/bronze")
    failed = [r for r in results if r.error is not None]
    if failed:
        raise RuntimeError(f"extraction failed for {', '.join(r.table for r in failed)}") from failed[0].error
    return spark.createDataFrame([(r.table, r.old, r.new, r.rows_read, r.cursor_after) for r in results], REPORT_SCHEMA)


# DuckDB statements of the cursor and extraction jobs, used by the tests.
SEED_EXTRACT_CURSORS_SQL = """
WITH s AS (SELECT DISTINCT schema_name, table_name, TRY_CAST(trim(replace(watermark_value, 'T', ' ')) AS TIMESTAMP) AS watermark
           FROM extract_cursors),
c AS (SELECT DISTINCT schema_name, table_name FROM source_specs)
SELECT coalesce(s.schema_name, c.schema_name) AS schema_name, coalesce(s.table_name, c.table_name) AS table_name,
       CASE WHEN c.table_name IS NULL THEN s.watermark ELSE coalesce(s.watermark, TIMESTAMP '1900-01-01 00:00:00') END AS watermark
FROM s FULL OUTER JOIN c ON s.schema_name = c.schema_name AND s.table_name = c.table_name
"""


def _range_sql(name: str, wm: str) -> str:
    return (
        f"SELECT '{name}' AS table_name, o.old AS old_watermark, coalesce(max({wm}), TIMESTAMP '1900-01-01 00:00:00') AS new_watermark, "
        f"count(*) FILTER (WHERE {wm} > o.old AND {wm} <= (SELECT max({wm}) FROM {name})) AS rows_read "
        f"FROM {name}, (SELECT coalesce((SELECT watermark FROM ({SEED_EXTRACT_CURSORS_SQL}) "
        f"WHERE schema_name = 'src' AND table_name = '{name}'), TIMESTAMP '1900-01-01 00:00:00') AS old) o GROUP BY o.old"
    )


EXTRACT_ALL_TABLES_SQL = (
    "SELECT table_name, old_watermark, new_watermark, rows_read, "
    "CASE WHEN rows_read > 0 THEN new_watermark ELSE old_watermark END AS cursor_after FROM ("
    + "\nUNION ALL\n".join(
        _range_sql(n, w)
        for n, w in [("listeners", "updated_at"), ("artists", "updated_at"), ("tracks", "updated_at"),
                     ("calendar_days", "CAST(date AS TIMESTAMP)"), ("plays", "stream_timestamp")]
    )
    + ")"
)

EXTRACT_TABLE_INCREMENT_SQL = f"""
SELECT * FROM plays
WHERE stream_timestamp > coalesce((SELECT watermark FROM ({SEED_EXTRACT_CURSORS_SQL}) WHERE schema_name = 'src' AND table_name = 'plays'),
                                  TIMESTAMP '1900-01-01 00:00:00')
  AND stream_timestamp <= (SELECT max(stream_timestamp) FROM plays)
"""
