"""Silver layer jobs: landed rows to cleaned current-state tables.

``silver_frame`` is the batch form of one silver run over a set of landed
rows. ``SilverStream`` is the production form: a Structured Streaming query
over the bronze folder, triggered with ``availableNow`` so each run drains
the files not yet seen, and a ``foreachBatch`` merge into a snapshot table.
Snapshot version n+1 is always written from version n for micro-batch n, so
a re-executed batch rewrites the same version and stays idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from encore.operators.conform import HASH, INGESTED_AT, choose_per_key, compare_columns, conform, silver_columns, with_artists
from encore.operators.keys import together
from encore.operators.merge import merge_upsert, replace_rows, upsert_in_order
from encore.plans.common import silver_sql
from encore.sources.bronze import land_extract
from encore.sources.drift import widened_to
from encore.sources.landing import read_table
from encore.sources.store import SnapshotTable, write_table
from encore.session import new_work_dir
from encore.tables import ARTISTS, CALENDAR_DAYS, EXTRACTED_AT, LISTENERS, PLAYS, TRACKS, TableSpec

# In the change log, when the key's next change of the same batch replaces a row.
REPLACED_AT = "replaced_at"
DEFAULT_RUN_TS = "2026-01-02 00:00:00"


def silver_frame(landed: DataFrame, spec: TableSpec, run_ts: str = DEFAULT_RUN_TS, track_artists: DataFrame | None = None) -> DataFrame:
    """One silver run over ``landed`` into an empty table, with clock ``run_ts``.

    Keyed tables keep one row per key; the calendar appends every row.
    """
    conformed = conform(landed, spec, track_artists)
    if spec.keeps_history:
        conformed = choose_per_key(conformed, spec, per_extract=False)
    clock = F.lit(run_ts).cast("timestamp")
    return conformed.drop(EXTRACTED_AT).withColumn(INGESTED_AT, clock).select(*silver_columns(spec), HASH, INGESTED_AT)


def silver_schema(spark: SparkSession, landed_schema: StructType, spec: TableSpec) -> StructType:
    fields = {f.name: f for f in landed_schema.fields}
    out = []
    for c in silver_columns(spec):
        if c == "durationFlag":
            out.append(StructField(c, StringType(), True))
        elif spec.name == "plays" and c == "artist_id":
            out.append(StructField(c, fields.get("track_id").dataType, True))
        elif c in fields:
            out.append(fields[c])
    # Columns that the source has added follow those of the table.
    out += [f for f in landed_schema if f.name not in (*silver_columns(spec), EXTRACTED_AT)]
    return StructType(out + [StructField(HASH, StringType(), True), StructField(INGESTED_AT, TimestampType(), True)])


class SilverStream:
    """The silver load of one table as a checkpointed file stream.

    ``clock``: a fixed run clock (one run = one clock), or None to stamp each
    extract with its own ``extracted_at`` (several pending extracts applied in
    order, as if each had its own run). Changed rows of every batch are kept
    in a change log that the history step consumes.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, bronze_root: str, silver_root: str):
        self.spark = spark
        self.spec = spec
        self.bronze_dir = f"{bronze_root.rstrip('/')}/{spec.name}"
        self.table = SnapshotTable(spark, f"{silver_root.rstrip('/')}/{spec.name}")
        self.changes_dir = f"{silver_root.rstrip('/')}/_changes/{spec.name}"
        self.checkpoint = f"{silver_root.rstrip('/')}/_checkpoints/{spec.name}"

    def run(self, clock: str | None, track_artists: DataFrame | None = None, track_intervals: DataFrame | None = None) -> int:
        """Drain the unseen bronze files; returns the number of changed rows.

        For plays, ``track_artists`` gives one artist per track (one-clock
        runs) and ``track_intervals`` the track's artist per validity
        interval (per-extract runs: a play takes the artist in force at its
        extract)."""
        spark, spec = self.spark, self.spec
        # The schema is taken from the landed files on every run, so a column
        # that appears in later files widens the stream.
        landed_schema = self._landed_schema()
        schema = silver_schema(spark, landed_schema, spec)
        self.table.create_if_absent(schema)
        changed = [0]

        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            state = self.table.read(batch_id) if batch_id in self.table.versions() else self.table.read()
            state = widened_to(state, schema)
            landed_rows = batch.count()
            if spec.name == "plays" and track_intervals is not None:
                from encore.operators.asof import join_intervals

                batch = join_intervals(batch, track_intervals, "track_id", EXTRACTED_AT, "_from", "_to", ["artist_id"])
            elif spec.name == "plays" and track_artists is not None and "artist_id" not in batch.columns:
                batch = with_artists(batch, track_artists)
            log = f"{self.changes_dir}/batch={batch_id:08d}"
            if spec.keeps_history:
                # Rows meet by key before they are hashed: the hash is longer than all other columns.
                batch = together(batch, spec.keys, landed_rows)
            conformed = conform(batch, spec, track_artists)
            if not spec.keeps_history:
                ts = F.lit(clock).cast("timestamp") if clock else F.col(EXTRACTED_AT).cast("timestamp")
                rows = conformed.withColumn(INGESTED_AT, ts).drop(EXTRACTED_AT).select(*schema.fieldNames())
                new_state, changes = state.unionByName(rows), rows
            elif clock:
                chosen = choose_per_key(conformed, spec, per_extract=False).drop(EXTRACTED_AT)
                new_state = merge_upsert(state, chosen, list(spec.keys), compare_columns(spec, schema.fieldNames()), F.lit(clock).cast("timestamp"))
                # Write the snapshot first; the rows this run stamped are read back from it.
                write_table(new_state, self.table.version_path(batch_id + 1))
                new_state = self.spark.read.parquet(self.table.version_path(batch_id + 1))
                changes = new_state.where(F.col(INGESTED_AT) == F.lit(clock).cast("timestamp"))
            else:
                chosen = choose_per_key(conformed, spec, per_extract=True)
                chosen = chosen.withColumn(INGESTED_AT, F.col(EXTRACTED_AT).cast("timestamp")).drop(EXTRACTED_AT)
                _, changes = upsert_in_order(state, chosen.select(*schema.fieldNames()), list(spec.keys), compare_columns(spec, schema.fieldNames()))
                # The new state holds each key's last change; taking it from the written log applies the extracts only once.
                replaced = F.lead(INGESTED_AT).over(Window.partitionBy(*spec.keys).orderBy(INGESTED_AT))
                write_table(changes.withColumn(REPLACED_AT, replaced), log)
                last = self.spark.read.parquet(log).where(F.col(REPLACED_AT).isNull()).drop(REPLACED_AT)
                new_state = replace_rows(state, last, list(spec.keys))
            if clock or not spec.keeps_history:
                write_table(changes, log)
            if not (clock and spec.keeps_history):
                write_table(new_state, self.table.version_path(batch_id + 1))
            changed[0] += self.spark.read.parquet(log).count()

        self._drain(landed_schema, merge_batch)
        return changed[0]

    def _landed_schema(self) -> StructType:
        return self.spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(self.bronze_dir).schema

    def _drain(self, landed_schema: StructType, merge: Callable[[DataFrame, int], None]) -> None:
        """Give the files that the checkpoint doesn't know yet to ``merge``, once."""
        stream = self.spark.readStream.schema(landed_schema).option("recursiveFileLookup", "true").parquet(self.bronze_dir)
        q = (
            stream.writeStream.foreachBatch(merge)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def adopt(self, state: DataFrame, changes: DataFrame) -> None:
        """Start from a table and change log that already cover all landed files; later runs read only newer ones."""

        def store(_: DataFrame, batch_id: int) -> None:
            write_table(changes, f"{self.changes_dir}/batch={batch_id:08d}")
            write_table(state, self.table.version_path(batch_id + 1))

        self._drain(self._landed_schema(), store)

    def read(self) -> DataFrame:
        return self.table.read()

    def changes(self) -> DataFrame | None:
        from encore.sources.store import list_children

        if not list_children(self.spark, self.changes_dir):
            return None
        return self.spark.read.option("mergeSchema", "true").parquet(self.changes_dir).drop("batch", REPLACED_AT)


def _land_all(spark: SparkSession, landed: DataFrame, bronze_root: str, table: str, stamp: datetime) -> None:
    land_extract(landed, bronze_root, table, stamp)


def _max_extract(df: DataFrame) -> datetime:
    return df.agg(F.max(EXTRACTED_AT)).collect()[0][0]


def run_silver_job(spark: SparkSession, data_dir: str, spec: TableSpec, run_ts: str = DEFAULT_RUN_TS, work_dir: str | None = None) -> DataFrame:
    """Land every landed row of a table into bronze and stream it into silver
    with one run clock. Plays first load the silver tracks of the same run."""
    work = work_dir or new_work_dir(spark, f"silver-{spec.name}")
    bronze, silver = f"{work}/bronze", f"{work}/silver"
    track_artists = None
    if spec.name == "plays":
        tracks = run_silver_job(spark, data_dir, TRACKS, run_ts, work)
        track_artists = tracks.select("track_id", "artist_id")
    landed = read_table(spark, data_dir, spec.name)
    _land_all(spark, landed, bronze, spec.name, _max_extract(landed))
    stream = SilverStream(spark, spec, bronze, silver)
    stream.run(run_ts, track_artists)
    return stream.read()


def silver_listeners(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Current-state listeners: names upper-cased, hashed, one row per user_id."""
    return run_silver_job(spark, data_dir, LISTENERS, run_ts)


def silver_artists(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Current-state artists: names upper-cased, hashed, one row per artist_id."""
    return run_silver_job(spark, data_dir, ARTISTS, run_ts)


def silver_tracks(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Current-state tracks: hyphens replaced, duration band added, hashed."""
    return run_silver_job(spark, data_dir, TRACKS, run_ts)


def silver_calendar_days(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Every landed calendar row appended with a hash; no merge, no history."""
    return run_silver_job(spark, data_dir, CALENDAR_DAYS, run_ts)


def silver_plays(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Current-state plays enriched with the artist of their silver track."""
    return run_silver_job(spark, data_dir, PLAYS, run_ts)


def silver_stream_restart(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2025-07-01 06:00:00",
    first_clock: str = "2025-07-01 07:00:00",
    second_clock: str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Run the listener silver stream on the files landed up to ``cutoff``,
    then land the rest and restart from the checkpoint: the second run reads
    only the new files and merges them into the first run's table."""
    work = new_work_dir(spark, "silver-restart")
    bronze, silver = f"{work}/bronze", f"{work}/silver"
    landed = read_table(spark, data_dir, "listeners")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    early, late = landed.where(F.col(EXTRACTED_AT) <= cut), landed.where(F.col(EXTRACTED_AT) > cut)
    stream = SilverStream(spark, LISTENERS, bronze, silver)
    if not early.isEmpty():
        _land_all(spark, early, bronze, "listeners", _max_extract(early))
        stream.run(first_clock)
    if not late.isEmpty():
        _land_all(spark, late, bronze, "listeners", _max_extract(late))
        stream.run(second_clock)
    return stream.read()


def change_classification(spark: SparkSession, data_dir: str, extract: str = "2025-07-01 06:00:00") -> DataFrame:
    """Label each key of one listener extract insert, update or unchanged
    against the silver state built from every earlier extract."""
    from encore.operators.merge import classify_changes
    from encore.plans.history import replay_silver

    landed = read_table(spark, data_dir, "listeners")
    e = F.lit(extract).cast("timestamp_ntz")
    state = replay_silver(landed.where(F.col(EXTRACTED_AT) < e), LISTENERS)
    batch = choose_per_key(conform(landed.where(F.col(EXTRACTED_AT) == e), LISTENERS), LISTENERS, per_extract=False)
    return classify_changes(state, batch.drop(EXTRACTED_AT), [LISTENERS.key], compare_columns(LISTENERS))



# DuckDB statements of the silver loads, used by the tests.
SILVER_LISTENERS_SQL = silver_sql("listeners")
SILVER_ARTISTS_SQL = silver_sql("artists")
SILVER_TRACKS_SQL = silver_sql("tracks")
SILVER_CALENDAR_DAYS_SQL = silver_sql("calendar_days")
SILVER_PLAYS_SQL = silver_sql("plays")


def _restart_sql() -> str:
    from encore.plans.common import _clean_select, _hashed, _order

    cols = silver_columns(LISTENERS)
    h = _hashed("listeners", _clean_select("listeners"))
    pick = f"QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {_order('listeners', False)}) = 1"
    cut = "TIMESTAMP '2025-07-01 06:00:00'"
    differs = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in cols if c != "user_id")
    take = f"(b.user_id IS NOT NULL AND (a.user_id IS NULL OR {differs}))"
    out = ", ".join(f"CASE WHEN {take} THEN b.{c} ELSE a.{c} END AS {c}" for c in cols + ["hash_diff"])
    return (
        f"WITH h AS ({h}), "
        f"a AS (SELECT * FROM h WHERE extracted_at <= {cut} {pick}), "
        f"b AS (SELECT * FROM h WHERE extracted_at > {cut} {pick}) "
        f"SELECT {out}, CASE WHEN {take} THEN TIMESTAMP '2026-01-02 00:00:00' ELSE TIMESTAMP '2025-07-01 07:00:00' END AS ingested_at "
        "FROM a FULL OUTER JOIN b ON a.user_id = b.user_id"
    )


SILVER_STREAM_RESTART_SQL = _restart_sql()


def _classification_sql(extract: str = "2025-07-01 06:00:00") -> str:
    from encore.plans.common import _clean_select, _hashed, _order, history_sql

    cols = [c for c in silver_columns(LISTENERS) if c != "user_id"]
    e = f"TIMESTAMP '{extract}'"
    differs = " OR ".join(f"b.{c} IS DISTINCT FROM s.{c}" for c in cols)
    h = _hashed("listeners", _clean_select("listeners"))
    return (
        f"WITH v AS ({history_sql('listeners')}), "
        f"s AS (SELECT * FROM v WHERE ingested_at < {e} QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ingested_at DESC) = 1), "
        f"b AS (SELECT * FROM ({h}) WHERE extracted_at = {e} "
        f"QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {_order('listeners', False)}) = 1) "
        f"SELECT b.user_id, CASE WHEN s.user_id IS NULL THEN 'insert' WHEN {differs} THEN 'update' ELSE 'unchanged' END AS change_type "
        "FROM b LEFT JOIN s ON b.user_id = s.user_id"
    )


CHANGE_CLASSIFICATION_SQL = _classification_sql()
