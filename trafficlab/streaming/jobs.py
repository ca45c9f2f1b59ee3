"""Structured Streaming versions of the traffic, text and click reports.

Every job reads its input as a stream of Parquet files with a declared schema,
keeps its progress and state in a checkpoint folder, and writes to a result
folder.  Run with ``available_now=True`` a job processes what has arrived and
stops; started again with the same checkpoint it resumes where it stopped:
the source offsets and the aggregation state are restored from the
checkpoint, so no input row is lost or counted twice.

Result tables are published in one of two ways:

* append-only results (joined clicks, closed sessions) use the
  Parquet file sink, whose commit log makes each micro-batch's files visible
  exactly once;
* running counts run in update mode: each batch writes only the keys it
  changed, to a folder named by the batch id, and readers take each key's row
  from its latest batch (``read_latest``).  A trigger costs what the new data
  touches, not the size of the whole result; now and then a batch writes all
  keys, so that readers need not go back further;
* rankings, which must be recomputed from all counts, run in complete mode, and
  each batch writes the new ranking whole (``read_newest``).

A batch that is run again after a failure writes the same folder again.

State lives in the RocksDB state store (set by ``session.build_session``),
which keeps it on local disk and checkpoints it incrementally, so large
key spaces (words, pages) do not need executor memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trafficlab.functions.text import single_space_tokens
from trafficlab.functions.users import is_identified
from trafficlab.operators import ingest, traffic
from trafficlab.operators.sessions import SESSION_GAP_MS
from trafficlab.operators.ranking import top_n_per_group
from trafficlab.session import is_directory
from trafficlab.sources.landing import parse_feed
from trafficlab.sources.tables import LANDING_LINES, SCHEMAS, table_path


def table_stream(spark: SparkSession, source: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name``.

    ``source`` is a data folder holding ``<name>.parquet``: either a folder of
    part files that keeps receiving new files, or a single file, in which case
    the data folder is watched for files of that name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(source, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# --- ingestion of landed lines -------------------------------------------------------

@dataclass
class IngestPaths:
    table: str
    quarantine: str
    checkpoint: str


def ingest_landed_feed(lines: DataFrame, feed: str, paths: IngestPaths,
                       available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Parse landed lines of ``feed``; append valid rows and quarantine the rest.

    Each batch is compared with the lines already stored for the same file
    dates, so a line is stored once however often and however late its file
    arrives, and the stream keeps no state of its own.  A batch that is run
    again after a failure appends only what is missing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ingest.append_landed(batch.sparkSession, batch, feed, paths.table, paths.quarantine)
        batch.unpersist()

    return _run(_start(lines.writeStream.foreachBatch(write), paths.checkpoint, available_now), wait)


def read_ingested(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """The appended rows of ``feed``; no rows if nothing valid has arrived."""
    rows = parse_feed(spark.createDataFrame([], LANDING_LINES), feed)[0]
    return spark.read.schema(rows.schema).parquet(root).select(*rows.columns)


# --- running aggregates ----------------------------------------------------------------

def publish_complete(result: DataFrame, root: str, checkpoint: str, transform=None,
                     available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Run aggregate ``result`` in complete mode; each batch writes it whole to a folder of its own."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (transform(batch) if transform else batch).write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    writer = result.writeStream.outputMode("complete").foreachBatch(write)
    return _run(_start(writer, checkpoint, available_now), wait)


def read_newest(spark: SparkSession, root: str) -> DataFrame:
    """The result as the latest batch has written it."""
    results = spark.read.parquet(root)
    newest = results.agg(F.max("batch")).first()[0]
    return results.where(F.col("batch") == F.lit(newest)).drop("batch")


def publish_updates(result: DataFrame, root: str, checkpoint: str, keys: list[str], whole_every: int = 100,
                    available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Run aggregate ``result`` in update mode; each batch writes only the rows that it changed.

    Every ``whole_every`` batches the current row of every key is written too.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/whole=0/batch={batch_id}")
        if (batch_id + 1) % whole_every == 0:
            (read_latest(batch.sparkSession, root, keys).write.mode("overwrite")
             .parquet(f"{root}/whole=1/batch={batch_id}"))

    writer = result.writeStream.outputMode("update").foreachBatch(write)
    return _run(_start(writer, checkpoint, available_now), wait)


def read_latest(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The current row of every key: the one from the latest batch that changed it."""
    written = spark.read.parquet(root)
    columns = [c for c in written.columns if c not in ("whole", "batch")]
    start = written.where("whole = 1").agg(F.max("batch")).first()[0]
    if start is not None:
        written = written.where(F.when(F.col("whole") == 1, F.col("batch") == start).otherwise(F.col("batch") > start))
    latest = F.max_by(F.struct(*columns), "batch").alias("_latest")
    return written.groupBy(*keys).agg(latest).select("_latest.*")


def site_pv_stream(access: DataFrame) -> DataFrame:
    return traffic.site_pv(access)


def site_uv_stream(access: DataFrame) -> DataFrame:
    """Exact distinct addresses per site: distinct (site, ip) pairs kept as state, then counted.

    An exact count must know every pair that it has seen, so the state grows
    with the number of pairs for as long as the stream runs.
    """
    return (access.select("site", "ip").dropDuplicates(["site", "ip"])
                  .groupBy("site").agg(F.count(F.lit(1)).alias("uv")))


def page_uv_stream(user_log: DataFrame) -> DataFrame:
    """Exact identified visitors per page over a stream; the state keeps every (page, visitor) pair."""
    return (user_log.where(is_identified("user_id")).select("page_id", "user_id")
                    .dropDuplicates(["page_id", "user_id"])
                    .groupBy("page_id").agg(F.count(F.lit(1)).alias("uv")))


def word_count_stream(lines: DataFrame) -> DataFrame:
    return (lines.select(F.explode(single_space_tokens("value")).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def region_visits_stream(access: DataFrame) -> DataFrame:
    return traffic.site_region_visits(access.where(F.col("region").isNotNull()))


def rank_regions(counts: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` regions per site from a (site, region, visits) snapshot."""
    order = [F.col("visits").desc(), F.col("region").asc()]
    return top_n_per_group(counts, "site", order, n).select("site", "rank", "region", "visits")


# --- append-only results ----------------------------------------------------------------

def click_categories_stream(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stream-static inner join of clicks with categorised catalog rows.

    The catalog is a dimension; Spark broadcasts it when its size is under the
    broadcast threshold and otherwise shuffles it once per micro-batch.
    """
    dim = catalog.where(F.col("cid").isNotNull()).select("ppid", "cid")
    return clicks.join(dim, F.col("pid") == F.col("ppid"), "inner").select("uid", "pid", "ppid", "cid")


def windowed_site_pv_stream(access: DataFrame, window: str = "10 minutes",
                            watermark: str = "1 hour") -> DataFrame:
    """Views per site in event-time windows; rows later than the watermark are dropped.

    In update mode a window is published as soon as it has rows, and again when it changes.
    """
    timed = access.select("site", F.timestamp_millis("ts_ms").alias("ts"))
    counts = (timed.withWatermark("ts", watermark)
                   .groupBy(F.window("ts", window), "site")
                   .agg(F.count(F.lit(1)).alias("pv")))
    return counts.select("site", F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "pv")


def sessions_stream(access: DataFrame, gap_ms: int = SESSION_GAP_MS, watermark: str = "1 hour") -> DataFrame:
    """Visit sessions of identified users, each emitted once it is closed.

    A session is closed when the watermark passes its last request plus the
    gap (append mode), so a session is never reported twice or cut short by a
    micro-batch boundary.  ``session_window`` joins requests closer than its
    gap; one more millisecond keeps a pause of exactly ``gap_ms`` inside the
    session, as in ``operators.sessions``.
    """
    timed = (access.where(F.col("user_id").isNotNull())
                   .select("site", "user_id", "ts_ms", F.timestamp_millis("ts_ms").alias("ts")))
    closed = (timed.withWatermark("ts", watermark)
                   .groupBy("site", "user_id", F.session_window("ts", f"{int(gap_ms) + 1} milliseconds"))
                   .agg(F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"),
                        F.count(F.lit(1)).alias("requests")))
    return closed.select("site", "user_id", "first_ms", "last_ms", "requests")


def append_to_files(result: DataFrame, path: str, checkpoint: str,
                    available_now: bool = True, wait: bool = True) -> StreamingQuery:
    writer = result.writeStream.outputMode("append").format("parquet").option("path", path)
    return _run(_start(writer, checkpoint, available_now), wait)
