"""Clickstream jobs over the ``traffic_log`` broker log, run as bounded replays.

Each job streams what the log holds into its tables and stops; the result is read
back from there.  Passing ``run`` names the run, which then resumes from its
checkpoint.  Every job takes another stream of the log's columns as ``log``, such
as a Kafka topic read by ``read_broker_stream``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.store import TableStore
from strata.sources.tables import read_table, table_path
from strata.streaming.sinks import LandingTable, SessionTable, WindowTable
from strata.streaming.traffic import (DISORDER, PARSED_COLUMNS, batch_partition_writer, disjoint_ranges, geo_enrich,
                                      merged_sessions, parse_records, parsed_events, read_log_stream,
                                      rejected_records, run_stream, session_stats, sessions_bucketed,
                                      to_json_records, window_counts)


class StreamRun:
    """Folders and input of one run of a streaming job."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str, run: str | None = None,
                 log: DataFrame | None = None):
        store = TableStore.for_source(spark, data_dir)
        self.spark = spark
        self.root = store.path(f"streams/{job}/{run or uuid.uuid4().hex}")
        self.checkpoint = f"{self.root}/checkpoint"
        self.resumable = run is not None
        # One file or a folder of files; only as a pattern may a stream's path be a file.
        self.log = log if log is not None else read_log_stream(spark, table_path(data_dir, "traffic_log") + "*")

    def sink(self, name: str = "sink") -> str:
        return f"{self.root}/{name}"

    def each_batch(self, write: Callable[[DataFrame, int], None]) -> None:
        """Pass what the log holds to ``write``, a micro-batch at a time."""
        run_stream(self.log, self.checkpoint, foreach_batch=write).awaitTermination()


def parse_traffic_stream(spark: SparkSession, data_dir: str, run: str | None = None,
                         log: DataFrame | None = None) -> DataFrame:
    """Parse the broker stream into typed events; bad records go to a quarantine sink."""
    job = StreamRun(spark, data_dir, "parse_traffic_stream", run, log)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_partition_writer(job.sink("parsed"))(parsed_events(batch), batch_id)
        batch_partition_writer(job.sink("quarantine"))(rejected_records(batch), batch_id)

    job.each_batch(write)
    return spark.read.parquet(job.sink("parsed")).select(*PARSED_COLUMNS)


def traffic_landing_daily(spark: SparkSession, data_dir: str, run: str | None = None,
                          log: DataFrame | None = None) -> DataFrame:
    """Land the stream in a table by UTC event date, each delivered event once.

    A value delivered again, however late, changes nothing but the offset, which
    is the smallest it came with.  Bad records go to a quarantine sink.
    """
    job = StreamRun(spark, data_dir, "traffic_landing_daily", run, log)
    landed = LandingTable(spark, job.sink("landed"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_partition_writer(job.sink("quarantine"))(rejected_records(batch), batch_id)
        landed.land(parse_records(batch).where("_bad IS NULL"), batch_id)

    job.each_batch(write)
    return landed.events()


def _windowed(spark, data_dir, job_name, keys, run, log) -> DataFrame:
    job = StreamRun(spark, data_dir, job_name, run, log)
    table = WindowTable(spark, job.sink(), keys)
    job.each_batch(lambda batch, batch_id: table.add(parsed_events(batch), batch_id))
    # A named run goes on later, so what is still open stays open.
    if not job.resumable:
        table.close_all()
    return table.counts()


def host_hits_5min(spark: SparkSession, data_dir: str, run: str | None = None,
                   log: DataFrame | None = None) -> DataFrame:
    """Hits per 5-minute event-time window and host; a window closes 15 seconds after its
    end and is corrected by rows that come later."""
    return _windowed(spark, data_dir, "host_hits_5min", ["host"], run, log)


def host_referrer_hits_5min(spark: SparkSession, data_dir: str, run: str | None = None,
                            log: DataFrame | None = None) -> DataFrame:
    """Hits per 5-minute window, host and referrer."""
    return _windowed(spark, data_dir, "host_referrer_hits_5min", ["host", "referrer"], run, log)


def ip_host_sessions(spark: SparkSession, data_dir: str, run: str | None = None,
                     log: DataFrame | None = None) -> DataFrame:
    """Sessions per (ip, host) with a 5-minute inactivity gap, merged from the batches' summaries."""
    job = StreamRun(spark, data_dir, "ip_host_sessions", run, log)
    table = SessionTable(spark, job.sink(), ["ip", "host"])
    job.each_batch(lambda batch, batch_id: table.add(parsed_events(batch), batch_id))
    found = merged_sessions(table.buckets(), ["ip", "host"])
    if job.resumable:   # the last sessions may still go on
        latest = table.buckets().agg(F.max("last")).first()[0]
        found = found.where(F.col("session_end") <= F.lit(latest) - F.expr(f"INTERVAL {DISORDER}"))
    return found


def session_stats_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean events per session for each host."""
    return session_stats(ip_host_sessions(spark, data_dir), "host")


def ip_host_sessions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same sessions over the whole log in batch, merged from 5-minute buckets
    so a crawler IP does not gather all its events in one task."""
    return sessions_bucketed(parsed_log(spark, data_dir), ["ip", "host"])


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same parsing applied to the log in batch."""
    return parsed_events(read_table(spark, data_dir, "traffic_log"))


def known_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location ranges without overlaps, kept as a table that streams can join."""
    store = TableStore.for_source(spark, data_dir)
    store.write(disjoint_ranges(read_table(spark, data_dir, "ip_ranges")), "ip_places")
    return store.read("ip_places")


def traffic_geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events with country, state and city of their IP as JSON ``geodata``."""
    return geo_enrich(parsed_log(spark, data_dir), known_places(spark, data_dir))


PROCESSED_COLUMNS = ["record_offset", "ip", "event_timestamp", "referrer", "host", "url",
                     "geodata"]


def process_traffic_stream(spark: SparkSession, data_dir: str, run: str | None = None,
                           log: DataFrame | None = None, processing_time: str | None = None
                           ) -> DataFrame:
    """The enrichment job: parse, add location, append to ``processed_events``.

    The file sink commits each batch exactly once, so stopping and resuming
    from the checkpoint neither loses nor repeats records.  Live, pass
    ``processing_time="10 seconds"``; the job then runs until it is stopped.
    """
    job = StreamRun(spark, data_dir, "process_traffic_stream", run, log)
    sink = job.sink("processed_events")
    enriched = geo_enrich(parsed_events(job.log), known_places(spark, data_dir)).select(*PROCESSED_COLUMNS)
    run_stream(enriched, job.checkpoint, sink=sink, processing_time=processing_time).awaitTermination()
    return spark.read.parquet(sink).select(*PROCESSED_COLUMNS)


def traffic_to_json_topic(spark: SparkSession, data_dir: str, kafka: dict | None = None,
                          run: str | None = None, log: DataFrame | None = None) -> DataFrame:
    """Republish parsed events as JSON values keyed by offset.

    With ``kafka`` options (bootstrap servers, topic, security settings) the
    records go to a Kafka topic; otherwise to a folder of the run.
    """
    job = StreamRun(spark, data_dir, "traffic_to_json_topic", run, log)
    records = to_json_records(parsed_events(job.log))
    if kafka:
        out = records.select(F.col("record_offset").cast("string").alias("key"), "value")
        (out.writeStream.format("kafka").options(**kafka).option("checkpointLocation", job.checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
        return spark.createDataFrame([], "record_offset bigint, value string")
    run_stream(records, job.checkpoint, sink=job.sink("topic")).awaitTermination()
    return spark.read.parquet(job.sink("topic")).select("record_offset", "value")


def stream_batch_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed host counts from the stream beside the same counts in batch."""
    streamed = host_hits_5min(spark, data_dir).alias("s")
    batch = window_counts(parsed_log(spark, data_dir), ["host"]).alias("b")
    cond = ((F.col("s.window_start") == F.col("b.window_start"))
            & F.col("s.host").eqNullSafe(F.col("b.host")))
    joined = streamed.join(batch, cond, "full")
    return joined.select(
        F.coalesce("s.window_start", "b.window_start").alias("window_start"),
        F.when(F.col("s.window_start").isNotNull(), F.col("s.host"))
        .otherwise(F.col("b.host")).alias("host"),
        F.coalesce("s.num_hits", F.lit(0)).alias("stream_hits"),
        F.coalesce("b.num_hits", F.lit(0)).alias("batch_hits"))
