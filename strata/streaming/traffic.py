"""Clickstream from a message broker: parse, window, sessionize, enrich, sink.

The same transformations run on a streaming DataFrame (``readStream``) and
on a batch DataFrame of the same log, which is how the stream is checked
against batch.  Sinks are exactly-once: the file sink commits through its
metadata log, and the per-batch sink overwrites the batch's own partition,
so a replayed batch after a restart replaces rather than duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import utc_text
from strata.sources.schemas import TRAFFIC_LOG

# Fields of one broker record's JSON value, all read as text.
RECORD_FIELDS = ["url", "referrer", "user_agent", "host", "ip", "headers", "event_time"]
RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS])

# The only accepted event-time form: ISO-8601 UTC with milliseconds.
EVENT_TIME_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

PARSED_COLUMNS = ["record_offset", "url", "referrer", "user_agent", "host", "ip", "headers",
                  "event_timestamp"]

WINDOW, WINDOW_SECONDS = "5 minutes", 300
DISORDER, DISORDER_SECONDS = "15 seconds", 15
SESSION_GAP = "5 minutes"


def read_log_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """The broker log as a stream of the Parquet files in ``folder`` (optionally only
    those matching ``file_glob``), with the declared schema (no inference).
    """
    reader = spark.readStream.schema(TRAFFIC_LOG)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_broker_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A Kafka topic as a stream with the columns of the log.

    ``options`` name the servers, the topic and the security settings; they are
    passed on, never logged.  The session needs Spark's Kafka connector.
    """
    records = spark.readStream.format("kafka").options(**options).load()
    return records.select(F.col("offset").alias("record_offset"), F.col("partition").alias("topic_partition"),
                          F.col("timestamp").alias("ingest_time"), F.col("value").cast("string").alias("value"))


def parse_records(raw: DataFrame) -> DataFrame:
    """Parse each record's JSON value; adds ``event_timestamp`` and ``_bad`` (a reason)."""
    rec = F.from_json(F.col("value"), RECORD_SCHEMA, {"allowSingleQuotes": "false"})
    # The parser stops after the first value.  As the only and as the first of two
    # items of a list, a value counts right in both cases if nothing follows it.
    alone = ((F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1)
             & (F.json_array_length(F.concat(F.lit("["), "value", F.lit(",0]"))) == 2))
    text = rec["event_time"]
    well_formed = text.rlike(EVENT_TIME_FORM)
    ts = F.when(well_formed, F.try_to_timestamp(text, F.lit(EVENT_TIME_PATTERN)))
    bad = (F.when(F.col("value").isNull() | (F.trim(F.col("value")) == ""), "empty")
           .when(rec.isNull() | ~F.coalesce(alone, F.lit(False)), "not a JSON object")
           .when(text.isNull(), "no event_time")
           .when(ts.isNull(), "bad event_time"))
    return raw.select(
        "record_offset", "value",
        *[rec[f].alias(f) for f in RECORD_FIELDS if f != "event_time"],
        ts.alias("event_timestamp"), bad.alias("_bad"))


def parsed_events(raw: DataFrame) -> DataFrame:
    """Records that parse, with typed columns; redeliveries stay separate rows."""
    return parse_records(raw).where(F.col("_bad").isNull()).select(*PARSED_COLUMNS)


def rejected_records(raw: DataFrame) -> DataFrame:
    """Records that do not parse, with their offset, raw value and reason."""
    return parse_records(raw).where(F.col("_bad").isNotNull()).select(
        "record_offset", "value", F.col("_bad").alias("reason"))


def with_event_time(events: DataFrame, delay: str = DISORDER) -> DataFrame:
    """Tolerate ``delay`` of disorder: the watermark trails the largest event time."""
    return events.withWatermark("event_timestamp", delay)


def window_counts(events: DataFrame, keys: list[str], size: str = WINDOW,
                  counted: str = "host") -> DataFrame:
    """Hits per tumbling event-time window (aligned to the epoch) and keys.

    ``num_hits`` counts rows with a non-NULL ``counted`` column, so a NULL
    host group shows 0.
    """
    grouped = events.groupBy(F.window("event_timestamp", size).alias("w"), *keys)
    return grouped.agg(F.count(counted).alias("num_hits")).select(
        F.col("w.start").alias("window_start"), *keys, "num_hits")


def sessions(events: DataFrame, keys: list[str], gap: str = SESSION_GAP) -> DataFrame:
    """Sessions per key: a gap strictly longer than ``gap`` starts a new one.

    ``session_end`` is the last event plus the gap, as the session window
    closes then.
    """
    known = None
    for k in keys:
        cond = F.col(k).isNotNull()
        known = cond if known is None else known & cond
    grouped = events.where(known).groupBy(
        F.session_window("event_timestamp", gap).alias("s"), *keys)
    return grouped.agg(F.count(F.lit(1)).alias("num_events")).select(
        *keys, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
        "num_events")


def sessions_bucketed(events: DataFrame, keys: list[str], gap_minutes: int = 5) -> DataFrame:
    """The same sessions as :func:`sessions`, robust to a hot key.

    Events closer than the gap always share a session, so the events of each
    (keys, gap-long bucket) are first combined map-side into (first, last,
    count): a key with a third of all events still yields at most one row per
    bucket.
    """
    known = None
    for k in keys:
        cond = F.col(k).isNotNull()
        known = cond if known is None else known & cond
    buckets = (events.where(known)
               .groupBy(*keys, F.window("event_timestamp", f"{gap_minutes} minutes").alias("_b"))
               .agg(F.min("event_timestamp").alias("first"),
                    F.max("event_timestamp").alias("last"),
                    F.count(F.lit(1)).alias("num_events")))
    return merged_sessions(buckets, keys, gap_minutes)


def merged_sessions(buckets: DataFrame, keys: list[str], gap_minutes: int = 5) -> DataFrame:
    """Sessions from the first event, last event and number of events of each bucket.

    A session window whose gap for each bucket is its own span plus the gap
    merges buckets exactly as the events would merge.
    """
    micros = F.unix_micros("last") - F.unix_micros("first") + F.lit(gap_minutes * 60_000_000)
    span = F.make_interval(secs=(micros.cast("decimal(20,0)") / F.lit(1_000_000))
                           .cast("decimal(18,6)"))
    grouped = buckets.groupBy(*keys, F.session_window("first", span).alias("s"))
    return grouped.agg(F.sum("num_events").alias("num_events")).select(
        *keys, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
        "num_events")


def session_stats(sessions_df: DataFrame, by: str = "host") -> DataFrame:
    """Number of sessions and mean events per session for each ``by`` value."""
    return sessions_df.groupBy(by).agg(F.count(F.lit(1)).alias("num_sessions"),
                                       F.avg("num_events").alias("avg_events_per_session"))


def ipv4_to_long(ip: Column) -> Column:
    """Dotted IPv4 text to a number; NULL when the text is not four octets."""
    parts = F.split(ip, r"\.")
    octets = [F.try_element_at(parts, F.lit(i)).try_cast("bigint") for i in range(1, 5)]
    valid = (F.size(parts) == 4)
    for o in octets:
        valid = valid & o.between(0, 255)
    value = ((octets[0] * 16777216) + (octets[1] * 65536) + (octets[2] * 256) + octets[3])
    return F.when(valid, value)


BLOCK = 1 << 16  # addresses of a /16 block
PLACE = ["country_code", "region_name", "city_name"]


def disjoint_ranges(ranges: DataFrame) -> DataFrame:
    """The same places in ranges that don't overlap, cut at /16 blocks.

    ``ranges`` has ``ip_from`` and ``ip_to`` (both inclusive) and the place.
    Where ranges overlap, the narrowest holds.  All starts and ends within a
    block cut it into pieces, and each piece takes the narrowest range over it;
    a block has at most 65,536 pieces, however many ranges there are.
    """
    block = lambda at: F.floor(F.col(at) / BLOCK).cast("bigint")
    ranked = F.struct((F.col("ip_to") - F.col("ip_from")).alias("width"), "ip_from", *PLACE).alias("range")
    parts = (ranges.where("ip_from <= ip_to")
             .select(F.explode(F.sequence(block("ip_from"), block("ip_to"))).alias("block"), ranked, "ip_from", "ip_to")
             .select("block", "range", F.greatest("ip_from", F.col("block") * BLOCK).alias("low"),
                     F.least("ip_to", (F.col("block") + 1) * BLOCK - 1).alias("high")))
    edges = parts.select("block", F.explode(F.array("low", F.col("high") + 1)).alias("ip_from")).distinct()
    ahead = F.lead("ip_from").over(Window.partitionBy("block").orderBy("ip_from"))
    pieces = edges.withColumn("ip_to", ahead - 1).where("ip_to IS NOT NULL")
    return (pieces.join(parts, "block").where("ip_from BETWEEN low AND high")
            .groupBy("block", "ip_from", "ip_to").agg(F.min("range").alias("range"))
            .select("block", "ip_from", "ip_to", *[f"range.{name}" for name in PLACE]))


def geo_enrich(events: DataFrame, places: DataFrame, ip: str = "ip") -> DataFrame:
    """Add ``geodata``: JSON with country, state and city of the range holding the IP.

    ``places`` comes from :func:`disjoint_ranges`, so an event meets at most one
    range and the lookup is an equi-join on the /16 block.  No match gives
    ``{}``; a missing field ``""``.
    """
    number = ipv4_to_long(F.col(ip))
    keyed = events.withColumn("_ip", number).withColumn("_block", F.floor(number / BLOCK).cast("bigint"))
    joined = keyed.join(places, (keyed["_block"] == places["block"])
                        & keyed["_ip"].between(places["ip_from"], places["ip_to"]), "left")
    geo = F.when(F.col("ip_from").isNull(), F.lit("{}")).otherwise(F.to_json(F.struct(
        *[F.coalesce(column, F.lit("")).alias(name) for column, name in zip(PLACE, ("country", "state", "city"))])))
    return joined.select(*[keyed[name] for name in events.columns], geo.alias("geodata"))


def to_json_records(events: DataFrame) -> DataFrame:
    """One JSON value per event (nulls kept), keyed by offset, for an output topic."""
    value = F.to_json(F.struct(
        *[F.col(f) for f in ["url", "referrer", "user_agent", "host", "ip", "headers"]],
        utc_text("event_timestamp").alias("event_timestamp")), {"ignoreNullFields": "false"})
    return events.select("record_offset", value.alias("value"))


# --- running a stream -----------------------------------------------------------

def batch_partition_writer(path: str, fmt: str = "parquet"):
    """``foreachBatch`` function writing each micro-batch to its own ``batch_id``
    partition with overwrite, so a batch replayed after a failure replaces its
    earlier attempt instead of adding to it."""
    def write(df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .format(fmt).save(path))
    return write


def run_stream(df: DataFrame, checkpoint: str, sink: str | None = None,
               output_mode: str = "append", fmt: str = "parquet", foreach_batch=None,
               processing_time: str | None = None, name: str | None = None):
    """Start a query with its own checkpoint; by default process what is available
    now and stop (a bounded replay), else trigger every ``processing_time``."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", sink)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()
