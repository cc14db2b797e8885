"""Tables kept by streams that stay right when records come late, again or out of order.

Each micro-batch writes partitions of its own and reads only what other batches
wrote, so a batch replayed after a failure replaces its earlier attempt.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import utc_date
from strata.operators.layout import gathered
from strata.session import shared_dir
from strata.streaming.traffic import DISORDER_SECONDS, PARSED_COLUMNS, WINDOW, WINDOW_SECONDS, window_counts

PARSED_TYPES = ("record_offset bigint, url string, referrer string, user_agent string, host string, ip string, "
                "headers string, event_timestamp timestamp")


class StreamTable:
    """A Parquet table partitioned by a date and by the batch that wrote the rows."""

    def __init__(self, spark: SparkSession, path: str, columns: str, date: str):
        self.spark, self.path, self.date = spark, path, date
        self.schema = f"{columns}, {date} date, batch_id bigint"
        self._write(spark.createDataFrame([], self.schema), "append")

    def _write(self, rows: DataFrame, mode: str) -> None:
        (rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(self.date, "batch_id")
         .parquet(self.path))

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` in place of the partitions that they belong to."""
        self._write(gathered(rows, self.date), "overwrite")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


class LandingTable:
    """Parsed events by UTC event date, each delivered value once, with its smallest offset.

    A value holds its event time, so its copies belong to the same date however
    late they come.  A batch is therefore compared with the keys of the dates it
    touches, not with all of history.  If a copy with a smaller offset arrives
    after another one, the partition of that one is written anew.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StreamTable(spark, path, f"{PARSED_TYPES}, value_key binary", "event_date")

    def land(self, parsed: DataFrame, batch_id: int) -> None:
        """Add the events of one batch; ``parsed`` also has their ``value``."""
        key = F.unhex(F.sha2("value", 256)).alias("value_key")
        first = F.min_by(F.struct(*PARSED_COLUMNS), "record_offset").alias("event")
        arrived = (parsed.groupBy(key).agg(first).select("event.*", "value_key")
                   .withColumn("event_date", utc_date("event_timestamp")).persist())
        dates = [row[0] for row in arrived.select("event_date").distinct().collect()]
        stored = self.table.read().where(F.col("event_date").isin(dates) & (F.col("batch_id") != batch_id))
        known = stored.select("event_date", "value_key", F.col("record_offset").alias("known_offset"),
                              F.col("batch_id").alias("known_batch"))
        met = arrived.join(known, ["event_date", "value_key"], "left")
        self.table.replace(met.where("known_offset IS NULL").drop("known_offset", "known_batch")
                           .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        self._correct(stored, met.where("record_offset < known_offset"))
        arrived.unpersist()

    def _correct(self, stored: DataFrame, earlier: DataFrame) -> None:
        """Give stored events the smaller offset of a copy that arrived after them."""
        shared_dir(stored.sparkSession)
        earlier = earlier.select("event_date", F.col("known_batch").alias("batch_id"), "value_key",
                                 F.col("record_offset").alias("smaller")).checkpoint()
        if earlier.isEmpty():
            return
        part = ["event_date", "batch_id"]
        touched = stored.join(earlier.select(*part).distinct(), part, "left_semi")
        self.table.replace(touched.join(earlier, [*part, "value_key"], "left")
                           .withColumn("record_offset", F.least("record_offset", "smaller")).drop("smaller").checkpoint())

    def events(self) -> DataFrame:
        return self.table.read().select(*PARSED_COLUMNS, "event_date")


class WindowTable:
    """Counts per window and keys, appended once the watermark closes a window.

    The watermark trails the largest event time seen.  Partial counts of every
    batch are kept, so a window that closes is summed over all of them, and rows
    that come for a closed window are appended as a correction.  The sum over a
    window's rows is thus its count, whatever the order of arrival.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark, self.keys = spark, keys
        columns = ", ".join(["window_start timestamp", *[f"{key} string" for key in keys], "num_hits bigint"])
        self.partial = StreamTable(spark, f"{path}/partial", columns, "window_date")
        self.closed = StreamTable(spark, f"{path}/closed", columns, "window_date")
        self.seen = StreamTable(spark, f"{path}/seen", "latest bigint", "seen_date")

    def _watermark(self, batch_id: int | None) -> int | None:
        """Seconds up to which windows were closed before a batch, or by all batches."""
        seen = self.seen.read() if batch_id is None else self.seen.read().where(F.col("batch_id") < batch_id)
        latest = seen.agg(F.max("latest")).first()[0]
        return None if latest is None else latest - DISORDER_SECONDS

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Count the events of one batch and append what can be told now."""
        dated = lambda rows: rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        counts = window_counts(events, self.keys, WINDOW).withColumn("window_date", utc_date("window_start"))
        self.partial.replace(dated(counts))
        latest = events.agg(F.unix_seconds(F.max("event_timestamp")).alias("latest")).where("latest IS NOT NULL")
        self.seen.replace(dated(latest.withColumn("seen_date", F.date_from_unix_date(F.lit(0)))))
        now = self._watermark(batch_id + 1)
        if now is not None:
            self._close(self._watermark(batch_id), now, batch_id)

    def _close(self, before: int | None, now: int | None, batch_id: int) -> None:
        ends = F.unix_seconds("window_start") + WINDOW_SECONDS
        due = self.partial.read().where(F.col("batch_id") <= batch_id)
        if now is not None:
            due = due.where(F.col("window_start") <= F.timestamp_seconds(F.lit(now - WINDOW_SECONDS)))
        if before is not None:
            day = F.date_from_unix_date(F.lit((before - WINDOW_SECONDS) // 86400))
            due = due.where((F.col("batch_id") == batch_id) | (F.col("window_date") >= day) & (ends > before))
        self.closed.replace(due.groupBy("window_start", *self.keys, "window_date").agg(F.sum("num_hits").alias("num_hits"))
                            .withColumn("batch_id", F.lit(batch_id).cast("bigint")))

    def close_all(self) -> None:
        """Append the windows still open when the input has ended."""
        last = self.seen.read().agg(F.max("batch_id")).first()[0]
        if last is not None:
            self._close(self._watermark(None), None, last + 1)

    def counts(self) -> DataFrame:
        return (self.closed.read().groupBy("window_start", *self.keys).agg(F.sum("num_hits").alias("num_hits")))


class SessionTable:
    """First event, last event and number of events per key and five minutes, a row per batch.

    Events closer than the gap always share a session, so sessions can be merged
    from these rows.  Each batch combines its events before they are shuffled,
    which keeps a busy key small, and late events just add another row.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.keys = keys
        columns = ", ".join([*[f"{key} string" for key in keys], "bucket timestamp", "first timestamp", "last timestamp",
                             "num_events bigint"])
        self.table = StreamTable(spark, path, columns, "bucket_date")

    def add(self, events: DataFrame, batch_id: int) -> None:
        known = reduce(and_, [F.col(key).isNotNull() for key in self.keys])
        found = (events.where(known).groupBy(*self.keys, F.window("event_timestamp", WINDOW)["start"].alias("bucket"))
                 .agg(F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"),
                      F.count("*").alias("num_events")))
        self.table.replace(found.withColumn("bucket_date", utc_date("bucket"))
                           .withColumn("batch_id", F.lit(batch_id).cast("bigint")))

    def buckets(self) -> DataFrame:
        """One row per key and five minutes."""
        return (self.table.read().groupBy(*self.keys, "bucket")
                .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("num_events").alias("num_events")))
