"""Table layout jobs: clustered writes and their stored size."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import utc_date
from strata.operators.layout import file_stats, write_sorted
from strata.sources.store import TableStore, input_version
from strata.sources.tables import read_table

EVENT_COLUMNS = ["url", "referrer", "user_id", "device_id", "host", "event_time", "event_date"]
DEFAULT_SORT = ["host", "url", "event_time"]


def _events_by_date(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "web_events").withColumn("event_date",
                                                                utc_date("event_time"))


def sorted_layout_write(spark: SparkSession, data_dir: str,
                        sort_by: list[str] | None = None) -> DataFrame:
    """Rewrite web events partitioned by UTC date, clustered by ``sort_by`` within
    each task (no global sort); the rows read back are exactly the input's."""
    store = TableStore.for_source(spark, data_dir)
    path = store.path("web_events_sorted")
    version = input_version(read_table(spark, data_dir, "web_events"))
    write_sorted(_events_by_date(spark, data_dir), path, "event_date", sort_by or DEFAULT_SORT,
                 mode="overwrite")
    store.mark_built("web_events_sorted", version)
    return spark.read.parquet(path).select(*EVENT_COLUMNS)


def table_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and rows of the clustered web-events table."""
    store = TableStore.for_source(spark, data_dir)
    path = store.path("web_events_sorted")
    version = input_version(read_table(spark, data_dir, "web_events"))
    if not store.built_here("web_events_sorted", version):
        write_sorted(_events_by_date(spark, data_dir), path, "event_date", DEFAULT_SORT,
                     mode="overwrite")
        store.mark_built("web_events_sorted", version)
    rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("num_rows"))
    return file_stats(spark, path, "web_events_sorted").crossJoin(rows)


# Candidate sort orders compared per table: none, then low- to high-cardinality
# prefixes.
LAYOUT_CANDIDATES = {
    "web_events": [[], ["host"], ["host", "url"], ["host", "url", "event_time"],
                   ["user_id", "event_time"]],
    "matches": [[], ["playlist_id"], ["mapid", "playlist_id"],
                ["playlist_id", "mapid", "completion_date"]],
}


def compare_sort_layouts(spark: SparkSession, data_dir: str,
                         candidates: dict[str, list[list[str]]] | None = None) -> DataFrame:
    """Stored size of the same data under each candidate sort order, smallest first.

    Every candidate is written by the same tasks over the same rows, so only
    the row order within files differs; ``rank`` orders the candidates of one
    table by total bytes.
    """
    store = TableStore.for_source(spark, data_dir)
    jobs = []
    for table, orders in (candidates or LAYOUT_CANDIDATES).items():
        df = read_table(spark, data_dir, table)
        for i, order in enumerate(orders):
            jobs.append((table, order, df, store.path(f"layouts/{table}/{i}")))

    def write(job):
        _, order, df, path = job
        write_sorted(df, path, None, order, mode="overwrite")

    # Candidates are independent writes: submit them together.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, jobs))
    results = None
    for table, order, _, path in jobs:
        stats = file_stats(spark, path, table).select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(order) or "(none)").alias("sort_order"),
            "num_files", "total_bytes")
        results = stats if results is None else results.unionByName(stats)
    rank = F.rank().over(Window.partitionBy("table_name").orderBy("total_bytes"))
    return results.withColumn("rank", rank)
