"""Actor dimension: a cumulative table of film credits and its type-2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.tiers import QUALITY_DEFAULT, QUALITY_TIERS
from strata.operators.dedupe import duplicate_keys
from strata.operators.dimensions import backfill_items, cumulate_items
from strata.operators.scd import scd2_backfill, scd2_incremental
from strata.plans.common import max_of, min_of
from strata.sources.store import TableStore
from strata.sources.tables import read_table

KEY = "actorid"
FILM_FIELDS = ["film", "year", "votes", "rating", "filmid"]
ACTOR_COLUMNS = ["actor", KEY, "films", "quality_class", "is_active", "current_year"]
SCD_COLUMNS = ["actor", KEY, "quality_class", "is_active", "start_year", "end_year",
               "current_year"]
SCD_TRACKED = ["quality_class", "is_active"]


def credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film credits with a year and an actor id; exact repeats count once."""
    raw = read_table(spark, data_dir, "actor_films")
    return raw.where(F.col("year").isNotNull() & F.col(KEY).isNotNull()).distinct()


def _item_args():
    return dict(key=KEY, period_col="year", item_fields=FILM_FIELDS, sort_field="filmid",
                score="rating", name_col="actor", tier=(QUALITY_TIERS, QUALITY_DEFAULT),
                out_period="current_year", history="films", tier_col="quality_class")


def actors_snapshot(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """The actors table at one year, built in one pass."""
    return backfill_items(credits(spark, data_dir), start=year, end=year, only=year,
                          **_item_args()).select(*ACTOR_COLUMNS)


def actors_backfill(spark: SparkSession, data_dir: str, start: int | None = None,
                    end: int | None = None) -> DataFrame:
    """Every yearly snapshot from ``start`` to ``end`` in one job, one partition per year."""
    items = credits(spark, data_dir)
    raw = read_table(spark, data_dir, "actor_films")
    start = start if start is not None else min_of(raw, "year")
    end = end if end is not None else max_of(raw, "year")
    snaps = backfill_items(items, start=start, end=end, **_item_args()).select(*ACTOR_COLUMNS)
    store = TableStore.for_source(spark, data_dir)
    store.write(snaps, "actors", partition_by="current_year", cluster_by=[KEY])
    return store.read("actors").where(F.col("current_year").between(start, end)).select(*ACTOR_COLUMNS)


def actors_cumulate_year(spark: SparkSession, data_dir: str, year: int | None = None
                         ) -> DataFrame:
    """Advance the actors table by one year from the previous year's partition."""
    items = credits(spark, data_dir)
    year = year if year is not None else max_of(items, "year")
    store = TableStore.for_source(spark, data_dir)
    prev = store.read_partition("actors", "current_year", year - 1, ACTOR_COLUMNS)
    if prev is None and year - 1 >= min_of(items, "year"):
        store.write(actors_snapshot(spark, data_dir, year - 1), "actors",
                    partition_by="current_year")
        prev = store.read_partition("actors", "current_year", year - 1, ACTOR_COLUMNS)
    step = cumulate_items(prev, items, period=year, **_item_args()).select(*ACTOR_COLUMNS)
    return store.write_and_read(step, "actors", "current_year", year, ACTOR_COLUMNS)


def _scd_backfill(spark, data_dir, as_of):
    items = credits(spark, data_dir)
    snaps = backfill_items(items, start=min_of(items, "year"), end=as_of, **_item_args())
    return scd2_backfill(snaps, [KEY], "current_year", SCD_TRACKED, as_of, "start_year",
                         "end_year", "current_year", carry_last=["actor"]).select(*SCD_COLUMNS)


def actors_history_scd_backfill(spark: SparkSession, data_dir: str,
                                as_of: int | None = None) -> DataFrame:
    """Type-2 history of quality class and active flag over the yearly snapshots."""
    as_of = as_of if as_of is not None else max_of(credits(spark, data_dir), "year")
    store = TableStore.for_source(spark, data_dir)
    return store.write_and_read(_scd_backfill(spark, data_dir, as_of), "actors_history_scd",
                                "current_year", as_of, SCD_COLUMNS)


def actors_history_scd_incremental(spark: SparkSession, data_dir: str,
                                   year: int | None = None) -> DataFrame:
    """Advance the actors' type-2 history by one year from the previous partition."""
    items = credits(spark, data_dir)
    year = year if year is not None else max_of(items, "year")
    store = TableStore.for_source(spark, data_dir)
    history = store.read_partition("actors_history_scd", "current_year", year - 1,
                                   SCD_COLUMNS)
    if history is None:
        if year - 1 >= min_of(items, "year"):
            store.write(_scd_backfill(spark, data_dir, year - 1), "actors_history_scd",
                        partition_by="current_year")
            history = store.read_partition("actors_history_scd", "current_year", year - 1,
                                           SCD_COLUMNS)
        else:
            history = _scd_backfill(spark, data_dir, year).limit(0)
    snapshot = store.read_partition("actors", "current_year", year, ACTOR_COLUMNS)
    if snapshot is None:
        snapshot = actors_snapshot(spark, data_dir, year)
    step = scd2_incremental(history, snapshot, [KEY], SCD_TRACKED, year, "start_year",
                            "end_year", "current_year", carry_last=["actor"])
    return store.write_and_read(step.select(*SCD_COLUMNS), "actors_history_scd",
                                "current_year", year, SCD_COLUMNS)


def film_cast_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the cast of each film stood in the year before it, by the actors' type-2 history.

    Credits and the starts of history runs are ordered together per actor, so each
    credit takes the last run before it; runs are never joined with all films.
    """
    before = lambda start: F.col(start).cast("int").alias("at")
    credited = (credits(spark, data_dir).groupBy("filmid", "year", KEY).agg(F.max("rating").alias("rating"))
                .select(KEY, (F.col("year") - 1).alias("at"), F.lit(1).alias("turn"), "filmid", "year", "rating"))
    runs = actors_history_scd_backfill(spark, data_dir).select(
        KEY, before("start_year"), F.lit(0).alias("turn"), F.struct("end_year", "quality_class", "is_active").alias("run"))
    in_order = Window.partitionBy(KEY).orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    met = (credited.unionByName(runs, allowMissingColumns=True)
           .withColumn("run", F.last("run", ignorenulls=True).over(in_order)).where("turn = 1")
           .withColumn("run", F.when(F.col("run.end_year") >= F.col("at"), F.col("run"))))
    count = lambda condition, name: F.count_if(condition).alias(name)
    return met.groupBy("filmid", "year").agg(
        F.max("rating").alias("rating"), F.count("*").alias("cast_size"),
        *[count(F.col("run.quality_class") == tier, f"num_{tier}") for tier in ("star", "good", "average", "bad")],
        count(F.col("run").isNull(), "num_new"), count(~F.col("run.is_active"), "num_inactive"))


def actor_films_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the credits table that break its declared key (actorid, filmid)."""
    raw = read_table(spark, data_dir, "actor_films")
    return duplicate_keys(raw, [KEY, "filmid"])
