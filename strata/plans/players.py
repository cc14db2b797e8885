"""Player season dimension: cumulative snapshots, scoring tiers, type-2 history.

The yearly job (``season_refresh``) reads the previous season's partition of
``players`` and ``players_scd`` and writes the new season's partitions; the
backfills build every season in one job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.tiers import SCORING_DEFAULT, SCORING_TIERS, classify
from strata.operators.contracts import check_contract
from strata.operators.dedupe import dedupe
from strata.operators.dimensions import (backfill_dimension, cumulate_dimension,
                                         first_latest_ratio, state_transitions,
                                         unnest_history)
from strata.operators.scd import scd2_backfill, scd2_incremental, scd2_streaks
from strata.plans.common import max_of, min_of
from strata.sources.store import TableStore
from strata.sources.tables import read_table

KEY = "player_name"
MEASURES = ["gp", "pts", "reb", "ast"]
ATTRS = ["height", "college", "country", "draft_year", "draft_round", "draft_number"]
TIER = ("pts", SCORING_TIERS, SCORING_DEFAULT)
PLAYER_COLUMNS = [KEY, *ATTRS, "season_stats", "scoring_class", "years_since_last_season",
                  "current_season", "is_active"]
SCD_COLUMNS = [KEY, "scoring_class", "is_active", "start_season", "end_season",
               "current_season"]
SCD_TRACKED = ["scoring_class", "is_active"]


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (player_name, season): exact repeats collapse; among distinct rows
    the largest pts wins (NULL lowest), then the largest gp, then the other columns."""
    raw = read_table(spark, data_dir, "player_seasons")
    return dedupe(raw, [KEY, "season"], ["pts", "gp"])


def _dimension_args():
    return dict(key=KEY, period_col="season", measures=MEASURES, attrs=ATTRS, tier=TIER,
                out_period="current_season", history="season_stats",
                since="years_since_last_season", tier_col="scoring_class")


def player_scoring_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier each player season by points per game: star, good, average or bad."""
    seasons = player_seasons(spark, data_dir)
    return seasons.select(KEY, "season", "pts",
                          classify("pts", SCORING_TIERS, SCORING_DEFAULT).alias("scoring_class"))


def players_backfill(spark: SparkSession, data_dir: str, end: int | None = None,
                     write: bool = True) -> DataFrame:
    """Every yearly snapshot of the cumulative players table at once."""
    seasons = player_seasons(spark, data_dir)
    end = end if end is not None else max_of(seasons, "season")
    snaps = backfill_dimension(seasons, end=end, **_dimension_args()).select(*PLAYER_COLUMNS)
    if not write:
        return snaps
    store = TableStore.for_source(spark, data_dir)
    store.write(snaps, "players", partition_by="current_season", cluster_by=[KEY])
    return store.read("players").where(F.col("current_season") <= end).select(*PLAYER_COLUMNS)


def players_snapshot(spark: SparkSession, data_dir: str, season: int) -> DataFrame:
    """The snapshot of one season built in one pass from the facts."""
    seasons = player_seasons(spark, data_dir)
    return backfill_dimension(seasons, end=season, only=season,
                              **_dimension_args()).select(*PLAYER_COLUMNS)


def _previous_snapshot(spark, data_dir, store, season, first_season):
    prev = store.read_partition("players", "current_season", season - 1, PLAYER_COLUMNS)
    if prev is None and season - 1 >= first_season:
        prev = players_snapshot(spark, data_dir, season - 1)
        store.write(prev, "players", partition_by="current_season")
        prev = store.read_partition("players", "current_season", season - 1, PLAYER_COLUMNS)
    return prev


def players_cumulate_season(spark: SparkSession, data_dir: str,
                            season: int | None = None) -> DataFrame:
    """Advance the players table by one season from the previous season's partition.

    If the previous partition is absent (first run), it is built in one pass
    and written first, so the chain can continue from there.
    """
    seasons = player_seasons(spark, data_dir)
    season = season if season is not None else max_of(seasons, "season")
    store = TableStore.for_source(spark, data_dir)
    prev = _previous_snapshot(spark, data_dir, store, season, min_of(seasons, "season"))
    cur = seasons.where(F.col("season") == season)
    step = cumulate_dimension(prev, cur, period=season, **_dimension_args())
    return store.write_and_read(step.select(*PLAYER_COLUMNS), "players", "current_season",
                                season, PLAYER_COLUMNS)


def players_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest snapshot back to one row per player and season played."""
    seasons = player_seasons(spark, data_dir)
    snap = players_snapshot(spark, data_dir, max_of(seasons, "season"))
    return unnest_history(snap, [KEY], "season_stats")


def player_improvement_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest against first season's points per game, read from the latest snapshot."""
    seasons = player_seasons(spark, data_dir)
    snap = players_snapshot(spark, data_dir, max_of(seasons, "season"))
    return first_latest_ratio(snap, KEY, "season_stats", "pts", ["is_active"])


def player_scoring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of the same scoring class per player, first and last season inclusive."""
    classes = player_scoring_class(spark, data_dir)
    runs = scd2_streaks(classes, [KEY], "season", ["scoring_class"], "start_date", "end_date")
    runs = runs.select(KEY, "scoring_class", F.col("start_date").cast("bigint"),
                       F.col("end_date").cast("bigint"))
    store = TableStore.for_source(spark, data_dir)
    store.write(runs, "players_scd_streaks")
    return store.read("players_scd_streaks").select(*runs.columns)


def _scd_backfill(spark, data_dir, as_of):
    seasons = player_seasons(spark, data_dir)
    snaps = backfill_dimension(seasons, end=as_of, **_dimension_args())
    return scd2_backfill(snaps, [KEY], "current_season", SCD_TRACKED, as_of,
                         "start_season", "end_season", "current_season").select(*SCD_COLUMNS)


def players_scd_backfill(spark: SparkSession, data_dir: str,
                         as_of: int | None = None) -> DataFrame:
    """Type-2 history of scoring class and active flag over all snapshots to ``as_of``."""
    seasons = player_seasons(spark, data_dir)
    as_of = as_of if as_of is not None else max_of(seasons, "season")
    store = TableStore.for_source(spark, data_dir)
    return store.write_and_read(_scd_backfill(spark, data_dir, as_of), "players_scd",
                                "current_season", as_of, SCD_COLUMNS)


def players_scd_incremental(spark: SparkSession, data_dir: str,
                            season: int | None = None) -> DataFrame:
    """Advance the type-2 history by one season from the previous season's partition."""
    seasons = player_seasons(spark, data_dir)
    season = season if season is not None else max_of(seasons, "season")
    store = TableStore.for_source(spark, data_dir)
    history = store.read_partition("players_scd", "current_season", season - 1, SCD_COLUMNS)
    if history is None:
        if season - 1 >= min_of(seasons, "season"):
            store.write(_scd_backfill(spark, data_dir, season - 1), "players_scd",
                        partition_by="current_season")
            history = store.read_partition("players_scd", "current_season", season - 1,
                                           SCD_COLUMNS)
        else:
            history = _scd_backfill(spark, data_dir, season).limit(0)
    snapshot = store.read_partition("players", "current_season", season, PLAYER_COLUMNS)
    if snapshot is None:
        snapshot = players_snapshot(spark, data_dir, season)
    step = scd2_incremental(history, snapshot, [KEY], SCD_TRACKED, season, "start_season",
                            "end_season", "current_season").select(*SCD_COLUMNS)
    return store.write_and_read(step, "players_scd", "current_season", season, SCD_COLUMNS)


def player_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, Retired, Continued Playing, Returned from Retirement or Stayed Retired."""
    snaps = players_backfill(spark, data_dir, write=False)
    return state_transitions(snaps, KEY, "current_season", "season_stats", "season")


def player_states_season(spark: SparkSession, data_dir: str, season: int | None = None
                         ) -> DataFrame:
    """State labels of one season, from that season's snapshot alone (its history
    says whether the player was active the season before): the partition the
    yearly job writes."""
    seasons = player_seasons(spark, data_dir)
    season = season if season is not None else max_of(seasons, "season")
    store = TableStore.for_source(spark, data_dir)
    snapshot = store.read_partition("players", "current_season", season, PLAYER_COLUMNS)
    if snapshot is None:
        snapshot = players_snapshot(spark, data_dir, season)
    return state_transitions(snapshot, KEY, "current_season", "season_stats", "season")


def season_refresh(spark: SparkSession, data_dir: str, season: int | None = None) -> DataFrame:
    """The yearly job: write season S of ``players``, then advance ``players_scd``
    and write the season's state labels side by side; returns the new history
    partition."""
    seasons = player_seasons(spark, data_dir)
    season = season if season is not None else max_of(seasons, "season")
    snapshot = players_cumulate_season(spark, data_dir, season)
    store = TableStore.for_source(spark, data_dir)

    def write_states():
        states = state_transitions(snapshot, KEY, "current_season", "season_stats", "season")
        store.write(states.withColumnRenamed("season", "current_season"), "player_states",
                    partition_by="current_season")

    with ThreadPoolExecutor(max_workers=2) as pool:
        labels = pool.submit(write_states)
        history = pool.submit(players_scd_incremental, spark, data_dir, season)
        labels.result()
        return history.result()


# Contract of player_seasons: required fields, the declared key and plausible ranges.
SEASON_RANGE = (1946, 2100)
GAMES_RANGE = (0, 82)
POINTS_RANGE = (0, None)


def player_seasons_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the declared schema, required fields or key, per rule; the
    breaking rows go to a quarantine table and the rest to the clean table."""
    raw = read_table(spark, data_dir, "player_seasons")
    counts, quarantine, clean = check_contract(
        raw, not_null=[KEY, "season"], unique=[KEY, "season"],
        ranges={"season": SEASON_RANGE, "gp": GAMES_RANGE, "pts": POINTS_RANGE})
    store = TableStore.for_source(spark, data_dir)
    store.write(quarantine, "player_seasons_quarantine")
    store.write(clean, "player_seasons_clean")
    return counts
