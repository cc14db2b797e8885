"""Online matches: co-bucketed match tables, star join and top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import utc_date
from strata.operators.layout import write_bucketed
from strata.sources.store import TableStore, input_version
from strata.sources.tables import read_table

BUCKETS = 16
KILLING_SPREE = "Killing Spree"


def _table_names(store: TableStore) -> dict[str, str]:
    tag = store.root.rsplit("/", 1)[-1]
    return {t: f"strata_{t}_{tag}" for t in ("matches", "match_details", "medal_awards")}


def bucketed_match_tables(spark: SparkSession, data_dir: str, buckets: int = BUCKETS,
                          rebuild: bool = False) -> dict[str, str]:
    """Store matches (partitioned by UTC completion day), match_details and
    medal_awards bucketed ``buckets`` ways on match_id, sorted by it.

    Returns the table names.  Tables already built for this input are reused.
    """
    store = TableStore.for_source(spark, data_dir)
    names = _table_names(store)
    version = input_version(*[read_table(spark, data_dir, name) for name in names])
    if not rebuild and store.built_here("matches_bucketed", version) and all(
            spark.catalog.tableExists(n) for n in names.values()):
        return names
    matches = read_table(spark, data_dir, "matches").withColumn(
        "completion_day", utc_date("completion_date"))
    write_bucketed(matches, names["matches"], store.path("matches_bucketed"), "match_id",
                   buckets, partition_by="completion_day", mode="overwrite")
    write_bucketed(read_table(spark, data_dir, "match_details"), names["match_details"],
                   store.path("match_details_bucketed"), "match_id", buckets, mode="overwrite")
    write_bucketed(read_table(spark, data_dir, "medal_awards"), names["medal_awards"],
                   store.path("medal_awards_bucketed"), "match_id", buckets,
                   sort_by=["match_id", "player_gamertag"], mode="overwrite")
    store.mark_built("matches_bucketed", version)
    return names


def write_bucketed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bucketed tables and read back each stats row with its match's day."""
    names = bucketed_match_tables(spark, data_dir, rebuild=True)
    details = spark.table(names["match_details"]).hint("merge")
    matches = spark.table(names["matches"]).select("match_id", "completion_day")
    joined = details.join(matches, "match_id", "left")
    return joined.select("match_id", "player_gamertag", "player_total_kills",
                         "player_total_deaths", "completion_day")


def match_bucketed_join(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Per-player stats joined to their match; both sides bucketed, so no shuffle.

    ``day`` limits to one UTC completion day, pruned by partition folder.
    """
    names = bucketed_match_tables(spark, data_dir)
    matches = spark.table(names["matches"])
    if day is not None:
        matches = matches.where(F.col("completion_day") == F.lit(day))
    details = spark.table(names["match_details"]).hint("merge")
    joined = details.join(matches, "match_id")
    return joined.select("match_id", "player_gamertag", "player_total_kills",
                         "player_total_deaths", "mapid", "playlist_id", "is_team_game",
                         "completion_date")


def match_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, player stats and medals earned in one wide table.

    The three large tables are co-bucketed on match_id and joined by
    sort-merge without a shuffle; the medal dimension (one row per medal
    type, a fixed and small list) is broadcast.
    """
    names = bucketed_match_tables(spark, data_dir)
    # Awards join on (match_id, player); both sides are bucketed on match_id
    # alone.  Letting the planner accept partitioning on a subset of the join
    # keys keeps the co-bucketed layout and avoids re-shuffling both sides.  A
    # session of its own keeps the setting from other queries.
    spark = spark.newSession()
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    details = spark.table(names["match_details"]).hint("merge")
    matches = spark.table(names["matches"]).select("match_id", "mapid", "playlist_id")
    awards = spark.table(names["medal_awards"]).select(
        "match_id", "player_gamertag", "medal_id", F.col("count").alias("medal_count")
    ).hint("merge")
    medals = read_table(spark, data_dir, "medals").select(
        "medal_id", F.col("name").alias("medal_name"))
    joined = (details.join(matches, "match_id")
              .join(awards, ["match_id", "player_gamertag"], "left")
              .join(F.broadcast(medals), "medal_id", "left"))
    return joined.select("match_id", "mapid", "playlist_id", "player_gamertag",
                         "player_total_kills", "medal_id", "medal_name", "medal_count")


def _top1(df: DataFrame, value: str, key: str) -> DataFrame:
    """The single best row: largest ``value`` (NULL last), ties by smallest ``key``."""
    return df.orderBy(F.col(value).desc_nulls_last(), F.col(key).asc()).limit(1)


def top_kills_per_game_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player with the highest average kills per match (repeats counted once)."""
    details = read_table(spark, data_dir, "match_details").distinct() \
        .where(F.col("player_gamertag").isNotNull())
    per_player = details.groupBy("player_gamertag").agg(
        F.avg("player_total_kills").alias("avg_kills"),
        F.count_distinct("match_id").alias("num_matches"))
    return _top1(per_player, "avg_kills", "player_gamertag")


def _most_played(spark, data_dir, key) -> DataFrame:
    matches = read_table(spark, data_dir, "matches").where(F.col(key).isNotNull())
    counted = matches.groupBy(key).agg(F.count_distinct("match_id").alias("num_matches"))
    return _top1(counted, "num_matches", key)


def most_played_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The playlist with the most distinct matches."""
    return _most_played(spark, data_dir, "playlist_id")


def most_played_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map with the most distinct matches."""
    return _most_played(spark, data_dir, "mapid")


def top_map_for_killing_spree(spark: SparkSession, data_dir: str,
                              medal: str = KILLING_SPREE) -> DataFrame:
    """The map where players earn the most medals of one kind.

    Awards are filtered by the (broadcast, fixed-size) medal list, repeats
    dropped and summed per match before the join to matches, so the join and
    the final aggregate see one row per match.
    """
    medals = read_table(spark, data_dir, "medals").where(F.col("name") == medal) \
        .select("medal_id")
    awards = read_table(spark, data_dir, "medal_awards")
    chosen = awards.join(F.broadcast(medals), "medal_id", "left_semi").distinct()
    per_match = chosen.groupBy("match_id").agg(F.sum("count").alias("_n"))
    matches = read_table(spark, data_dir, "matches").select("match_id", "mapid") \
        .where(F.col("mapid").isNotNull())
    per_map = per_match.join(matches, "match_id").groupBy("mapid") \
        .agg(F.sum("_n").cast("bigint").alias("num_medals"))
    return _top1(per_map, "num_medals", "mapid")


DASHBOARD_GROUP = ["completion_day", "mapid", "playlist_id", "game_mode"]
DASHBOARD_MEASURES = ["num_matches", "num_players", "total_kills", "total_deaths", "total_medals"]


def match_dashboard(spark: SparkSession, data_dir: str, maps: DataFrame | None = None) -> DataFrame:
    """Daily figures of matches, players and medals, per day and per day, map, playlist and mode.

    Stats and medals are summed per match before they meet the matches, so a
    match counts once whatever it has of either.  Distinct players don't add up
    over groups and are counted for each level.  The result is also written as
    the table ``match_dashboard``, with map names if ``maps`` (mapid, name) is given.
    """
    day = utc_date("completion_date").alias("completion_day")
    played = read_table(spark, data_dir, "matches").select("match_id", day, *DASHBOARD_GROUP[1:])
    details = read_table(spark, data_dir, "match_details").distinct()
    total = lambda column, name: F.coalesce(F.sum(column), F.lit(0)).alias(name)
    stats = details.groupBy("match_id").agg(total("player_total_kills", "total_kills"),
                                            total("player_total_deaths", "total_deaths"))
    medals = read_table(spark, data_dir, "medal_awards").distinct().groupBy("match_id").agg(total("count", "total_medals"))
    per_match = (played.join(stats, "match_id", "left").join(medals, "match_id", "left")
                 .select(*DASHBOARD_GROUP, F.lit(1).alias("num_matches"), *DASHBOARD_MEASURES[2:]))
    players = (details.where("player_gamertag IS NOT NULL").select("match_id", "player_gamertag").distinct()
               .join(played, "match_id").select(*DASHBOARD_GROUP, "player_gamertag").distinct())

    def level(name: str, group: list[str]) -> DataFrame:
        """Sums and distinct players as rows of the same form, added up per group."""
        keys = [F.col(c) if c in group else F.lit(None).cast("string").alias(c) for c in DASHBOARD_GROUP]
        sums = per_match.groupBy(*group).agg(*[F.sum(m).alias(m) for m in DASHBOARD_MEASURES if m != "num_players"])
        seen = players.select(*group, "player_gamertag").distinct().groupBy(*group).agg(F.count("*").alias("num_players"))
        rows = sums.unionByName(seen, allowMissingColumns=True).select(*keys, *DASHBOARD_MEASURES)
        return rows.groupBy(*DASHBOARD_GROUP).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in DASHBOARD_MEASURES]) \
            .select(F.lit(name).alias("level"), *DASHBOARD_GROUP, *DASHBOARD_MEASURES)

    report = level("executive", DASHBOARD_GROUP[:1]).unionByName(level("exploratory", DASHBOARD_GROUP))
    columns = report.columns
    if maps is not None:
        names = maps.groupBy("mapid").agg(F.min("name").alias("map_name"))
        report = report.join(names, "mapid", "left").select(*columns, "map_name")
    store = TableStore.for_source(spark, data_dir)
    store.write(report, "match_dashboard")
    return store.read("match_dashboard").select(*columns)
