"""Declared schemas of the raw tables.

Reads use these instead of inference, so a file whose columns do not fit the
declared types fails loudly instead of flowing on with the wrong types.
"""

from pyspark.sql import types as T

S, L, I, F, D, B = (T.StringType(), T.LongType(), T.IntegerType(), T.FloatType(),
                    T.DoubleType(), T.BooleanType())
TS, DATE = T.TimestampType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


WEB_EVENTS = _schema(("url", S), ("referrer", S), ("user_id", L), ("device_id", L),
                     ("host", S), ("event_time", TS))

DEVICES = _schema(
    ("device_id", L),
    ("browser_type", S), ("browser_version_major", L), ("browser_version_minor", L),
    ("browser_version_patch", L),
    ("device_type", S), ("device_version_major", L), ("device_version_minor", L),
    ("device_version_patch", L),
    ("os_type", S), ("os_version_major", L), ("os_version_minor", L), ("os_version_patch", L))

TRAFFIC_LOG = _schema(("record_offset", L), ("topic_partition", I), ("ingest_time", TS),
                      ("value", S))

PLAYER_SEASONS = _schema(
    ("player_name", S), ("age", I), ("height", S), ("weight", I), ("college", S),
    ("country", S), ("draft_year", S), ("draft_round", S), ("draft_number", S),
    ("gp", F), ("pts", F), ("reb", F), ("ast", F), ("netrtg", F), ("oreb_pct", F),
    ("dreb_pct", F), ("usg_pct", F), ("ts_pct", F), ("ast_pct", F), ("season", I))

TEAMS = _schema(("team_id", L), ("abbreviation", S), ("nickname", S), ("city", S),
                ("arena", S), ("arenacapacity", I), ("yearfounded", I))

GAMES = _schema(
    ("game_date_est", DATE), ("game_id", L), ("game_status_text", S),
    ("home_team_id", L), ("visitor_team_id", L), ("season", I), ("team_id_home", L),
    ("pts_home", F), ("fg_pct_home", F), ("ft_pct_home", F), ("fg3_pct_home", F),
    ("ast_home", F), ("reb_home", F), ("team_id_away", L),
    ("pts_away", F), ("fg_pct_away", F), ("ft_pct_away", F), ("fg3_pct_away", F),
    ("ast_away", F), ("reb_away", F), ("home_team_wins", I))

GAME_DETAILS = _schema(
    ("game_id", L), ("team_id", L), ("team_abbreviation", S), ("team_city", S),
    ("player_id", L), ("player_name", S), ("nickname", S), ("start_position", S),
    ("comment", S), ("min", S),
    *[(c, F) for c in ("fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm", "fta",
                       "ft_pct", "oreb", "dreb", "reb", "ast", "stl", "blk", "to", "pf",
                       "pts", "plus_minus")])

ACTOR_FILMS = _schema(("actor", S), ("actorid", S), ("film", S), ("year", I),
                      ("votes", I), ("rating", F), ("filmid", S))

MATCHES = _schema(("match_id", S), ("mapid", S), ("is_team_game", B), ("playlist_id", S),
                  ("game_variant_id", S), ("is_match_over", B), ("completion_date", TS),
                  ("match_duration", S), ("game_mode", S))

MATCH_DETAILS = _schema(("match_id", S), ("player_gamertag", S), ("previous_rank", I),
                        ("player_rank", I), ("player_total_kills", I),
                        ("player_total_deaths", I), ("player_total_assists", I),
                        ("did_win", I), ("team_id", I))

MEDAL_AWARDS = _schema(("match_id", S), ("player_gamertag", S), ("medal_id", L),
                       ("count", I))

MEDALS = _schema(("medal_id", L), ("classification", S), ("name", S),
                 ("description", S), ("difficulty", I))

LEDGER_ENTRIES = _schema(("entry_id", L), ("user_id", L), ("entry_time", TS), ("entry_type", S),
                         ("category", S), ("amount_cents", L))

IP_RANGES = _schema(("ip_from", L), ("ip_to", L), ("country_code", S), ("region_name", S),
                    ("city_name", S))

SCHEMAS = {
    "web_events": WEB_EVENTS, "devices": DEVICES, "traffic_log": TRAFFIC_LOG,
    "player_seasons": PLAYER_SEASONS, "teams": TEAMS, "games": GAMES,
    "game_details": GAME_DETAILS, "actor_films": ACTOR_FILMS, "matches": MATCHES,
    "match_details": MATCH_DETAILS, "medal_awards": MEDAL_AWARDS, "medals": MEDALS,
    "ledger_entries": LEDGER_ENTRIES, "ip_ranges": IP_RANGES,
}
