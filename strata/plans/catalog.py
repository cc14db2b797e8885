"""Every job and report that needs only a data folder, by name.

Used by the command line (``python -m strata``) and by the tests.
"""

from __future__ import annotations

from strata.plans import actors, experiments, layout, matches, players, traffic, value, web

QUERIES = {
    # daily web facts
    "users_cumulated": web.users_cumulated,
    "user_devices_cumulated": web.user_devices_cumulated,
    "hosts_cumulated": web.hosts_cumulated,
    "user_datelist_bits": web.user_datelist_bits,
    "user_device_datelist_bits": web.user_device_datelist_bits,
    "user_activity_flags": web.user_activity_flags,
    "web_events_health": web.web_events_health,
    "monthly_user_site_hits": web.monthly_user_site_hits,
    "monthly_site_hits_first_days": web.monthly_site_hits_first_days,
    "array_metrics_upsert": web.array_metrics_upsert,
    "array_metrics_daily": web.array_metrics_daily,
    "host_activity_reduced": web.host_activity_reduced,
    "array_length_check": web.array_length_check,
    "user_growth_accounting": web.user_growth_accounting,
    "growth_accounting_incremental": web.growth_accounting_incremental,
    "retention_curve": web.retention_curve,
    "url_funnel_conversion": web.url_funnel_conversion,
    "device_hits_grouping_sets": web.device_hits_grouping_sets,
    "referrer_rolling_metrics": web.referrer_rolling_metrics,
    "referrer_rolling_metrics_days": web.referrer_rolling_metrics_days,
    "referrer_channels": web.referrer_channels,
    "web_events_device_enrich": web.web_events_device_enrich,
    "web_events_typed_join": web.web_events_typed_join,
    "user_device_activity": web.user_device_activity,
    "user_device_rollup": web.user_device_rollup,
    "device_user_rollup": web.device_user_rollup,
    "ingest_web_events": web.ingest_web_events,
    "host_daily_visitors_approx": web.host_daily_visitors_approx,
    "host_weekly_visitors_approx": web.host_weekly_visitors_approx,
    "retention_by_cohort_week": web.retention_by_cohort_week,
    "web_history_bootstrap": web.web_history_bootstrap,
    "daily_web_refresh": web.daily_web_refresh,
    # actors
    "actors_cumulate_year": actors.actors_cumulate_year,
    "actors_backfill": actors.actors_backfill,
    "actors_history_scd_backfill": actors.actors_history_scd_backfill,
    "actors_history_scd_incremental": actors.actors_history_scd_incremental,
    "actor_films_key_check": actors.actor_films_key_check,
    "film_cast_standing": actors.film_cast_standing,
    # players
    "player_scoring_class": players.player_scoring_class,
    "players_backfill": players.players_backfill,
    "players_cumulate_season": players.players_cumulate_season,
    "players_unnest": players.players_unnest,
    "player_improvement_ratio": players.player_improvement_ratio,
    "player_scoring_streaks": players.player_scoring_streaks,
    "players_scd_backfill": players.players_scd_backfill,
    "players_scd_incremental": players.players_scd_incremental,
    "player_state_transitions": players.player_state_transitions,
    "player_seasons_contract_check": players.player_seasons_contract_check,
    "season_refresh": players.season_refresh,
    "player_states_season": players.player_states_season,
    # matches
    "write_bucketed_matches": matches.write_bucketed_matches,
    "match_bucketed_join": matches.match_bucketed_join,
    "match_star_join": matches.match_star_join,
    "top_kills_per_game_player": matches.top_kills_per_game_player,
    "most_played_playlist": matches.most_played_playlist,
    "most_played_map": matches.most_played_map,
    "top_map_for_killing_spree": matches.top_map_for_killing_spree,
    "match_dashboard": matches.match_dashboard,
    # layout
    "sorted_layout_write": layout.sorted_layout_write,
    "table_file_stats": layout.table_file_stats,
    "compare_sort_layouts": layout.compare_sort_layouts,
    # experiments and KPIs
    "assign_variants": experiments.assign_variants,
    "experiment_conversion": experiments.experiment_conversion,
    "experiment_readout": experiments.experiment_readout,
    "kpi_rollup": experiments.kpi_rollup,
    "acquisition_channel_value": value.acquisition_channel_value,
    "experiment_daily_kpis": value.experiment_daily_kpis,
    # clickstream
    "parse_traffic_stream": traffic.parse_traffic_stream,
    "host_hits_5min": traffic.host_hits_5min,
    "host_referrer_hits_5min": traffic.host_referrer_hits_5min,
    "ip_host_sessions": traffic.ip_host_sessions,
    "session_stats_by_host": traffic.session_stats_by_host,
    "ip_host_sessions_batch": traffic.ip_host_sessions_batch,
    "traffic_landing_daily": traffic.traffic_landing_daily,
    "traffic_geo_enrich": traffic.traffic_geo_enrich,
    "process_traffic_stream": traffic.process_traffic_stream,
    "traffic_to_json_topic": traffic.traffic_to_json_topic,
    "stream_batch_equivalence": traffic.stream_batch_equivalence,
}
