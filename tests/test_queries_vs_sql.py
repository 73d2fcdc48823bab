"""Every query with check SQL gives the same rows as DuckDB over the same tables.

Run over the sf0.01 and sf0.1 tables and over the small copy with nulls,
repeated rows and repeated keys.  Ordered queries are compared in order, the
rest as multisets.
"""

from __future__ import annotations

import os

import pytest

from racelens.operators import (audit, championship, constructors, drivers, leadership, pace, races, results,
                                season_points, standings, strategy, streaks, timing)
from racelens.plans import season_summary
from racelens.streaming import live_points

from .conftest import data_root, duck_over, rows_of, sort_key

# (query, job over a data folder, check SQL, compared in order)
CASES = [
    ("typed_results", results.run_typed_results, results.TYPED_RESULTS_SQL, False),
    ("typed_sprint_results", results.run_typed_sprint_results, results.TYPED_SPRINT_RESULTS_SQL, False),
    ("lookup_points", results.run_lookup_points, results.LOOKUP_POINTS_SQL, False),
    ("failure_statuses", results.run_failure_statuses, results.FAILURE_STATUSES_SQL, False),
    ("season_last_races", results.run_season_last_races, results.SEASON_LAST_RACES_SQL, False),
    ("summary_stats", results.run_summary_stats, results.SUMMARY_STATS_SQL, False),
    ("driver_details", drivers.run_driver_details, drivers.DRIVER_DETAILS_SQL, False),
    ("driver_career_stats", drivers.run_driver_career_stats, drivers.DRIVER_CAREER_STATS_SQL, True),
    ("driver_career_stats_null_as_zero", drivers.run_driver_career_stats_null_as_zero,
     drivers.DRIVER_CAREER_STATS_NULL_AS_ZERO_SQL, True),
    ("driver_normalized_points", drivers.run_driver_normalized_points,
     drivers.DRIVER_NORMALIZED_POINTS_SQL, False),
    ("top_normalized_points", drivers.run_top_normalized_points, drivers.TOP_NORMALIZED_POINTS_SQL, True),
    ("driver_yearly_progression", drivers.run_driver_yearly_progression,
     drivers.DRIVER_YEARLY_PROGRESSION_SQL, True),
    ("driver_dnf_stats", drivers.run_driver_dnf_stats, drivers.DRIVER_DNF_STATS_SQL, False),
    ("top_dnf_rate", drivers.run_top_dnf_rate, drivers.TOP_DNF_RATE_SQL, True),
    ("driver_grid_performance", drivers.run_driver_grid_performance,
     drivers.DRIVER_GRID_PERFORMANCE_SQL, False),
    ("top_grid_gain", drivers.run_top_grid_gain, drivers.TOP_GRID_GAIN_SQL, True),
    ("teammate_comparison", drivers.run_teammate_comparison, drivers.TEAMMATE_COMPARISON_SQL, False),
    ("teammate_wins", drivers.run_teammate_wins, drivers.TEAMMATE_WINS_SQL, True),
    ("driver_grid_vs_finish", drivers.run_driver_grid_vs_finish, drivers.DRIVER_GRID_VS_FINISH_SQL, False),
    ("drivers_losing_positions", drivers.run_drivers_losing_positions,
     drivers.DRIVERS_LOSING_POSITIONS_SQL, True),
    ("constructor_season_points", constructors.run_constructor_season_points,
     constructors.CONSTRUCTOR_SEASON_POINTS_SQL, False),
    ("constructor_champions", constructors.run_constructor_champions,
     constructors.CONSTRUCTOR_CHAMPIONS_SQL, True),
    ("constructor_season_avg_points", constructors.run_constructor_season_avg_points,
     constructors.CONSTRUCTOR_SEASON_AVG_POINTS_SQL, False),
    ("top_avg_points_per_race", constructors.run_top_avg_points_per_race,
     constructors.TOP_AVG_POINTS_PER_RACE_SQL, True),
    ("constructor_decade_points", constructors.run_constructor_decade_points,
     constructors.CONSTRUCTOR_DECADE_POINTS_SQL, False),
    ("decade_champions", constructors.run_decade_champions, constructors.DECADE_CHAMPIONS_SQL, True),
    ("constructor_head_to_head", constructors.run_constructor_head_to_head,
     constructors.CONSTRUCTOR_HEAD_TO_HEAD_SQL, True),
    ("driver_constructor_combos", constructors.run_driver_constructor_combos,
     constructors.DRIVER_CONSTRUCTOR_COMBOS_SQL, False),
    ("top_driver_constructor_combos", constructors.run_top_driver_constructor_combos,
     constructors.TOP_DRIVER_CONSTRUCTOR_COMBOS_SQL, True),
    ("race_retirements", races.run_race_retirements, races.RACE_RETIREMENTS_SQL, False),
    ("top_retirement_races", races.run_top_retirement_races, races.TOP_RETIREMENT_RACES_SQL, True),
    ("race_overtakes", races.run_race_overtakes, races.RACE_OVERTAKES_SQL, False),
    ("top_overtake_races", races.run_top_overtake_races, races.TOP_OVERTAKE_RACES_SQL, True),
    ("circuit_dnf_rates", races.run_circuit_dnf_rates, races.CIRCUIT_DNF_RATES_SQL, False),
    ("top_circuit_dnf_rates", races.run_top_circuit_dnf_rates, races.TOP_CIRCUIT_DNF_RATES_SQL, True),
    ("driver_circuit_performance", races.run_driver_circuit_performance,
     races.DRIVER_CIRCUIT_PERFORMANCE_SQL, False),
    ("circuit_specialists", races.run_circuit_specialists, races.CIRCUIT_SPECIALISTS_SQL, True),
    ("sprint_vs_race_winners", races.run_sprint_vs_race_winners, races.SPRINT_VS_RACE_WINNERS_SQL, True),
    ("sprint_winner_match", races.run_sprint_winner_match, races.SPRINT_WINNER_MATCH_SQL, True),
    ("driver_laptime_performance", timing.run_driver_laptime_performance,
     timing.DRIVER_LAPTIME_PERFORMANCE_SQL, False),
    ("fastest_avg_laps", timing.run_fastest_avg_laps, timing.FASTEST_AVG_LAPS_SQL, True),
    ("driver_pitstop_stats", timing.run_driver_pitstop_stats, timing.DRIVER_PITSTOP_STATS_SQL, False),
    ("most_pitstops_in_race", timing.run_most_pitstops_in_race, timing.MOST_PITSTOPS_IN_RACE_SQL, True),
    ("team_pitstop_performance", timing.run_team_pitstop_performance,
     timing.TEAM_PITSTOP_PERFORMANCE_SQL, False),
    ("team_pit_season_first10", timing.run_team_pit_season_first10,
     timing.TEAM_PIT_SEASON_FIRST10_SQL, True),
    ("pit_crew_by_circuit", timing.run_pit_crew_by_circuit, timing.PIT_CREW_BY_CIRCUIT_SQL, True),
    ("pitstop_strategy", timing.run_pitstop_strategy, timing.PITSTOP_STRATEGY_SQL, False),
    ("pit_lap_histogram", timing.run_pit_lap_histogram, timing.PIT_LAP_HISTOGRAM_SQL, True),
    ("championship_leadership", championship.run_championship_leadership,
     championship.CHAMPIONSHIP_LEADERSHIP_SQL, False),
    ("midseason_leader_vs_champion", championship.run_midseason_leader_vs_champion,
     championship.MIDSEASON_LEADER_VS_CHAMPION_SQL, True),
    ("back_to_back_constructor_titles", championship.run_back_to_back_constructor_titles,
     championship.BACK_TO_BACK_CONSTRUCTOR_TITLES_SQL, True),
    ("title_fight_gaps", championship.run_title_fight_gaps, championship.TITLE_FIGHT_GAPS_SQL, False),
    ("close_title_deciders", championship.run_close_title_deciders,
     championship.CLOSE_TITLE_DECIDERS_SQL, True),
    ("driver_season_summary", season_summary.run_driver_season_summary,
     season_summary.DRIVER_SEASON_SUMMARY_SQL, False),
    ("live_season_points", live_points.run_live_season_points, live_points.LIVE_SEASON_POINTS_SQL,
     False),
    ("fastest_lap_records", timing.run_fastest_lap_records, timing.FASTEST_LAP_RECORDS_SQL, False),
    ("driver_points_progression", standings.run_driver_points_progression,
     standings.DRIVER_POINTS_PROGRESSION_SQL, False),
    ("standings_consistency", standings.run_standings_consistency,
     standings.STANDINGS_CONSISTENCY_SQL, False),
    ("driver_laps_led", leadership.run_driver_laps_led, leadership.DRIVER_LAPS_LED_SQL, False),
    ("race_lead_changes", leadership.run_race_lead_changes, leadership.RACE_LEAD_CHANGES_SQL, False),
    ("constructor_standings_consistency", standings.run_constructor_standings_consistency,
     standings.CONSTRUCTOR_STANDINGS_CONSISTENCY_SQL, False),
    ("grid_position_outcomes", races.run_grid_position_outcomes, races.GRID_POSITION_OUTCOMES_SQL,
     False),
    ("constructor_points_progression", standings.run_constructor_points_progression,
     standings.CONSTRUCTOR_POINTS_PROGRESSION_SQL, False),
    ("constructor_dnf_stats", constructors.run_constructor_dnf_stats,
     constructors.CONSTRUCTOR_DNF_STATS_SQL, False),
    ("pit_stop_stints", timing.run_pit_stop_stints, timing.PIT_STOP_STINTS_SQL, False),
    ("constructor_circuit_totals", constructors.run_constructor_circuit_totals,
     constructors.CONSTRUCTOR_CIRCUIT_TOTALS_SQL, False),
    ("qualifying_vs_race_pace", pace.run_qualifying_vs_race_pace, pace.QUALIFYING_VS_RACE_PACE_SQL, False),
    ("title_deciding_races", season_points.run_title_deciding_races,
     season_points.TITLE_DECIDING_RACES_SQL, False),
    ("race_data_audit", audit.run_race_data_audit, audit.RACE_DATA_AUDIT_SQL, False),
    ("constructor_points_ledger", season_points.run_constructor_points_ledger,
     season_points.CONSTRUCTOR_POINTS_LEDGER_SQL, False),
    ("pit_window_rivals", strategy.run_pit_window_rivals, strategy.PIT_WINDOW_RIVALS_SQL, False),
    ("driver_streaks", streaks.run_driver_streaks, streaks.DRIVER_STREAKS_SQL, False),
]

# sf0.1 holds rare rows the smaller copies lack (an unclassified first place, for one).
FOLDERS = ["sf0.01", "odd", "sf0.1"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,check_sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_check_sql(spark, folder, name, job, check_sql, ordered):
    compare(spark, folder, job, check_sql, ordered)


# One row per lap: the largest copy would only test how fast Python compares rows.
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_race_trace_matches_check_sql(spark, folder):
    compare(spark, folder, pace.run_race_trace, pace.RACE_TRACE_SQL, False)


def compare(spark, folder, job, check_sql, ordered):
    path = os.path.join(data_root(), folder)
    df = job(spark, path)
    got = rows_of(df.collect())
    con = duck_over(path)
    cur = con.execute(check_sql)
    want_cols = [d[0] for d in cur.description]
    want = rows_of(cur.fetchall())
    assert df.columns == want_cols
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    assert len(got) == len(want)
    assert got == want
