"""Streaks, team vertices and sums over month arrays on rows made up for the tests."""

from strata.operators.activity import sum_array_positions
from strata.operators.scd import scd2_streaks


def test_streaks_break_on_change_and_on_return(spark):
    tiers = {"Ilka": {2011: "star", 2012: "star", 2013: "average", 2014: "star"}, "Tomé": {2012: "bad"}}
    rows = [(name, year, tier) for name, years in tiers.items() for year, tier in years.items()]
    runs = scd2_streaks(spark.createDataFrame(rows, "name string, season bigint, tier string"),
                        ["name"], "season", ["tier"], "first", "last")
    found = {(r["name"], r["tier"], r["first"], r["last"]) for r in runs.collect()}
    assert found == {("Ilka", "star", 2011, 2012), ("Ilka", "average", 2013, 2013),
                     ("Ilka", "star", 2014, 2014), ("Tomé", "bad", 2012, 2012)}


def test_sums_over_positions_of_month_arrays(spark):
    rows = spark.createDataFrame([("feb", [4, 0, 9, 1]), ("feb", [10]), ("feb", [None, 2]), ("mar", [])],
                                 "month string, hits array<bigint>")
    sums = sum_array_positions(rows, ["month"], "hits", {"day_1": 1, "day_2": 2, "day_4": 4})
    assert {r["month"]: (r.day_1, r.day_2, r.day_4) for r in sums.collect()} == {"feb": (14, 2, 1), "mar": (0, 0, 0)}
