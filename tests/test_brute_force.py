"""Queries without reference SQL, checked against plain pandas over collected rows."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reference_stats import normal_two_sided, t_two_sided
from strata.plans import experiments
from strata.sources.tables import read_table


def _events(spark, data_dir):
    """Known-user events as pandas (NULL ids filtered first, so ids stay exact int64)."""
    return read_table(spark, data_dir, "web_events").where(F.col("user_id").isNotNull()).toPandas()


def test_experiment_readout_by_hand(spark, sf_small):
    ev = _events(spark, sf_small)
    cells = {r.user_id: r.variant for r in experiments.assign_variants(spark, sf_small).collect()}
    rows = []
    for user, g in ev.groupby("user_id"):
        first = g.event_time.min()
        goal = g[g.url == "/signup"].event_time
        rows.append({"variant": cells[user], "converted": float((goal > first).any()),
                     "hits": float(len(g))})
    users = pd.DataFrame(rows)
    got = {(r.metric, r.variant): r for r in experiments.experiment_readout(spark, sf_small)
           .collect()}
    for metric in ("converted", "hits"):
        ctrl = users[users.variant == "control"][metric]
        cell = users[users.variant == "treatment"][metric]
        r = got[(metric, "treatment")]
        assert (r.n, r.control_n) == (len(cell), len(ctrl))
        assert r.mean == pytest.approx(cell.mean()) and r.control_mean == pytest.approx(ctrl.mean())
        assert r.lift == pytest.approx((cell.mean() - ctrl.mean()) / ctrl.mean())
        if metric == "converted":
            p = (cell.sum() + ctrl.sum()) / (len(cell) + len(ctrl))
            z = (cell.mean() - ctrl.mean()) / math.sqrt(p * (1 - p) * (1 / len(cell) + 1 / len(ctrl)))
            assert r.statistic == pytest.approx(z)
            assert r.p_value == pytest.approx(normal_two_sided(z), rel=1e-6)
        else:
            v1, v2, n1, n2 = cell.var(), ctrl.var(), len(cell), len(ctrl)
            t = (cell.mean() - ctrl.mean()) / math.sqrt(v1 / n1 + v2 / n2)
            dof = (v1 / n1 + v2 / n2) ** 2 / ((v1 / n1) ** 2 / (n1 - 1) + (v2 / n2) ** 2 / (n2 - 1))
            assert r.statistic == pytest.approx(t)
            assert r.p_value == pytest.approx(t_two_sided(t, dof), rel=1e-6)


def test_kpi_rollup_by_hand(spark, sf_small):
    ev = _events(spark, sf_small)
    ev["month"] = ev.event_time.dt.to_period("M").dt.start_time.dt.date  # session time is UTC
    first_month = ev.groupby("user_id").month.min()
    got = {(r.month, r.level, r.host): r for r in experiments.kpi_rollup(spark, sf_small).collect()}
    overall = ev.groupby("month")
    for month, g in overall:
        r = got[(month, "overall", None)]
        assert r.active_users == g.user_id.nunique()
        assert r.hits == len(g)
        assert r.signups == int((g.url == "/signup").sum())
        assert r.new_users == int((first_month[g.user_id.unique()] == month).sum())
    for (month, host), g in ev.groupby(["month", "host"]):
        r = got[(month, "host", host)]
        assert (r.active_users, r.hits) == (g.user_id.nunique(), len(g))


def test_layout_rows_read_back_whole(spark, sf_small):
    from strata.plans import layout
    out = layout.sorted_layout_write(spark, sf_small)
    src = read_table(spark, sf_small, "web_events")
    assert out.drop("event_date").exceptAll(src).count() == 0
    assert src.exceptAll(out.drop("event_date")).count() == 0
    stats = layout.table_file_stats(spark, sf_small).first()
    assert stats.num_rows == src.count() and stats.total_bytes > 0
    sizes = layout.compare_sort_layouts(spark, sf_small).collect()
    assert {r.table_name for r in sizes} == {"web_events", "matches"}
    assert all(r.total_bytes > 0 for r in sizes)


def test_kpi_unit_economics(spark, sf_small):
    plain = {(r.month, r.level, r.host): r for r in experiments.kpi_rollup(spark, sf_small)
             .collect()}
    priced = experiments.kpi_rollup(spark, sf_small, revenue_per_conversion=12.5,
                                    cost_per_hit=0.01).collect()
    assert len(priced) == len(plain)
    for r in priced:
        base = plain[(r.month, r.level, r.host)]
        assert r.revenue == pytest.approx(base.signups * 12.5)
        assert r.cost == pytest.approx(base.hits * 0.01)
        assert r.profit == pytest.approx(r.revenue - r.cost)
        assert r.profit_per_active_user == pytest.approx(r.profit / base.active_users)
