"""Whole-job laws on the small tables, where no reference SQL states the result."""

from __future__ import annotations

import os

from panelwright.plans import jobs


def test_build_panel_is_bulk_and_paged_runs_together(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    bulk = jobs.fetch_panel_from_bulk(spark, d)
    paged = jobs.fetch_panel_from_pages(spark, d)
    both = jobs.build_panel(spark, d)
    assert both.columns == ["run_id", "entity", "period", "inflation", "gdp_growth"]
    assert both.exceptAll(bulk.unionByName(paged)).count() == 0
    assert bulk.unionByName(paged).exceptAll(both).count() == 0
    assert bulk.select("run_id").intersect(paged.select("run_id")).count() == 0


def test_upsert_latest_equals_one_pass_current_panel(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    a = jobs.panel_upsert_latest(spark, d)
    b = jobs.current_panel(spark, d).select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rank_importances_orders_each_entity(spark, data_root):
    ranked = jobs.rank_importances(spark, os.path.join(data_root, "sf0.001")).collect()
    by_entity: dict[str, list] = {}
    for r in ranked:
        by_entity.setdefault(r.entity, []).append((r["rank"], r.importance))
    for rows in by_entity.values():
        rows.sort()
        assert [k for k, _ in rows] == list(range(1, len(rows) + 1))
        assert all(a >= b for (_, a), (_, b) in zip(rows, rows[1:]))
