"""The hand-worked report example, end to end through the four dashboard tables."""

from __future__ import annotations

import pytest

from wavekit.plans import report

WAVE = "W3"


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_extended_summary_measures(spark, golden):
    ext = report.summary_extend(spark, golden, WAVE)
    got = {r["CELLNAME"]: (r["W3_UE_all"], r["Bev_W3"], r["Tob_W3"]) for r in ext.collect()}
    assert got == {
        "North Urban Grocery": (22.0, 22.0, 12.0),
        "North Urban Café": (8.0, None, 8.0),
        "South Rural Kiosk": (20.0, 0.0, None),
        "East Urban Kiosk": (None, None, None),
    }


def test_universe_long(spark, golden):
    out = report.universe_long(spark, golden, WAVE)
    rows = out.collect()
    assert len(rows) == 17
    assert len(out.columns) == 16
    assert "Drug_reported" not in out.columns and "Liquor_reported" not in out.columns
    assert sum(r["Universe"] for r in rows) == 217
    per_cell = {}
    for r in rows:
        per_cell[r["CELLNAME"]] = per_cell.get(r["CELLNAME"], 0) + 1
    assert per_cell == {"North Urban Grocery": 8, "North Urban Café": 5, "South Rural Kiosk": 3,
                        "East Urban Kiosk": 1}
    assert {r["CHAIN"] for r in rows if r["CELLNAME"] == "North Urban Café"} == {"0"}
    assert {r["STD_MBD"] for r in rows if r["CELLNAME"] == "East Urban Kiosk"} == {"0"}
    assert [r["Index"] for r in rows].count("FOOD") == 1
    assert all(r["Universe"] > 0 for r in rows)


def test_wave_differences(spark, golden):
    rows = report.wave_differences(spark, golden, WAVE).collect()
    assert len(rows) == 12
    assert all(r["RD"] == "% " + r["AD"] and r["RD_index"] == r["AD_index"] for r in rows)
    got = {(r["AD"], r["STD_MBD"], r["Urbanity"]):
           (r["Absolute Difference value"], r["Relative Difference value"]) for r in rows}
    expected = {
        ("W1_UE_all vs W2_UE_all", "North", "Urban"): (-15, -100 / 3),
        ("W1_UE_all vs W2_UE_all", "South", "Rural"): (-5, -100),
        ("W1_UE_all vs W2_UE_all", "0", "Urban"): (10, 0),
        ("W2_UE_all vs W3_UE_all", "North", "Urban"): (15, 50),
        ("W2_UE_all vs W3_UE_all", "South", "Rural"): (-15, -75),
        ("W2_UE_all vs W3_UE_all", "0", "Urban"): (0, 0),
        ("Bev_W2 vs Bev_W3", "North", "Urban"): (-11, -50),
        ("Bev_W2 vs Bev_W3", "South", "Rural"): (4, 0),
        ("Bev_W2 vs Bev_W3", "0", "Urban"): (0, 0),
        ("Tob_W2 vs Tob_W3", "North", "Urban"): (-5, -25),
        ("Tob_W2 vs Tob_W3", "South", "Rural"): (0, 0),
        ("Tob_W2 vs Tob_W3", "0", "Urban"): (0, 0),
    }
    assert got.keys() == expected.keys()
    for k, (a, r) in expected.items():
        assert got[k][0] == pytest.approx(a)
        assert got[k][1] == pytest.approx(r)


def test_contributions_long(spark, golden):
    rows = report.contributions_long(spark, golden, WAVE).collect()
    assert len(rows) == 9
    got = {(r["variable_contri"], r["STD_MBD_contri"], r["Urbanity_contri"]): r["value_contri"]
           for r in rows}
    expected = {"W1_UE_all_UniContri": (75, 0, 25), "W2_UE_all_UniContri": (90, 10, 0),
                "W3_UE_all_UniContri": (60, 40, 0)}
    groups = (("North", "Urban"), ("South", "Rural"), ("0", "Urban"))
    for label, values in expected.items():
        for (region, urbanity), v in zip(groups, values):
            assert got[(label, region, urbanity)] == pytest.approx(v)


def test_comparison_wide(spark, golden):
    out = report.comparison_wide(spark, golden, WAVE)
    assert len(out.columns) == 23
    rows = by_key(out.collect(), "STD_MBD", "Urbanity")
    assert len(rows) == 3
    north = rows[("North", "Urban")]
    assert [north[c] for c in ("W1_UE_all", "W2_UE_all", "W3_UE_all", "Bev_W2", "Bev_W3", "Tob_W2",
                               "Tob_W3", "CBA_PREV_COUNTS", "CBA_CURR_YR")] == [30, 45, 30, 11, 22, 15,
                                                                                 20, 8, 10]
    assert north["% CBA Growth"] == pytest.approx(0.25)
    assert rows[("0", "Urban")]["% CBA Growth"] == pytest.approx(-0.5)
    south = rows[("South", "Rural")]
    assert south["% CBA Growth"] is None
    # A zero denominator is undefined here, not 0 as in the long table.
    assert south["% Bev_W2 vs Bev_W3"] is None
    assert south["Bev_W2 vs Bev_W3"] == 4
    assert south["W3_UE_all_UniContri"] == pytest.approx(40)
    assert rows[("0", "Urban")]["% W1_UE_all vs W2_UE_all"] is None


def test_registry_and_pairs(spark, golden):
    reg = [(r["ordinal"], r["measure"], r["family"])
           for r in report.registry_prepare(spark, golden, WAVE).orderBy("ordinal").collect()]
    assert reg == [(0, "W1_UE_all", "FMCG"), (1, "W2_UE_all", "FMCG"), (2, "Bev_W2", "BEV"),
                   (3, "Tob_W2", "TOB"), (4, "Food_W2", "FOOD"), (5, "Bev_W3", "BEV"),
                   (6, "Tob_W3", "TOB"), (7, "W3_UE_all", "FMCG")]
    pairs = {(r["family"], r["label"]) for r in report.adjacent_pairs(spark, golden, WAVE).collect()}
    assert pairs == {("FMCG", "W1_UE_all vs W2_UE_all"), ("FMCG", "W2_UE_all vs W3_UE_all"),
                     ("BEV", "Bev_W2 vs Bev_W3"), ("TOB", "Tob_W2 vs Tob_W3")}
