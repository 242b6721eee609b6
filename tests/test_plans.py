"""Physical plans: lookups broadcast, one survey scan and shuffle, filters at the scan, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from wavekit.plans import history, quality, report, sheet, survey_rows


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def operators(plan: str, name: str) -> int:
    """Number of operators called ``name`` in the plan's numbered details."""
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.M))


def scans_of(plan: str, table: str) -> int:
    return len(re.findall(rf"Location: InMemoryFileIndex \[[^\]]*/{table}\.parquet\]", plan))


def test_cell_totals_broadcast_lookups_and_shuffle_once(spark, sf001):
    plan = plan_text(report.wave_cell_totals(spark, sf001))
    assert operators(plan, "BroadcastHashJoin") == 3
    assert operators(plan, "SortMergeJoin") == 0
    assert operators(plan, "Exchange") == 1
    assert "PushedFilters: [IsNotNull(WAVE), EqualTo(WAVE,W1516)]" in plan
    assert scans_of(plan, "outlet_survey") == 1


def test_survey_read_schema_is_pruned(spark, sf001):
    plan = plan_text(report.wave_cell_totals(spark, sf001))
    schema = re.search(r"ReadSchema: (struct<[^\n]*PSU_STRATUM[^\n]*>)", plan).group(1)
    assert "INTERVIEWER_NOTE" not in schema and "SUBMITTED_AT" not in schema


def test_extended_summary_scans_the_survey_once(spark, sf001):
    plan = plan_text(report.summary_extend(spark, sf001))
    assert scans_of(plan, "outlet_survey") == 1


JOBS = [report.registry_prepare, report.survey_standardise, report.wave_cell_totals,
        report.summary_extend, report.universe_long, report.wave_differences,
        report.contributions_long, report.comparison_wide, report.adjacent_pairs,
        sheet.rollup_measures, sheet.share_of_total, sheet.unpivot_measures,
        survey_rows.apply_crosswalk, survey_rows.cell_key, history.wave_history_totals,
        history.summary_rebuild, history.summary_reconciliation, history.late_row_restatement,
        quality.survey_quality_profile, quality.duplicate_records_report,
        quality.cell_totals_current_records, quality.psu_coverage_approx,
        quality.unmatched_rows_report]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_plan(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
               "PythonUDF"):
        assert op not in plan
