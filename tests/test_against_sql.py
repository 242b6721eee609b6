"""Every job that SQL can state is compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_over
from wavekit.plans import corrections, drilldown, estimation, exports, fieldwork, history, quality, report, sheet, suggestions, survey_rows
from wavekit.plans.inputs import DEFAULT_WAVE
from wavekit.plans.sql_common import extended_summary_cte, prepared_registry_cte
from wavekit.streaming import jobs

CASES = [
    (report.registry_prepare, report.REGISTRY_PREPARE_SQL),
    (report.survey_standardise, report.SURVEY_STANDARDISE_SQL),
    (report.wave_cell_totals, report.WAVE_CELL_TOTALS_SQL),
    (report.summary_extend, report.SUMMARY_EXTEND_SQL),
    (report.universe_long, report.UNIVERSE_LONG_SQL),
    (report.wave_differences, report.WAVE_DIFFERENCES_SQL),
    (report.contributions_long, report.CONTRIBUTIONS_LONG_SQL),
    (report.adjacent_pairs, report.ADJACENT_PAIRS_SQL),
    (report.family_measures, report.FAMILY_MEASURES_SQL),
    (exports.survey_ingest, exports.TYPED_SURVEY_SQL),
    (sheet.summary_load, sheet.SUMMARY_LOAD_SQL),
    (sheet.mapping_split, sheet.MAPPING_SPLIT_SQL),
    (sheet.absolute_differences, sheet.ABSOLUTE_DIFFERENCES_SQL),
    (sheet.relative_differences, sheet.RELATIVE_DIFFERENCES_SQL),
    (sheet.share_of_total, sheet.SHARE_OF_TOTAL_SQL),
    (sheet.growth_ratio, sheet.GROWTH_RATIO_SQL),
    (sheet.unpivot_measures, sheet.UNPIVOT_MEASURES_SQL),
    (survey_rows.round_half_even, survey_rows.ROUND_HALF_EVEN_SQL),
    (survey_rows.stratum_prefix, survey_rows.STRATUM_PREFIX_SQL),
    (survey_rows.apply_crosswalk, survey_rows.APPLY_CROSSWALK_SQL),
    (survey_rows.cell_key, survey_rows.CELL_KEY_SQL),
    (survey_rows.filter_flag, survey_rows.FILTER_FLAG_SQL),
    (history.wave_history_totals, history.WAVE_HISTORY_TOTALS_SQL),
    (jobs.cell_totals_stream, history.WAVE_HISTORY_TOTALS_SQL),
    (history.national_wave_totals, history.NATIONAL_WAVE_TOTALS_SQL),
    (history.summary_reconciliation, history.SUMMARY_RECONCILIATION_SQL),
    (history.cell_wave_growth, history.CELL_WAVE_GROWTH_SQL),
    (history.late_rows_by_wave, history.LATE_ROWS_BY_WAVE_SQL),
    (history.late_row_restatement, history.LATE_ROW_RESTATEMENT_SQL),
    (history.wave_label_audit, history.WAVE_LABEL_AUDIT_SQL),
    (fieldwork.cell_total_precision, fieldwork.CELL_TOTAL_PRECISION_SQL),
    (fieldwork.fieldwork_progress, fieldwork.FIELDWORK_PROGRESS_SQL),
    (fieldwork.like_for_like_growth, fieldwork.LIKE_FOR_LIKE_GROWTH_SQL),
    (estimation.wave_difference_ranges, estimation.WAVE_DIFFERENCE_RANGES_SQL),
    (estimation.estimate_outliers, estimation.ESTIMATE_OUTLIERS_SQL),
    (drilldown.universe_subtotals, drilldown.UNIVERSE_SUBTOTALS_SQL),
    (suggestions.code_label_suggestions, suggestions.CODE_LABEL_SUGGESTIONS_SQL),
    (corrections.wave_label_repair, corrections.WAVE_LABEL_REPAIR_SQL),
    (quality.survey_quality_profile, quality.SURVEY_QUALITY_PROFILE_SQL),
    (quality.duplicate_records_report, quality.DUPLICATE_RECORDS_REPORT_SQL),
    (quality.unmatched_rows_report, quality.UNMATCHED_ROWS_REPORT_SQL),
    (quality.mapping_validation, quality.MAPPING_VALIDATION_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.rsplit('.', 1)[1]}.{j.__name__}"
                                              for j, _ in CASES])
def test_job_matches_sql(spark, folder, con, job, sql):
    problem = diff(job(spark, folder), con, sql)
    assert problem is None, problem


def rebuild_sql(con) -> str:
    """DuckDB statement of the rebuilt summary for the waves this folder's calendar holds."""
    waves = [r[0] for r in con.execute("SELECT wave FROM wave_schedule ORDER BY wave_seq").fetchall()]
    cols = []
    for w in waves:
        cols += [f"max(CASE WHEN WAVE = '{w}' THEN total END) AS \"{w}_UE_all\"",
                 f"max(CASE WHEN WAVE = '{w}' THEN bev END) AS \"Bev_{w}\"",
                 f"max(CASE WHEN WAVE = '{w}' THEN tob END) AS \"Tob_{w}\""]
    listed = ", ".join(f"'{w}'" for w in waves)
    return (f"WITH h AS ({history.WAVE_HISTORY_TOTALS_SQL}) "
            f"SELECT CELLNAME, {', '.join(cols)} FROM h WHERE WAVE IN ({listed}) GROUP BY CELLNAME")


def test_summary_rebuild_matches_sql(spark, folder, con):
    problem = diff(history.summary_rebuild(spark, folder), con, rebuild_sql(con))
    assert problem is None, problem


def comparison_wide_sql(con) -> str:
    """DuckDB statement of the wide comparison, its columns derived from DuckDB's registry."""
    prepared = f"WITH {prepared_registry_cte(DEFAULT_WAVE)} SELECT measure, family FROM prepared ORDER BY ordinal"
    entries = [(m, f) for m, f in con.execute(prepared).fetchall() if m is not None]
    by_family = {fam: [m for m, f in entries if f == fam] for fam in ("FMCG", "BEV", "TOB")}
    summed = []
    for fam in ("FMCG", "BEV", "TOB"):
        summed += [m for m in by_family[fam] if m not in summed]
    summed += [c for c in ("CBA_PREV_COUNTS", "CBA_CURR_YR") if c not in summed]
    pairs = [(a, b) for fam in ("FMCG", "BEV", "TOB")
             for a, b in zip(by_family[fam], by_family[fam][1:])]

    def q(name):
        return '"' + name.replace('"', '""') + '"'

    sums = ", ".join(f"sum(coalesce({q(m)}, 0))::DOUBLE AS {q(m)}" for m in summed)
    cols = ["STD_MBD", "Urbanity", *[q(m) for m in summed],
            'CBA_CURR_YR / nullif(CBA_PREV_COUNTS, 0) - 1 AS "% CBA Growth"']
    cols += [f"{q(a)} - {q(b)} AS {q(a + ' vs ' + b)}" for a, b in pairs]
    cols += [f"({q(a)} / nullif({q(b)}, 0) - 1) * 100 AS {q('% ' + a + ' vs ' + b)}" for a, b in pairs]
    cols += [f"{q(m)} / nullif(sum({q(m)}) OVER (), 0) * 100 AS {q(m + '_UniContri')}"
             for m in by_family["FMCG"]]
    return (f"WITH {extended_summary_cte(DEFAULT_WAVE)}, "
            f"groups AS (SELECT coalesce(STD_MBD, '0') AS STD_MBD, coalesce(Urbanity, '0') AS Urbanity, "
            f"{sums} FROM extended GROUP BY ALL) "
            f"SELECT {', '.join(cols)} FROM groups")


def test_comparison_wide_matches_sql(spark, folder, con):
    problem = diff(report.comparison_wide(spark, folder), con, comparison_wide_sql(con))
    assert problem is None, problem
