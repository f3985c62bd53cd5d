"""Every report with an exact answer equals its reference SQL (DuckDB)."""

import pytest

from frames import diff, duck_rows, same, spark_rows
from gridwatch.plans import report_sql, reports

CASES = {
    "clean_occurrences": reports.clean_occurrences,
    "rejected_occurrences": reports.rejected_occurrences,
    "critical_sets": reports.critical_sets,
    "open_at": reports.open_at,
    "service_time": reports.service_time,
    "sla_status": reports.sla_status,
    "join_critical": reports.join_critical,
    "panorama": reports.panorama_at,
    "impact_breakdown": reports.impact_breakdown,
    "panorama_delta": reports.panorama_delta,
    "format_alerts": reports.format_alerts_at,
    "sla_breaches": reports.sla_breaches,
    "stale_open_occurrences": reports.stale_open_occurrences,
    "top_sets_by_ci": reports.top_sets_by_ci,
    "regional_rollup": reports.regional_rollup,
    "critical_share_by_regional": reports.critical_share_by_regional,
    "matrix_conflicts": reports.matrix_conflicts,
    "unmatched_sets": reports.unmatched_sets,
    "panorama_history": reports.panorama_history,
    "trend_streaks": reports.trend_streaks,
    "concurrent_peak": reports.concurrent_peak,
    "outage_episodes": reports.outage_episodes,
    "repeat_offenders": reports.repeat_offenders,
    "daily_set_activity": reports.daily_set_activity,
    "customer_minutes_interrupted": reports.customer_minutes_interrupted,
    "sla_compliance_monthly": reports.sla_compliance_monthly,
    "restore_time_by_set": reports.restore_time_by_set,
    "derive_change_feed": reports.derive_change_feed,
    "reconcile_feed": reports.reconcile_feed,
    "restate_panoramas": reports.restate_panoramas,
    "recover_rejected": reports.recover_rejected,
    "breach_risk": reports.breach_risk,
    "export_critical_occurrences": reports.export_critical_occurrences,
    "stream_set_sessions": reports.stream_set_sessions,
    "regional_open_timeline": reports.regional_open_timeline,
    "matrix_review": reports.matrix_review,
    "restoration_curve": reports.restoration_curve,
    "sets_failing_together": reports.sets_failing_together,
    "unusual_load": reports.unusual_load,
    "stream_restoration_times": reports.stream_restoration_times,
    "stream_sla_alarms": reports.stream_sla_alarms,
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_dir, folder, name):
    if not (data_dir / folder).exists():
        pytest.skip(f"no {folder} tables in the test data folder")
    path = str(data_dir / folder)
    got = spark_rows(CASES[name](spark, path))
    want = duck_rows(path, getattr(report_sql, f"{name.upper()}_SQL"))
    assert same(got, want), diff(got, want)
