"""Every report and check as a function of ``(spark, folder)``.

``folder`` holds ``submission_files``, ``submission_lines`` and ``expected_figures`` as
Parquet.  Each function builds its plan from the raw tables, so its work grows with them;
functions that publish something write it under a fresh folder of the session's shared
output location and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkpi.config import FOCUS_CODE
from panelkpi.operators import contributions as co
from panelkpi.operators import national as na
from panelkpi.operators import providers as pr
from panelkpi.operators import quality as qa
from panelkpi.operators import regions as rg
from panelkpi.operators import revisions as rv
from panelkpi.operators import resent as rs
from panelkpi.operators import series as se
from panelkpi.operators import variation as va
from panelkpi.operators.clean import rejected_rows as quarantine
from panelkpi.plans import arrivals, jobs
from panelkpi.plans.load import load
from panelkpi.session import output_dir
from panelkpi.sources import store


# --- raw and panel --------------------------------------------------------------------------


def raw_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Every submitted line as text under clean column names, bound by its own file's header."""
    return load(spark, folder).raw


def monthly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The typed provider-by-month panel: totals, undated and over-100 rows removed, repeats kept."""
    return load(spark, folder).panel


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows, written to their own table."""
    ld = load(spark, folder)
    out = output_dir(spark, "rejected_rows")
    store.write_table(quarantine(ld.raw), out, "rejected")
    return store.scan_table(spark, out, "rejected")


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: header count, missing and unknown headers, padding and reordering."""
    return qa.header_drift(load(spark, folder).subs.files)


def period_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct period text, the month it resolves to (null if none) and how many lines carry it."""
    return qa.period_dates(load(spark, folder).raw)


def unparseable_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Per measure column: non-blank cells that are not whole numbers, and blank cells."""
    return qa.unparseable_measures(load(spark, folder).raw)


def load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row: files, rows at each cleaning stage, month range and distinct providers."""
    return qa.load_profile(load(spark, folder).rows)


def file_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines loaded, removed at each stage and kept in the panel."""
    ld = load(spark, folder)
    return qa.file_load_profile(ld.subs.files, ld.rows)


def duplicate_provider_months(spark: SparkSession, folder: str) -> DataFrame:
    """Provider-months held more than once, with their row, file and name counts."""
    return qa.duplicate_provider_months(load(spark, folder).panel_with_source)


def file_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: the month it reports, days from that month's end to arrival, revision and late flags."""
    ld = load(spark, folder)
    return rv.file_arrival_lag(ld.panel_with_source, ld.subs.files)


def revision_upsert_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every delivered file into a fresh stored panel under the latest-file rule."""
    ld = load(spark, folder)
    out = output_dir(spark, "revision_upsert")
    return rv.upsert_into_store(rv.with_received_at(ld.panel_with_source, ld.subs.files), f"{out}/panel")


def revised_submission_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Provider-months reported by several files: first and last delivery's Type 1 breaches."""
    ld = load(spark, folder)
    return rv.revised_submission_changes(rv.with_received_at(ld.panel_with_source, ld.subs.files))


# --- quality -------------------------------------------------------------------------------


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest checks on the dated rows before the over-100 removal, one count per check and column."""
    return qa.quality_checks(load(spark, folder).dated)


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered non-zero ingest findings in print order."""
    return qa.quality_summary(qa.check_counts(load(spark, folder).dated))


def zero_breach_months(spark: SparkSession, folder: str) -> DataFrame:
    """Suspected non-submissions: count, Type 1 volume and month labels."""
    return qa.zero_breach_months(load(spark, folder).dated)


def audit_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The audit's seven counts on the final panel."""
    return qa.audit_checks(load(spark, folder).panel)


def renamed_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Codes seen under more than one name, with their number of names."""
    return qa.renamed_providers(load(spark, folder).panel)


def distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct code and name pairs of the panel."""
    return qa.distinct_names(load(spark, folder).panel)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The gate's verdict rows; ``quality.enforce_quality_gate`` raises on them."""
    return qa.quality_gate(qa.audit_checks(load(spark, folder).panel))


def headline_figures(spark: SparkSession, folder: str, code: str = FOCUS_CODE) -> DataFrame:
    """The six quoted headline figures as metric and value."""
    ld = load(spark, folder)
    return qa.headline_figures(ld.panel, None, code)


def reconcile_figures(spark: SparkSession, folder: str, code: str = FOCUS_CODE) -> DataFrame:
    """Every comparison; ``quality.enforce_reconciliation`` raises naming the mismatches."""
    ld = load(spark, folder)
    return qa.reconcile_figures(ld.expected, qa.headline_figures(ld.panel, None, code))


def zero_breach_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """The national mean monthly rate with and without suspected non-submissions."""
    return qa.zero_breach_sensitivity(load(spark, folder).panel)


# --- national ------------------------------------------------------------------------------


def national_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """One national row per month: summed activity and the pooled Type 1 rate."""
    return load(spark, folder).national


def national_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Months, mean monthly attendances, mean of monthly rates and the gap to target."""
    return na.national_headlines(load(spark, folder).national)


def year_on_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per financial year: average monthly attendances and rate, 12-hour waits, admissions."""
    return na.year_on_year(load(spark, folder).national)


def year_on_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per financial year: mean monthly rate, total attendances, total 12-hour waits."""
    return na.year_on_year_totals(load(spark, folder).national)


def best_worst_month(spark: SparkSession, folder: str) -> DataFrame:
    """The months with the highest and lowest national rate."""
    return na.best_worst_month(load(spark, folder).national)


def first_and_peak(spark: SparkSession, folder: str) -> DataFrame:
    """The first month's national 12-hour waits and the peak with its month."""
    return na.first_and_peak(load(spark, folder).national)


def national_wait_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of national 12-hour waits on month position, with fitted values."""
    return na.linear_trend(load(spark, folder).national)


def national_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Month by month: attendances in millions, rate, gap to target, 12-hour waits."""
    return na.national_trend_report(load(spark, folder).national)


def labelled_months_export(spark: SparkSession, folder: str) -> DataFrame:
    """The national series with readable month labels and a sort order, written as one CSV."""
    out = output_dir(spark, "labelled_months")
    return store.export_single_csv(na.labelled_months(load(spark, folder).national), out, ["sort_order"])


def bi_feed_export(spark: SparkSession, folder: str) -> DataFrame:
    """The compact dashboard feed of the national series, written as one CSV."""
    out = output_dir(spark, "bi_feed")
    return store.export_single_csv(na.bi_feed(load(spark, folder).national), out, ["sort_order"])


def national_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The national series written as one CSV file in month order and read back."""
    out = output_dir(spark, "national_csv")
    return store.export_single_csv(load(spark, folder).national, out, ["date"])


def monthly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: rows, providers, rated providers and non-submission-like rows."""
    return na.monthly_coverage(load(spark, folder).panel)


def approx_providers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: exact rows and an approximate distinct provider count."""
    return na.approx_providers_per_month(load(spark, folder).panel)


def attendance_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart data: national attendances per month with the financial-year boundary."""
    return se.attendance_series(load(spark, folder).national)


def target_gap_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart data: national rate against the target, with gaps and best and worst months."""
    return se.target_gap_series(load(spark, folder).national)


def long_wait_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart data: national 12-hour waits, a threshold flag and the fitted trend."""
    return se.long_wait_series(na.linear_trend(load(spark, folder).national))


# --- providers and regions -----------------------------------------------------------------


def eligible_months(spark: SparkSession, folder: str) -> DataFrame:
    """Provider-months that count in league tables (volume floor and a known rate)."""
    return pr.eligible_months(load(spark, folder).panel)


def provider_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per code, name and region over eligible months, kept at 18 months or more."""
    return pr.provider_scorecard(pr.eligible_months(load(spark, folder).panel))


def bottom_providers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten lowest average rates of the scorecard."""
    return pr.bottom_providers(pr.provider_scorecard(pr.eligible_months(load(spark, folder).panel)))


def top_providers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest average rates of the scorecard."""
    return pr.top_providers(pr.provider_scorecard(pr.eligible_months(load(spark, folder).panel)))


def provider_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per code: unrounded mean rate, mean attendances and rated months."""
    return pr.provider_means(load(spark, folder).panel)


def latest_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each code's most recent name."""
    return pr.latest_names(load(spark, folder).panel)


def provider_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every provider with a rate ranked 1..n by exact mean rate, under its latest name."""
    return pr.provider_ranking(load(spark, folder).panel)


def ranking_top(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten of the ranking for display."""
    return pr.ranking_top(load(spark, folder).panel)


def provider_standing(spark: SparkSession, folder: str, code: str = FOCUS_CODE) -> DataFrame:
    """One provider's rank among ranked providers, its means and its lead over the national mean."""
    ld = load(spark, folder)
    return pr.provider_standing(ld.panel, None, code)


def provider_scorecard_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard grouped on the code alone under the latest name."""
    return pr.provider_scorecard_by_code(load(spark, folder).panel)


def provider_financial_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per code and financial year over eligible months."""
    return pr.provider_financial_year(pr.eligible_months(load(spark, folder).panel))


def provider_wait_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per code: least-squares trend of its monthly 12-hour waits."""
    return pr.provider_wait_trends(load(spark, folder).panel)


def provider_rename_history(spark: SparkSession, folder: str) -> DataFrame:
    """For codes with several names: when each name was in use."""
    return pr.provider_rename_history(load(spark, folder).panel)


def non_submission_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Codes with suspected non-submissions, with counts and dates."""
    return pr.non_submission_providers(load(spark, folder).panel)


def provider_month_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per code: reporting span and months missing inside it."""
    return pr.provider_month_gaps(load(spark, folder).panel)


def _regional(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible rows of real regions (null and TOTAL regions removed), all panel columns."""
    return rg.regional_rows(pr.eligible_months(load(spark, folder).panel, keep_all_columns=True))


def regional_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Regional league table over eligible months, best first."""
    return rg.regional_performance(_regional(spark, folder))


def regional_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Regional performance per month over eligible months."""
    return rg.regional_monthly(_regional(spark, folder))


def region_financial_year(spark: SparkSession, folder: str) -> DataFrame:
    """Regional performance per financial year over eligible months."""
    return rg.region_financial_year(_regional(spark, folder))


def approx_providers_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: exact rows and an approximate distinct provider count."""
    return rg.approx_providers_per_region(_regional(spark, folder))


# --- focus provider ------------------------------------------------------------------------




# --- jobs ----------------------------------------------------------------------------------


def ingest_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a fresh store from the folder and return the stored panel."""
    return jobs.ingest_and_publish(spark, folder, jobs.fresh_store(spark)).panel


def sql_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, then run the six reports over the published tables; one summary row per report."""
    out = jobs.fresh_store(spark)
    jobs.ingest_and_publish(spark, folder, out)
    return jobs.sql_reports(spark, out)


def audit_and_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, then audit and reconcile; raises when a gate or a figure fails."""
    out = jobs.fresh_store(spark)
    ld = load(spark, folder)
    jobs.ingest_and_publish(spark, folder, out)
    return jobs.audit_and_reconcile(spark, out, ld.expected)


def chart_data_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, then rebuild the chart tables from the stored national and focus tables."""
    out = jobs.fresh_store(spark)
    jobs.ingest_and_publish(spark, folder, out)
    return jobs.chart_data_refresh(spark, out)


def monthly_reporting_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole monthly cycle into a fresh store; one status row per step."""
    return jobs.monthly_reporting_run(spark, folder, jobs.fresh_store(spark))


# --- further reports -----------------------------------------------------------------------


def provider_revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider: months revised by later files and the net change in breaches."""
    ld = load(spark, folder)
    return rv.provider_revision_impact(rv.revised_submission_changes(rv.with_received_at(ld.panel_with_source, ld.subs.files)))


def provider_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider: average rate in each financial year and the change."""
    return pr.provider_year_change(pr.eligible_months(load(spark, folder).panel))


def regional_long_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and month: 12-hour waits and the region's share of the national total."""
    return rg.regional_long_waits(load(spark, folder).panel)


def national_rolling_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: the Type 1 rate pooled over the latest twelve calendar months."""
    return na.national_rolling_rate(load(spark, folder).national)


def file_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and measure: the total line's figure against the sum of the other lines."""
    ld = load(spark, folder)
    return qa.file_total_check(ld.raw, ld.subs.files)


def shortfall_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Providers by their breaches beyond the allowed 5%, with running shares of the nation's."""
    return co.shortfall_by_provider(load(spark, folder).panel)


def rate_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider: what it adds to the national rate's change between the financial years."""
    return co.rate_change_drivers(load(spark, folder).panel)


def unusual_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Every rated row beside its provider's median rate and spread."""
    return va.unusual_rates(load(spark, folder).panel)


def provider_control_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Every provider's monthly rate with control limits, outlying months and sustained shifts."""
    return va.provider_control_charts(load(spark, folder).panel)


def national_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Every month's national rate as known at the start of each later month."""
    ld = load(spark, folder)
    return rv.national_vintages(ld.panel_with_source, ld.subs.files)


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of files where an earlier one holds at least half of a later one's lines."""
    ld = load(spark, folder)
    return rs.resent_files(ld.raw, ld.subs.files)


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append every file's panel rows to a stored panel in order of arrival, each file wholly or not at all."""
    return arrivals.ingest_arrivals(load(spark, folder).subs, output_dir(spark, "incremental_ingest"))


def refresh_changed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a stored national series current day by day, renewing only the months that a day's files report."""
    return arrivals.refresh_changed_months(load(spark, folder).subs, output_dir(spark, "refreshed"))


def publish_corrected_edition(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a corrected edition of the panel and return its national table."""
    return store.scan_table(spark, jobs.publish_corrected_edition(spark, folder, jobs.fresh_store(spark)), store.NATIONAL_TABLE)
