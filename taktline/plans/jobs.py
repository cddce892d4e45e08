"""Batch report jobs over a data folder.

Every job has the signature ``job(spark, base_dir, **params) -> DataFrame``
and reads the raw tables under ``base_dir`` (``<base_dir>/<table>.parquet``).
Nothing is collected: the caller writes, shows or counts the result.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from taktline.operators import (assy, department_days, forecast, handovers, labor, machines, production,
                                regression, revisions, runs, stations, summary)
from taktline.plans.formatting import format_weekly_kpis
from taktline.sources import labor_pages, uploads
from taktline.sources.tables import Tables


def _daily(t: Tables) -> DataFrame:
    return summary.daily_summary(t.workbooks, t.summary_rows)


def _all_runs(t: Tables) -> DataFrame:
    return production.all_runs(t.workbooks, t.run_rows, t.assy_rows)


def _day_rows(t: Tables) -> DataFrame:
    return labor_pages.labor_day_rows(t.labor_pages)


# Uploads ---------------------------------------------------------------

def current_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Which upload is current per plant, department and reported month."""
    return uploads.current_uploads(Tables(spark, base).workbooks)


def upload_format_check(spark: SparkSession, base: str) -> DataFrame:
    """Reader format per upload by file extension; unknown ones rejected."""
    return uploads.upload_format_check(Tables(spark, base).workbooks)


def rejected_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Uploads no reader accepts, with their file names (not loaded)."""
    return uploads.rejected_uploads(Tables(spark, base).workbooks)


def late_upload_audit(spark: SparkSession, base: str, grace_days: int = 31) -> DataFrame:
    """Department-months whose final workbook came long after month end."""
    return uploads.late_upload_audit(Tables(spark, base).workbooks, grace_days)


# Daily summary ----------------------------------------------------------

def load_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Typed daily table of every current workbook's summary sheet."""
    return _daily(Tables(spark, base))


def invalid_summary_days(spark: SparkSession, base: str) -> DataFrame:
    """Summary rows of current uploads whose day does not exist in the month."""
    t = Tables(spark, base)
    return summary.invalid_summary_days(t.workbooks, t.summary_rows)


def daily_time_budget(spark: SparkSession, base: str) -> DataFrame:
    """Loss categories and residual run hours per workday."""
    return summary.daily_time_budget(_daily(Tables(spark, base)))


def week_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Working week ranges per department-month."""
    return summary.week_ranges(_daily(Tables(spark, base))).drop("month")


def loss_efficiency_effects(spark: SparkSession, base: str) -> DataFrame:
    """How strongly each kind of lost time lowers a department's efficiency."""
    return regression.loss_efficiency_effects(_daily(Tables(spark, base)))


def weekly_time_budget(spark: SparkSession, base: str) -> DataFrame:
    """Loss categories summed over each working week range."""
    return summary.weekly_time_budget(_daily(Tables(spark, base)))


def monthly_time_budget(spark: SparkSession, base: str) -> DataFrame:
    """Loss categories per month with their share of the month's hours."""
    return summary.monthly_time_budget(_daily(Tables(spark, base)))


def latest_workday(spark: SparkSession, base: str) -> DataFrame:
    """Default report day per department-month."""
    return summary.latest_workday(_daily(Tables(spark, base)))


def latest_week(spark: SparkSession, base: str) -> DataFrame:
    """Default report week per department-month."""
    return summary.latest_week(_daily(Tables(spark, base)))


def weekly_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Per-day output, efficiency, utilization and quality within weeks."""
    return summary.weekly_kpis(_daily(Tables(spark, base)))


def formatted_weekly_report(spark: SparkSession, base: str) -> DataFrame:
    """The weekly KPI table rendered as display text."""
    return format_weekly_kpis(summary.weekly_kpi_days(_daily(Tables(spark, base))))


def kpi_day_slice(spark: SparkSession, base: str, start="2023-03-27",
                  end="2023-04-09") -> DataFrame:
    """Daily rows in an inclusive date range, workdays or not."""
    return summary.kpi_day_slice(_daily(Tables(spark, base)), start, end)


def plant_month_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Monthly output, target, efficiency and utilization roll-up."""
    return summary.plant_month_kpis(_daily(Tables(spark, base)))


def year_over_year_efficiency(spark: SparkSession, base: str) -> DataFrame:
    """Monthly efficiency beside the same month a year earlier."""
    return summary.year_over_year_efficiency(_daily(Tables(spark, base)))


def efficiency_outlier_days(spark: SparkSession, base: str) -> DataFrame:
    """Workdays far from their department's trailing four weeks."""
    return summary.efficiency_outlier_days(_daily(Tables(spark, base)))


def upload_revision_diff(spark: SparkSession, base: str) -> DataFrame:
    """Summary days that changed between a month's last two uploads."""
    t = Tables(spark, base)
    return revisions.upload_revision_diff(t.workbooks, t.summary_rows)


def forecast_daily_output(spark: SparkSession, base: str, horizon_days: int = 7) -> DataFrame:
    """Next-week daily output forecast per plant and department."""
    return forecast.forecast_daily_output(_daily(Tables(spark, base)), horizon_days)


# Runs -------------------------------------------------------------------

def load_runs_smt(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned SMT production runs of current workbooks."""
    t = Tables(spark, base)
    return runs.load_runs(t.workbooks, t.run_rows, "SMT")


def load_runs_eol(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned EOL test-station runs of current workbooks."""
    t = Tables(spark, base)
    return runs.load_runs(t.workbooks, t.run_rows, "EOL")


def load_runs_assy(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned ASSY runs, one per six-row block."""
    t = Tables(spark, base)
    return assy.load_runs_assy(t.workbooks, t.assy_rows)


def assy_block_notes(spark: SparkSession, base: str) -> DataFrame:
    """Collapsed setup, repair, staff and equipment notes per ASSY block."""
    t = Tables(spark, base)
    return assy.assy_block_notes(t.workbooks, t.assy_rows)


def assy_note_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Minutes per ASSY note kind, plant, day and line."""
    t = Tables(spark, base)
    return assy.assy_note_minutes(t.workbooks, t.assy_rows)


def assy_layout_check(spark: SparkSession, base: str) -> DataFrame:
    """ASSY head rows found off the six-row block grid."""
    t = Tables(spark, base)
    return assy.assy_layout_check(t.workbooks, t.assy_rows)


def run_row_quality(spark: SparkSession, base: str) -> DataFrame:
    """Fate of every SMT/EOL day-sheet row: kept or why dropped."""
    t = Tables(spark, base)
    return runs.run_row_quality(t.workbooks, t.run_rows)


def downtime_reasons(spark: SparkSession, base: str) -> DataFrame:
    """One row per SMT/EOL run and reason heading carrying text."""
    t = Tables(spark, base)
    return runs.downtime_reasons(t.workbooks, t.run_rows)


def below_target_runs(spark: SparkSession, base: str) -> DataFrame:
    """SMT/EOL runs whose displayed efficiency is below 1."""
    t = Tables(spark, base)
    return runs.below_target_runs(t.workbooks, t.run_rows)


def problem_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs of all departments that carry a downtime reason."""
    return production.problem_runs(_all_runs(Tables(spark, base)))


def default_day_runs(spark: SparkSession, base: str) -> DataFrame:
    """Each department-month's daily report: runs of its default day."""
    t = Tables(spark, base)
    return production.default_day_runs(_all_runs(t), summary.latest_workday(_daily(t)))


def runs_by_order_class(spark: SparkSession, base: str) -> DataFrame:
    """Runs and output per department-day and order class."""
    return production.runs_by_order_class(_all_runs(Tables(spark, base)))


def run_search(spark: SparkSession, base: str, search: str = "換線 l0") -> DataFrame:
    """Runs matching every word of a free-text search."""
    return production.run_search(_all_runs(Tables(spark, base)), search)


def sorted_run_page(spark: SparkSession, base: str, page: int = 3, size: int = 50) -> DataFrame:
    """One page of runs sorted by output."""
    return production.sorted_run_page(_all_runs(Tables(spark, base)), page, size)


def model_monthly_output(spark: SparkSession, base: str) -> DataFrame:
    """Output and runs per product model and month."""
    return production.model_monthly_output(_all_runs(Tables(spark, base)))


def shift_output_summary(spark: SparkSession, base: str) -> DataFrame:
    """Output and input hours per department, day and shift."""
    return production.shift_output_summary(_all_runs(Tables(spark, base)))


def approx_distinct_work_orders(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct work orders per plant, department and month."""
    return production.approx_distinct_work_orders(_all_runs(Tables(spark, base)))


def approx_uph_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and p90 of actual UPH per line and month."""
    t = Tables(spark, base)
    smt_eol = runs.smt_eol_runs(t.workbooks, t.run_rows)
    return production.approx_uph_quantiles(smt_eol)


def work_order_history(spark: SparkSession, base: str) -> DataFrame:
    """Each work order across days, lines and departments."""
    return production.work_order_history(_all_runs(Tables(spark, base)))


def summary_vs_runs_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Summary-sheet output per workday against the sum of its runs."""
    t = Tables(spark, base)
    return production.summary_vs_runs_reconcile(_daily(t), _all_runs(t))


def reason_pareto(spark: SparkSession, base: str, top: int = 3) -> DataFrame:
    """Top downtime categories per department-month."""
    t = Tables(spark, base)
    return production.reason_pareto(runs.downtime_reasons(t.workbooks, t.run_rows), top)


def export_report(spark: SparkSession, base: str) -> DataFrame:
    """The rows the CSV export writes: every cleaned run of all departments."""
    return production.export_rows(_all_runs(Tables(spark, base)))


def shift_handover_losses(spark: SparkSession, base: str) -> DataFrame:
    """Minutes each line stands still around every shift change."""
    t = Tables(spark, base)
    return handovers.shift_handover_losses(handovers.timed_runs(t.workbooks, t.run_rows, t.assy_rows),
                                           handovers.shift_changes(t.shift_calendar))


# Departments by day -------------------------------------------------------

def department_day_report(spark: SparkSession, base: str) -> DataFrame:
    """Production, losses, runs and labor of each department and day."""
    t = Tables(spark, base)
    return department_days.department_day_report(_daily(t), _all_runs(t), labor.labor_by_center(_day_rows(t)))


def month_close_check(spark: SparkSession, base: str) -> DataFrame:
    """What each department still lacks before a month can be reported."""
    t = Tables(spark, base)
    return department_days.month_close_check(t.workbooks, _daily(t), _all_runs(t), _day_rows(t))


def explained_losses(spark: SparkSession, base: str) -> DataFrame:
    """Lost minutes of each workday beside those the run sheets explain."""
    t = Tables(spark, base)
    return department_days.explained_losses(_daily(t), runs.downtime_reasons(t.workbooks, t.run_rows),
                                            t.workbooks, t.assy_rows)


# Labor ------------------------------------------------------------------

def extract_labor_day_rows(spark: SparkSession, base: str) -> DataFrame:
    """Typed day-level labor rows from saved pages."""
    return _day_rows(Tables(spark, base))


def extract_labor_order_rows(spark: SparkSession, base: str) -> DataFrame:
    """Typed work-order labor postings from saved pages."""
    return labor_pages.labor_order_rows(Tables(spark, base).labor_pages)


def skipped_labor_pages(spark: SparkSession, base: str) -> DataFrame:
    """Saved pages that yield no labor rows, with the reason."""
    return labor_pages.skipped_pages(Tables(spark, base).labor_pages)


def page_fetch_health(spark: SparkSession, base: str) -> DataFrame:
    """Saved labor pages per plant, kind and month by outcome."""
    return labor_pages.page_fetch_health(Tables(spark, base).labor_pages)


def labor_by_center(spark: SparkSession, base: str) -> DataFrame:
    """Man-hours and achievement per work center and date."""
    return labor.labor_by_center(_day_rows(Tables(spark, base)))


def distinct_centers(spark: SparkSession, base: str) -> DataFrame:
    """Work centers with labor, and their active date span."""
    return labor.distinct_centers(_day_rows(Tables(spark, base)))


def center_day_grid(spark: SparkSession, base: str, start="2023-02-27",
                    end="2023-03-05") -> DataFrame:
    """Active centers by every calendar day of the range."""
    return labor.center_day_grid(_day_rows(Tables(spark, base)), start, end)


def labor_exceptions(spark: SparkSession, base: str, start="2023-01-01", end="2024-12-31",
                     threshold: str = "0.95") -> DataFrame:
    """Work-order postings below the weekly report's achievement threshold."""
    t = Tables(spark, base)
    return labor.order_exceptions(_day_rows(t), labor_pages.labor_order_rows(t.labor_pages),
                                  start, end, Decimal(threshold), Decimal("0.05"))


def labor_range_trend(spark: SparkSession, base: str, start="2023-06-15",
                      end="2023-08-20") -> DataFrame:
    """Daily achievement per center over a date range."""
    return labor.labor_range_trend(_day_rows(Tables(spark, base)), start, end)


def achievement_envelope(spark: SparkSession, base: str, start="2023-06-15",
                         end="2023-08-20") -> DataFrame:
    """Chart envelope per center over a date range."""
    return labor.achievement_envelope(_day_rows(Tables(spark, base)), start, end)


def labor_range_exceptions(spark: SparkSession, base: str, start="2023-06-15",
                           end="2023-08-20", threshold: str = "0.90") -> DataFrame:
    """Postings below a chosen threshold (0.50 to 1.00) over a date range."""
    t_value = Decimal(threshold)
    if not Decimal("0.50") <= t_value <= Decimal("1.00"):
        raise ValueError(f"threshold {threshold} outside 0.50 to 1.00")
    t = Tables(spark, base)
    return labor.order_exceptions(
        _day_rows(t), labor_pages.labor_order_rows(t.labor_pages), start, end,
        t_value, Decimal("0.05")).drop("std_hours", "act_hours")


def monthly_labor_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per department-month, each center's daily achievement over the
    month's workday span."""
    t = Tables(spark, base)
    return labor.monthly_labor_trend(_day_rows(t), _daily(t))


def center_series(spark: SparkSession, base: str) -> DataFrame:
    """One date-ordered achievement series per center."""
    return labor.center_series(_day_rows(Tables(spark, base)))


def labor_order_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Order postings far from their work center's usual achievement."""
    return labor.labor_order_outliers(
        labor_pages.labor_order_rows(Tables(spark, base).labor_pages))


def worst_centers_monthly(spark: SparkSession, base: str, top: int = 3) -> DataFrame:
    """Each plant's lowest-achieving work centers per month."""
    return labor.worst_centers_monthly(_day_rows(Tables(spark, base)), top)


def labor_page_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Daily man-hours per work center against its work-order postings."""
    t = Tables(spark, base)
    return labor.labor_page_reconcile(_day_rows(t), labor_pages.labor_order_rows(t.labor_pages))


def labor_vs_production(spark: SparkSession, base: str) -> DataFrame:
    """Labor achievement beside production efficiency per department-month."""
    t = Tables(spark, base)
    eff = summary.plant_month_kpis(_daily(t)).select("plant", "dept", "month", "efficiency")
    ach = labor.monthly_achievement(_day_rows(t))
    return eff.join(ach, ["plant", "dept", "month"], "full_outer").select(
        "plant", "dept", "month", "efficiency", "achievement")


# Stations and machine states --------------------------------------------

def station_performance(spark: SparkSession, base: str) -> DataFrame:
    """Output against target per station run."""
    return stations.station_performance(Tables(spark, base).station_runs)


def station_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily target, output and efficiency per station."""
    return stations.station_daily(Tables(spark, base).station_runs)


def station_days(spark: SparkSession, base: str) -> DataFrame:
    """Each station's days within their week: output, and time run, held, idle."""
    t = Tables(spark, base)
    return stations.station_days(t.station_runs, t.machine_states)


def station_state_oee(spark: SparkSession, base: str) -> DataFrame:
    """Run performance beside running share per machine and day."""
    t = Tables(spark, base)
    return stations.station_state_oee(t.station_runs, t.machine_states)


def state_distribution_daily(spark: SparkSession, base: str) -> DataFrame:
    """Minutes per machine state, plant, station and day."""
    return stations.state_distribution_daily(Tables(spark, base).machine_states)


def state_distribution_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Minutes per machine state, plant, station and Monday-based week."""
    return stations.state_distribution_weekly(Tables(spark, base).machine_states)


def default_period_states(spark: SparkSession, base: str, as_of="2024-07-01") -> DataFrame:
    """State distribution for yesterday, yesterday's week and month to date."""
    return stations.default_period_states(Tables(spark, base).machine_states, as_of)


def machine_utilization_daily(spark: SparkSession, base: str) -> DataFrame:
    """Share of each machine's minutes spent running, per day."""
    return stations.machine_utilization_daily(Tables(spark, base).machine_states)


def machine_state_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive same-state events merged into intervals."""
    return stations.machine_state_intervals(Tables(spark, base).machine_states)


def machine_reliability(spark: SparkSession, base: str) -> DataFrame:
    """Stops per machine, month and cause: how many, how long, how far apart."""
    return machines.machine_reliability(Tables(spark, base).machine_states)


def sheet_vs_machine_output(spark: SparkSession, base: str) -> DataFrame:
    """Output entered in day sheets beside what the machines reported."""
    t = Tables(spark, base)
    return machines.sheet_vs_machine_output(runs.smt_eol_runs(t.workbooks, t.run_rows), t.station_runs, t.machine_states)


def station_report(spark: SparkSession, base: str, station: str = "SMT", grain: str = "day",
                   as_of="2024-07-01") -> dict[str, DataFrame]:
    """One station's report for yesterday, yesterday's week or month to date."""
    t = Tables(spark, base)
    return stations.station_report(t.station_runs, t.machine_states, station, grain, as_of)
