"""taktline: Spark jobs for factory production and labor reporting.

The library turns raw shift-workbook rows, saved labor-report pages, station
run reports and machine state events into typed tables and reports: cleaned
production runs with downtime reasons, time-loss budgets, weekly KPIs,
standard-versus-actual labor achievement, exception lists and machine state
distributions. Every operator is a lazy ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so Catalyst prunes columns, pushes filters
into the Parquet scans and plans the shuffles.
"""

__version__ = "0.1.0"
