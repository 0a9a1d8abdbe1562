"""Batch ETL job that reads CSV files and produces curated CSV files, reports and chart data.

The job is safe to rerun after any interruption. An existing landing table is reused, and every output is overwritten.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.reshaping import cast_decimals_to_double
from playtally.plans.charts import CHART_BUILDERS
from playtally.plans.cleaning import apply_types, drop_incomplete
from playtally.plans.curation import curate, build_curation
from playtally.plans.ingest import ingest
from playtally.plans.reports import (
    DEFAULTS,
    SUPPLIED_RANK_REPORTS,
    ReportOptions,
    build_curated_reports,
    build_standard_reports,
)
from playtally.schema import EXPORT_SCHEMA
from playtally.sources import storage
from playtally.sources.catalog import (
    resolve_table_location,
    replace_table,
    table_location,
)
from playtally.sources.csv_files import read_exported_csv, write_csv
from playtally.sources.scratch import materialize


@dataclass(frozen=True)
class EtlJob:
    """Input and output configuration for the batch job.

    Attributes:
        source: Directory containing the source CSV files.
        table: Name of the landing table.
        export: Output directory for the curated CSV files. Existing contents are overwritten.
        location: Storage location of the landing table. Defaults to the warehouse directory.
        mode: ``"ignore"`` reuses an existing landing table; ``"overwrite"`` ingests the files again.
        complete_rows_only: Drop rows with a missing or unparseable value.
    """

    source: str
    table: str
    export: str
    location: str | None = None
    mode: str = "ignore"
    complete_rows_only: bool = False


class Dashboard(NamedTuple):
    """Tables written by `publish_dashboard`: the ``curated`` table and ``charts``, keyed by chart type."""

    curated: DataFrame
    charts: dict[str, DataFrame]


def run_etl(spark: SparkSession, job: EtlJob) -> DataFrame:
    """Ingest, parse, curate and export the sales data, then return the export as a DataFrame."""
    write_csv(curate(_ingest_and_parse(spark, job)), job.export)
    return read_exported_csv(spark, job.export, EXPORT_SCHEMA)


def run_etl_with_reports(
    spark: SparkSession, job: EtlJob, options: ReportOptions = DEFAULTS
) -> dict[str, DataFrame]:
    """Run the job and return the fifteen standard reports, keyed by name.

    The typed and curated rows are each materialized once. The export and reports read these snapshots, so they stay
    consistent even if the landing table changes later, and no report recomputes the curated ranks or totals.
    """
    typed = materialize(_ingest_and_parse(spark, job), "typed")
    curated = build_curation(typed)
    curated = curated._replace(rows=materialize(curated.rows, "curated"))
    write_csv(curated.rows, job.export)
    reports = build_standard_reports(
        typed, options, SUPPLIED_RANK_REPORTS
    ) | build_curated_reports(curated, options)
    return {name: cast_decimals_to_double(report) for name, report in reports.items()}


def publish_dashboard(
    spark: SparkSession,
    job: EtlJob,
    table: str,
    base_path: str | None = None,
    options: ReportOptions = DEFAULTS,
) -> Dashboard:
    """Run the job and save its results as catalog tables.

    Curated rows are written to ``table``, partitioned by year. The export and charts are built from it, and the charts
    are saved as ``<table>_bar``, ``_ranked_bar``, ``_pie`` and ``_line``. All five tables are overwritten. Each is
    stored in its own subdirectory of ``base_path``, which defaults to the warehouse directory.
    """
    typed = _ingest_and_parse(spark, job)
    chart_tables = {kind: f"{table}_{kind}" for kind in CHART_BUILDERS}
    protected_paths = job.source, job.export, table_location(spark, job.table)
    for location in (
        resolve_table_location(spark, base_path, name)
        for name in (table, *chart_tables.values())
    ):
        for protected_path in protected_paths:
            _check_no_path_overlap(spark, location, protected_path)

    curated = build_curation(typed)
    curated = curated._replace(
        rows=replace_table(curated.rows, table, base_path, partition_by="year")
    )
    write_csv(curated.rows, job.export)
    reports = build_curated_reports(curated, options)
    charts = {
        kind: cast_decimals_to_double(build_chart(reports))
        for kind, build_chart in CHART_BUILDERS.items()
    }
    return Dashboard(
        curated.rows,
        {
            kind: replace_table(charts[kind], chart_tables[kind], base_path)
            for kind in charts
        },
    )


def _ingest_and_parse(spark: SparkSession, job: EtlJob) -> DataFrame:
    _check_no_path_overlap(spark, job.export, job.source)
    _check_no_path_overlap(
        spark, job.location or table_location(spark, job.table), job.source
    )
    typed = apply_types(ingest(spark, job.source, job.table, job.mode, job.location))
    _check_no_path_overlap(spark, job.export, table_location(spark, job.table))
    return drop_incomplete(typed) if job.complete_rows_only else typed


def _check_no_path_overlap(
    spark: SparkSession, output_path: str, protected_path: str
) -> None:
    if storage.overlap(spark, output_path, protected_path):
        raise ValueError(
            f"writing to {output_path} would damage {protected_path}; use separate folders"
        )
