"""Queries that ingest deliveries. Output is written to new directories in the shared scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators.reshaping import union_tables, cast_decimals_to_double
from playtally.plans import ingest
from playtally.plans.charts import to_chart_overview
from playtally.plans.cleaning import apply_types
from playtally.plans.etl import EtlJob, publish_dashboard, run_etl, run_etl_with_reports
from playtally.plans.market import yearly_totals
from playtally.plans.reports import DEFAULTS, to_report_overview
from playtally.queries.inputs import typed_sales
from playtally.sources import line_archive
from playtally.sources.catalog import SAVE_MODES, create_table
from playtally.sources.dataset import read_delivery_lines, landed_sales
from playtally.sources.listing import list_files
from playtally.sources.scratch import new_scratch_path, unique_name


def _restore_delivery(spark: SparkSession, data_dir: str) -> str:
    source = new_scratch_path(spark, "delivery")
    line_archive.restore_parts(read_delivery_lines(spark, data_dir), source)
    return source


def _create_etl_job(spark: SparkSession, data_dir: str) -> EtlJob:
    return EtlJob(
        source=_restore_delivery(spark, data_dir),
        table=unique_name("landed_sales"),
        export=new_scratch_path(spark, "export"),
        location=new_scratch_path(spark, "landed"),
    )


def sales_etl_csv_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL job on the delivery and read back its curated CSV export."""
    return run_etl(spark, _create_etl_job(spark, data_dir))


def sales_etl_with_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL job on the delivery and return the union of all fifteen reports."""
    reports = run_etl_with_reports(spark, _create_etl_job(spark, data_dir))
    return union_tables(
        {name: to_report_overview(report) for name, report in reports.items()}, "report"
    )


def sales_etl_publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL job, write the curated and chart tables, and return the stored rows of all twelve charts."""
    job = _create_etl_job(spark, data_dir)
    output_dir = new_scratch_path(spark, "dashboard")
    dashboard = publish_dashboard(spark, job, unique_name("curated_sales"), output_dir)
    return union_tables(
        {kind: to_chart_overview(table) for kind, table in dashboard.charts.items()},
        "kind",
    )


def ingest_csv_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivery's CSV files into a new Parquet table with all columns as strings."""
    source = _restore_delivery(spark, data_dir)
    return ingest.ingest(
        spark,
        source,
        unique_name("landed_sales"),
        location=new_scratch_path(spark, "landed"),
    )


def ingest_rerun_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivery into a copy of the sales table in each save mode, and count rows and titles by genre."""
    source = _restore_delivery(spark, data_dir)
    tables = {}
    for mode in SAVE_MODES:
        table = unique_name("landed_sales")
        location = new_scratch_path(spark, "landed")
        create_table(landed_sales(spark, data_dir), table, location=location)
        tables[mode] = ingest.ingest(spark, source, table, mode, location)
    return (
        union_tables(tables, "mode")
        .groupBy("mode", "genre")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("name").alias("title_count"),
        )
    )


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery's valid lines, quarantine the invalid ones, and return each line's validation result."""
    lines = line_archive.filter_data_lines(read_delivery_lines(spark, data_dir))
    result = ingest.load_with_quarantine(lines, new_scratch_path(spark, "validated"))
    accepted = result.accepted.select(
        "line_id", "file_id", F.lit("accepted").alias("verdict")
    )
    return result.quarantine.drop("line").unionByName(
        accepted, allowMissingColumns=True
    )


def list_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the delivery's files to a landing directory and list them with their sizes and timestamps."""
    landing_dir = new_scratch_path(spark, "landing")
    line_archive.restore_files(read_delivery_lines(spark, data_dir), landing_dir)
    return list_files(spark, landing_dir).select(
        line_archive.extract_file_id(F.col("path")).alias("file_id"), "*"
    )


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the delivery against the sales table to show which releases an overwrite would add, remove or change."""
    delivered = apply_types(
        line_archive.parse_delivered_rows(read_delivery_lines(spark, data_dir))
    )
    return cast_decimals_to_double(
        ingest.compare_deliveries(typed_sales(spark, data_dir), delivered)
    )


def replace_year_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition sales by year, overwrite partitions from 2010 onward with the delivery, and return yearly totals."""
    path = new_scratch_path(spark, "by_year")
    ingest.write_partitioned_by_year(landed_sales(spark, data_dir), path)
    delivered = line_archive.parse_delivered_rows(read_delivery_lines(spark, data_dir))
    return cast_decimals_to_double(
        yearly_totals(ingest.reload_years(delivered, path, DEFAULTS.since_year))
    )
