"""Input table schemas and readers. Each table is a file or folder, `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # One row per delivery of a line. Rows with the same (file_id, line_no) are duplicates.
    "log_lines": (
        "file_id bigint, line_no bigint, service string, host string, log_date date, "
        "shipped_at timestamp_ntz, line string"
    ),
    # Change events for log files. Rows with the same (file_id, revision) are duplicates.
    "file_notices": (
        "file_id bigint, revision bigint, noticed_at timestamp_ntz, file_state string, "
        "file_path string, line_count bigint"
    ),
    # Manually uploaded log files, stored as raw bytes.
    "log_uploads": (
        "upload_id bigint, file_name string, uploaded_at timestamp_ntz, file_bytes binary"
    ),
    # Lines of the intermediate count files that earlier report runs wrote before labelling.
    "saved_counts": (
        "save_id bigint, service string, host string, log_date date, kind string, "
        "interval_s int, line string"
    ),
    # Regexes that users have saved.
    "search_patterns": "pattern_id bigint, pattern_name string, regex string",
    # Requested report runs, as raw user input.
    "report_settings": (
        "run_id bigint, report string, regex string, time_interval string, input_path string, "
        "temp_path string, output_path string"
    ),
    # Incident tickets.
    "incidents": (
        "incident_id bigint, service string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "cause string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `log_lines` table, including duplicate deliveries."""
    return read_table(spark, data_dir, "log_lines")
