"""Data quality checks for exported case files, run before modeling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oxywarn.operators.profiling import compute_cadences
from oxywarn.sources.case_files import CaseFiles, is_overlong, with_absent_cases

MIN_TIMED_ROWS = 10


def build_file_inventory(files: CaseFiles, requested_cases: DataFrame) -> DataFrame:
    """Return one row per file with its case ID and whether it is requested and readable."""
    requested_flags = requested_cases.select("case_id", F.lit(True).alias("requested"))
    return (
        files.headers.join(requested_flags, "case_id", "left")
        .fillna({"requested": False})
        .select(
            "path",
            "file_name",
            "case_id",
            "requested",
            "n_lines",
            "n_columns",
            "missing_columns",
            "usable",
        )
    )


def check_well_formedness(files: CaseFiles, records: DataFrame) -> DataFrame:
    """Return malformed record counts and a strict validation status for each case file."""
    record_stats = records.groupBy("case_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_overlong()).alias("n_long"),
        F.count_if(F.col("n_fields") < F.col("n_expected")).alias("n_short"),
        F.min(F.when(is_overlong(), F.col("seq"))).alias("first_bad_line"),
    )
    status = (
        F.when(F.col("problem").isNotNull(), "missing_columns")
        .when(F.col("n_long") > 0, "bad_line")
        .otherwise("ok")
    )
    count_cols = ["n_rows", "n_long", "n_short"]
    file_stats = (
        files.roster().join(record_stats, "case_id", "left").fillna(0, count_cols)
    )
    return file_stats.select(
        "case_id", status.alias("status"), *count_cols, "first_bad_line"
    )


def diagnose_case_loading(
    files: CaseFiles, requested_cases: DataFrame | None = None
) -> DataFrame:
    """Report the load step reached and any error for each case that has a file or is requested."""
    roster = (
        files.roster()
        if requested_cases is None
        else with_absent_cases(files.roster(), requested_cases)
    )
    counts = files.readings.groupBy("case_id").agg(
        F.count("*").alias("n_total"),
        F.count("t_ms").alias("n_time_ok"),
        F.count("hr").alias("n_hr_ok"),
        F.count("spo2").alias("n_sp_ok"),
    )
    cases = (
        roster.join(counts, "case_id", "left")
        .fillna(0, counts.columns[1:])
        .join(
            compute_cadences(files.readings).select("case_id", "dt_ms"),
            "case_id",
            "left",
        )
    )
    readable = F.col("problem").isNull()
    too_short = F.col("n_time_ok") < MIN_TIMED_ROWS
    no_cadence = F.col("dt_ms").isNull()
    loaded = readable & ~too_short & ~no_cadence
    step = (
        F.when(~readable, "read_csv")
        .when(too_short, "time_clean")
        .when(no_cadence, "dt_ms")
    )
    error = (
        F.when(~readable, F.col("problem"))
        .when(too_short, f"fewer than {MIN_TIMED_ROWS} rows have a time")
        .when(no_cadence, "time never advances")
    )
    return cases.select(
        "case_id",
        step.otherwise("ok_read").alias("step"),
        error.alias("error"),
        files.layout.path(F.col("case_id")).alias("path"),
        F.when(loaded, F.col("dt_ms")).alias("dt_ms"),
        *[
            F.when(readable, F.col(name)).alias(name)
            for name in ("n_total", "n_time_ok")
        ],
        *[F.when(loaded, F.col(name)).alias(name) for name in ("n_hr_ok", "n_sp_ok")],
    )
