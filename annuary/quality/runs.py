"""Reports on the audit log, which may contain steps from multiple schedules."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnull,
    lit,
    max_by,
    regexp_extract_all,
    regexp_substr,
    sort_array,
    struct,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from annuary.functions.instants import utc_day
from annuary.model import SOURCES
from annuary.operators.quantiles import exact_percentiles
from annuary.operators.timelines import Timeline

EXTRACT_STEPS = tuple(f"extract_{source}" for source in SOURCES)
FIRST_STEP = EXTRACT_STEPS[0]
LAST_BUILD_STEP = "integration_wide_sql"
PUBLISH_STEP = "publish_spark"

_TRACEBACK_EXCEPTION_PATTERN = (
    r'(?ms)^(?:Traceback \(most recent call last\)|  File ").*?\n([^\s:]+)'
)
_LEADING_EXCEPTION_PATTERN = r"^([\w.]*(?:Error|Exception))\b"


def step_state() -> Column:
    """Classify a step as ``error``, ``unfinished``, ``ok`` or ``unknown``.

    A killed step still has status OK, so it is detected by its null ``end_ts``.
    """
    status = col("status")
    return (
        when(status == "ERROR", "error")
        .when(isnull("end_ts"), "unfinished")
        .when(status == "OK", "ok")
        .otherwise("unknown")
    )


def compute_step_statistics(run_log: DataFrame) -> DataFrame:
    """Return each step's attempt counts by state, durations of successes and latest attempt."""
    state = step_state()
    duration_micros = unix_micros("end_ts") - unix_micros("start_ts")
    successful_df = run_log.filter(state == "ok").select(
        "step", duration_micros.alias("micros")
    )
    durations_df = exact_percentiles(
        successful_df, "step", "micros", {"median": 50, "p95": 95}
    )
    counted_states = ("ok", "error", "unfinished")
    attempts_df = run_log.groupBy("step").agg(
        count("*").alias("n_started"),
        *(count_if(state == name).alias(f"n_{name}") for name in counted_states),
        F.max("start_ts").alias("last_start"),
        max_by(state, struct("start_ts", "id")).alias("last_state"),
    )
    return attempts_df.join(durations_df, "step", "left").select(
        "step",
        "n_started",
        *(f"n_{name}" for name in counted_states),
        (col("median") / 1e6).alias("median_seconds"),
        (col("p95") / 1e6).alias("p95_seconds"),
        "last_start",
        "last_state",
    )


def summarize_runs(run_log: DataFrame) -> DataFrame:
    """Return one row per run. Within a schedule, each ``FIRST_STEP`` starts a new run.

    ``outcome`` is ``failed``, ``killed``, ``complete`` or ``incomplete``. Publishing doesn't
    affect it and is reported as ``published``.
    """
    step, state = col("step"), step_state()
    is_build_step = step != PUBLISH_STEP
    outcome = (
        when(bool_or(is_build_step & (state == "error")), "failed")
        .when(bool_or(is_build_step & (state == "unfinished")), "killed")
        .when(bool_or(step == LAST_BUILD_STEP), "complete")
        .otherwise("incomplete")
    )
    timeline = Timeline(["schedule_id"], "start_ts", "id", timedelta(hours=1))
    return (
        timeline.number_episodes(run_log, step == FIRST_STEP, "run_no")
        .groupBy("schedule_id", col("run_no").cast("int").alias("run_no"))
        .agg(
            F.min("start_ts").alias("started_at"),
            F.max("end_ts").alias("ended_at"),
            count("*").alias("n_steps"),
            max_by(step, struct("start_ts", "id")).alias("last_step"),
            outcome.alias("outcome"),
            bool_or(~is_build_step & (state == "ok")).alias("published"),
        )
    )


def detect_volume_anomalies(run_log: DataFrame, factor: int = 2) -> DataFrame:
    """Find successful extracts whose row count deviates from the baseline by over ``factor`` times.

    The baseline is the median of the same schedule's three previous extracts of that source.
    ``alert`` is ``drop`` or ``surge``.
    """
    extracts_df = (
        run_log.filter(col("step").isin(*EXTRACT_STEPS) & (step_state() == "ok"))
        .select("id", "schedule_id", "step", "start_ts", "rows_out")
        .dropna(subset=["rows_out"])
    )
    row_count, baseline = (
        col(name).cast("decimal(20)") for name in ("rows_out", "usual_rows")
    )
    alert = when(row_count * factor < baseline, "drop").when(
        row_count > baseline * factor, "surge"
    )
    return (
        Timeline(["schedule_id", "step"], "start_ts", "id")
        .with_preceding(extracts_df, "rows_out", 3, "earlier")
        .filter(array_size("earlier") == 3)
        .select(*extracts_df.columns, get(sort_array("earlier"), 1).alias("usual_rows"))
        .withColumn("alert", alert)
        .dropna(subset=["alert"])
    )


def summarize_errors(run_log: DataFrame) -> DataFrame:
    """Return failure counts, affected schedule counts and time range per step and ``error_type``.

    The type is read from the start of the first unindented line after the last traceback's
    frames, which avoids matching a chained cause or a later line of the message. Without frames,
    it falls back to an exception name at the start of the message, then to ``unknown``.
    """
    traceback_types = regexp_extract_all("error_msg", lit(_TRACEBACK_EXCEPTION_PATTERN))
    leading_type = regexp_substr("error_msg", lit(_LEADING_EXCEPTION_PATTERN))
    error_type = coalesce(
        try_element_at(traceback_types, lit(-1)), leading_type, lit("unknown")
    )
    return (
        run_log.filter("status = 'ERROR'")
        .groupBy("step", error_type.alias("error_type"))
        .agg(
            count("*").alias("n_failures"),
            count_distinct("schedule_id").alias("n_schedules"),
            F.min("start_ts").alias("first_seen"),
            F.max("start_ts").alias("last_seen"),
        )
    )


def summarize_steps_by_day(run_log: DataFrame) -> DataFrame:
    """Count attempts, errors, unfinished attempts and output rows per UTC day and step.

    Supports both batch and streaming DataFrames.
    """
    state = step_state()
    return run_log.groupBy(utc_day(col("start_ts")).alias("run_day"), "step").agg(
        count("*").alias("n_started"),
        count_if(state == "error").alias("n_error"),
        count_if(state == "unfinished").alias("n_unfinished"),
        zeroifnull(F.sum(when(state == "ok", col("rows_out")))).alias("rows_out"),
    )
