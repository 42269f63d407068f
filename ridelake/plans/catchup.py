"""Daily load with automatic backfill of missed days."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.functions.times import Period, date_of
from ridelake.plans.landing import delivery_log, land_deliveries
from ridelake.sources.csv_files import is_accepted
from ridelake.storage.landing import VERSION_ORDER
from ridelake.storage.table import StoredTable
from ridelake.storage.warehouse import Warehouse

# Default start date of the daily load.
FIRST_RUN_DATE = date(2025, 1, 1)

_OUTCOME_SCHEMA = (
    "file_path string, delivery_id long, delivered_at timestamp_ntz, "
    "run_date date, reason string, n_rows long"
)


def catch_up(
    deliveries: DataFrame,
    warehouse: Warehouse,
    start_date: date = FIRST_RUN_DATE,
    through: date | None = None,
) -> StoredTable:
    """Run all pending daily loads up to ``through``, which defaults to the latest delivery date.

    Each run covers the unprocessed deliveries received by the end of its day. Missed days are
    backfilled in one batch: a file superseded within the batch is never converted, but the run log
    still shows the result each day would have had. Returns that log, the ``daily_runs`` table.
    """
    run_log = warehouse.table("daily_runs")
    if run_log.exists():
        start_date = date.fromisoformat(run_log.notes["finished_through"]) + timedelta(
            days=1
        )
    if through is None:
        latest_date = (
            deliveries.agg(F.max(date_of("delivered_at"))).first()[0] or date.min
        )
        through = latest_date if run_log.exists() else max(latest_date, start_date)
    if through < start_date:
        return run_log

    due_deliveries = deliveries.filter(date_of("delivered_at") <= through)
    run_date = F.greatest(date_of("delivered_at"), F.lit(start_date))
    land_deliveries(due_deliveries.withColumn("run_date", run_date), warehouse)

    outcomes = delivery_log(warehouse).read_or_empty(
        StructType.fromDDL(_OUTCOME_SCHEMA)
    )
    daily_summary = _summarize_daily_runs(outcomes, Period(start_date, through))
    run_log.append(daily_summary, finished_through=through.isoformat())
    warehouse.publish(run_log)
    return run_log


def _summarize_daily_runs(outcomes: DataFrame, period: Period) -> DataFrame:
    """Return daily accepted and rejected delivery counts and the end-of-day landing zone size."""
    calendar = outcomes.sparkSession.range(1).select(
        F.explode(period.days()).alias("run_date")
    )
    count_columns = ["accepted", "rejected", "more_files", "more_rows"]
    daily_totals = (
        _compute_daily_file_deltas(outcomes)
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("run_date")
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns])
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy("run_date")
    return daily_totals.select(
        "run_date",
        "accepted",
        "rejected",
        F.sum("more_files").over(cumulative_window).alias("landed_files"),
        F.sum("more_rows").over(cumulative_window).alias("landed_rows"),
    ).filter(period.contains(F.col("run_date")))


def _compute_daily_file_deltas(outcomes: DataFrame) -> DataFrame:
    accepted_version = F.when(is_accepted(), F.struct(*VERSION_ORDER, "n_rows"))
    daily_file_stats = outcomes.groupBy("file_path", "run_date").agg(
        F.count_if(is_accepted()).alias("accepted"),
        F.count_if(~is_accepted()).alias("rejected"),
        F.max(accepted_version).alias("newest"),
    )
    file_window = Window.partitionBy("file_path").orderBy("run_date")
    rows_after = F.max("newest").over(file_window)["n_rows"]
    rows_before = F.max("newest").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )["n_rows"]
    return daily_file_stats.select(
        "run_date",
        "accepted",
        "rejected",
        (rows_before.isNull() & rows_after.isNotNull())
        .cast("long")
        .alias("more_files"),
        (F.zeroifnull(rows_after) - F.zeroifnull(rows_before)).alias("more_rows"),
    )
