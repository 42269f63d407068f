"""Publish each hour's trip count once and track late-arriving trips separately.

Spark's watermark cannot do this: it silently drops late rows, and a single timestamp years in the
future would close every hour. Window state is therefore kept in a small table, one row per hour.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.functions.measures import trip_count
from ridelake.functions.times import hour_start
from ridelake.operators.joins import join_lookup
from ridelake.storage.compaction import compact
from ridelake.storage.scratch import checkpoint
from ridelake.storage.warehouse import Warehouse
from ridelake.streaming.job import (
    WRITES_PER_PARTITION,
    StreamJob,
    append_once,
    is_batch_committed,
)

_HOURLY_STATE_SCHEMA = (
    "hour_start timestamp_ntz, trips long, last_start timestamp_ntz, is_closed boolean"
)


class HourlyCloseOut:
    """Maintains the ``closed_hours`` and ``late_trips`` tables and their window state.

    An hour closes once a trip starts at least ``grace_period`` after its end. Trips starting after
    ``last_plausible_year`` (default: the current year) are counted but do not advance the watermark.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        grace_period: timedelta = timedelta(hours=24),
        last_plausible_year: int | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.grace = grace_period
        self.last_plausible_year = last_plausible_year
        self.closed_hours = warehouse.table("closed_hours")
        self.late_trips = warehouse.table("late_trips")
        self._state = warehouse.table("hour_state")
        self._progress_folder = warehouse.path("progress/hourly_close_out")

    def job(self, trips: DataFrame) -> StreamJob:
        """Build the job that populates both tables from a stream of trips."""
        valid_df = trips.dropna(subset="started_at")
        windowed_df = valid_df.withColumn("hour_start", hour_start(F.col("started_at")))
        return StreamJob(
            windowed_df, self._progress_folder, self._store_batch, self.read
        )

    def end_of_input(self) -> None:
        """Close all open hours, since no further trips will advance the watermark."""
        self._state.replace(self._hours().withColumn("is_closed", F.lit(True)))
        self._publish()

    def read(self) -> DataFrame:
        """Return each closed hour's ``trips``, split into ``on_time_trips`` and ``late_trips``."""
        schema = StructType.fromDDL(_HOURLY_STATE_SCHEMA)
        on_time_df = self.closed_hours.read_or_empty(schema).select(
            "hour_start", "trips", F.lit(0)
        )
        late_df = self.late_trips.read_or_empty(schema).select(
            "hour_start", F.lit(0), F.lit(1)
        )
        return (
            on_time_df.union(late_df)
            .toDF("hour_start", "on_time", "late")
            .groupBy("hour_start")
            .agg(
                F.sum(F.col("on_time") + F.col("late")).alias("trips"),
                F.sum("on_time").alias("on_time_trips"),
                F.sum("late").alias("late_trips"),
            )
        )

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write late rows before updating the state, so a retry classifies the same rows as late."""
        if not is_batch_committed(self._state, batch_id):
            state_df = self._hours()
            counts_df = checkpoint(self._count_by_hour(batch_df, state_df))
            late_hours_df = counts_df.filter("is_closed").select("hour_start")
            if not (self.late_trips.exists() and late_hours_df.isEmpty()):
                late_df = join_lookup(
                    batch_df, late_hours_df, ["hour_start"], "left_semi"
                )
                append_once(self.late_trips, late_df, batch_id)
            on_time_df = counts_df.filter(~F.col("is_closed"))
            self._state.replace(self._add(state_df, on_time_df), batch_id=batch_id)
        self._publish()

    def _count_by_hour(self, batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Count a batch's trips per hour and flag the hours that closed before it arrived."""
        is_plausible = F.year("started_at") <= (
            self.last_plausible_year or date.today().year
        )
        last_start = F.max(F.when(is_plausible, F.col("started_at"))).alias(
            "last_start"
        )
        was_closed = F.col("is_closed").eqNullSafe(True) | self._is_over(state_df)
        return (
            batch_df.groupBy("hour_start")
            .agg(trip_count(), last_start)
            .join(state_df.select("hour_start", "is_closed"), "hour_start", "left")
            .withColumn("is_closed", was_closed)
        )

    def _add(self, state_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        merged_df = (
            state_df.unionByName(counts_df)
            .groupBy("hour_start")
            .agg(
                F.sum("trips").alias("trips"),
                F.max("last_start").alias("last_start"),
                F.bool_or("is_closed").alias("is_closed"),
            )
        )
        return merged_df.withColumn(
            "is_closed", F.col("is_closed") | self._is_over(merged_df)
        )

    def _is_over(self, state_df: DataFrame) -> Column:
        """Return whether the max event time in ``state_df`` is late enough to close ``hour_start``."""
        closes_at = F.col("hour_start") + (timedelta(hours=1) + self.grace)
        return F.coalesce(
            closes_at <= state_df.agg(F.max("last_start")).scalar(), F.lit(False)
        )

    def _publish(self) -> None:
        closed_df = self._hours().filter("is_closed").select("hour_start", "trips")
        newly_closed_df = self.closed_hours.unseen(closed_df, ["hour_start"])
        if not newly_closed_df.isEmpty():
            self.closed_hours.append(newly_closed_df)
            compact(self.closed_hours, WRITES_PER_PARTITION)
        self.warehouse.publish(self.closed_hours, self.late_trips)

    def _hours(self) -> DataFrame:
        return self._state.read_or_empty(StructType.fromDDL(_HOURLY_STATE_SCHEMA))
