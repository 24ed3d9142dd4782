"""The delivery tables of one folder and the derived frames shared by queries.

A :class:`Delivery` object loads each source table once with its declared
schema and memoises the derived plans (accepted areas, the area index,
intake, job states, positions, pricing, the demand series), so one query
that uses several of them reuses the same exchanges. Only accepted jobs are
materialised, as job states read them several times.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.operators import areas as area_ops
from courierflow.operators import demand as demand_ops
from courierflow.operators import intake as intake_ops
from courierflow.operators import jobs as job_ops
from courierflow.operators import locations as location_ops
from courierflow.operators.placement import AreaIndex
from courierflow.session import apply_session_conf
from courierflow.sources.tables import read_table

# Moments the queries default to.
END = datetime(2025, 4, 28, 0, 0, 0)  # end of recorded activity
DISPATCH = datetime(2025, 4, 27, 21, 30, 0)  # the dispatcher's "now"


# Columns of a job that its states are made from.
CORE = ("job_id", "restaurant_id", "create_time", "pickup_time", "dropoff_area_id", "received_at")


class Delivery:
    """Tables under ``root`` plus memoised derived frames."""

    def __init__(self, spark: SparkSession, root: str):
        apply_session_conf(spark)
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = {}
        self._states: dict[datetime, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    # --- areas and placement -------------------------------------------
    @cached_property
    def ingested_areas(self) -> DataFrame:
        return area_ops.ingest_areas(self.table("delivery_areas"))

    @cached_property
    def areas(self) -> DataFrame:
        return area_ops.accepted_areas(self.ingested_areas)

    @cached_property
    def index(self) -> AreaIndex:
        return AreaIndex(self.areas)

    @cached_property
    def restaurant_places(self) -> DataFrame:
        return intake_ops.restaurant_places(self.table("restaurants"), self.index)

    # --- intake and jobs -------------------------------------------------
    @cached_property
    def intake(self) -> DataFrame:
        return intake_ops.request_intake(self.table("delivery_requests"), self.table("restaurants"), self.index)

    @cached_property
    def jobs(self) -> DataFrame:
        return job_ops.accepted_jobs(self.intake)

    @cached_property
    def job_details(self) -> DataFrame:
        """The accepted jobs with all columns, materialised once. A query that needs
        them besides job states asks for them first; the states then start from them."""
        return self.jobs.checkpoint()

    @cached_property
    def job_core(self) -> DataFrame:
        """The accepted jobs' key columns, materialised once (a reliable
        checkpoint in the shared folder). Job states read them three times
        (claims, events, the fold), so the request table is deduplicated and
        placed once instead of once per use, and a lost executor recomputes
        nothing upstream of it."""
        if "job_details" in self.__dict__:
            return self.job_details.select(*CORE)
        return self.jobs.select(*CORE).checkpoint()

    @cached_property
    def resolved_claims(self) -> DataFrame:
        return job_ops.resolved_claims(self.table("courier_claims"), self.table("couriers"))

    def states(self, as_of: datetime = END) -> DataFrame:
        if as_of not in self._states:
            self._states[as_of] = self._fold(self.job_core, as_of)
        return self._states[as_of]

    def _fold(self, jobs: DataFrame, as_of: datetime) -> DataFrame:
        jobs = jobs.filter(F.col("create_time") <= F.lit(as_of))
        first = job_ops.first_claims(job_ops.eligible_claims(self.resolved_claims, jobs, as_of))
        steps = job_ops.job_steps(jobs, first, self.table("job_events"), as_of)
        return job_ops.fold_job_states(jobs, steps)

    def states_of(self, requests: DataFrame, as_of: datetime) -> DataFrame:
        """States of the jobs of some requests only, for questions about a short span
        of time: the others are neither placed nor folded."""
        intake = intake_ops.request_intake(requests, self.table("restaurants"), self.index)
        return self._fold(job_ops.accepted_jobs(intake).select(*CORE).checkpoint(), as_of)

    def requests_with(self, *rows: DataFrame) -> DataFrame:
        """Requests whose id occurs in any of ``rows``."""
        ids = reduce(DataFrame.union, [r.select("request_id") for r in rows]).distinct()
        return self.table("delivery_requests").join(ids, "request_id", "left_semi")

    def history(self, until: datetime) -> DataFrame:
        """Every job created by ``until`` with its state after each step up to
        ``until``; the state at any earlier moment is read from it."""
        jobs = self.job_core.filter(F.col("create_time") <= F.lit(until))
        first = job_ops.first_claims(job_ops.eligible_claims(self.resolved_claims, jobs, until))
        steps = job_ops.job_steps(jobs, first, self.table("job_events"), until)
        return job_ops.fold_job_history(jobs, steps)

    def positions(self, as_of: datetime = END, minutes: int | None = None) -> DataFrame:
        """Last positions of all couriers, or of those seen within ``minutes``."""
        return location_ops.latest_positions(self.table("courier_pings"), self.table("couriers"), as_of, minutes)

    def pricing(self, hourly_rate: float = 10.0) -> DataFrame:
        return job_ops.job_pricing(self.job_core, self.table("route_quotes"), hourly_rate)

    # --- demand ------------------------------------------------------------
    @cached_property
    def jobs_area(self) -> DataFrame:
        return demand_ops.jobs_with_area(self.jobs, self.restaurant_places)

    @cached_property
    def series(self) -> DataFrame:
        return demand_ops.hourly_demand(self.jobs_area)
