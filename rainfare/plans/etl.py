"""Batch ETL job that builds tables, views and exports from the three source files.

Each step reads the persisted output of the previous one, so the trips are cleaned only once and
an interrupted run resumes after its last completed step.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainfare.functions.numbers import total
from rainfare.operators.aggregates import AGGREGATES
from rainfare.operators.frames import union_all
from rainfare.plans.extract import SOURCE_NAMES, SourceFiles, snapshot_sources
from rainfare.plans.load import VIEWS, load_aggregates
from rainfare.plans.transform import store_aggregate, store_processed_trips
from rainfare.quality.joins import require_unique
from rainfare.schemas import DOUBLE, extend_schema
from rainfare.sources.inputs import BatchOutputs
from rainfare.storage.files import HadoopFileSystem, read_parquet
from rainfare.storage.journal import Journal
from rainfare.storage.layout import OutputLayout
from rainfare.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# The (trip count, revenue) column names of each table and view, or None where absent.
_MEASURES = {
    "daily_aggregations": ("trip_count", "daily_revenue"),
    "hourly_patterns": ("trip_count", None),
    "vendor_performance": ("total_trips", "total_revenue"),
    "vw_daily_revenue": (None, "total_revenue"),
    "vw_vendor_summary": ("total_trips", "total_revenue"),
}


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of extraction attempts and the delay between them."""

    attempts: int = 3
    delay_seconds: float = 10.0
    wait: Callable[[float], None] = time.sleep

    def run(self, action: Callable[[], object]) -> None:
        """Call ``action``, retrying on failure. An error on the final attempt is raised."""
        for attempt in range(1, self.attempts):
            try:
                action()
                return
            except Exception as error:
                log.warning(
                    "attempt %d of %d failed: %s", attempt, self.attempts, error
                )
                self.wait(self.delay_seconds)
        action()


@dataclass
class RunResult:
    """The outcome of a run: its steps, loaded row counts, warehouse objects and any error."""

    steps_run: list[str] = field(default_factory=list)
    steps_reused: list[str] = field(default_factory=list)
    loaded_rows: dict[str, int] = field(default_factory=dict)
    location: str | None = None
    tables: list[str] = field(default_factory=list)
    views: list[str] = field(default_factory=list)
    error: str | None = None

    @property
    def status(self) -> str:
        """The run status, either 'success' or 'failed'."""
        return "success" if self.error is None else "failed"

    @property
    def exit_code(self) -> int:
        """The process exit code: 0 on success, 1 on failure."""
        return int(self.error is not None)


@dataclass(frozen=True)
class _Step:
    name: str
    action: Callable[[], object]
    outputs: Sequence[str]


class BatchJob:
    """ETL job that writes to ``output_dir`` and the given or current database."""

    def __init__(
        self,
        spark: SparkSession,
        sources: SourceFiles,
        output_dir: str,
        database: str | None = None,
        retry: RetryPolicy = RetryPolicy(),
        by_day: bool = False,
    ) -> None:
        self._spark = spark
        self._sources = sources
        self._layout = OutputLayout(output_dir)
        self._stored = BatchOutputs(spark, output_dir)
        self._warehouse = Warehouse(spark, output_dir, database)
        self._retry = retry
        self._by_day = by_day
        self._fingerprint: str | None = None

    def run(self, on_step: Callable[[str], None] | None = None) -> RunResult:
        """Run the job, calling ``on_step`` after each step. Errors are reported in the result."""
        result = RunResult(location=self._warehouse.location)
        try:
            journal = Journal(self._spark, self._layout.progress)
            steps = self._steps()
            result.steps_reused = self._reusable(journal.latest(), steps)
            self._record(journal, result)
            for step in steps[len(result.steps_reused) :]:
                step.action()
                result.steps_run.append(step.name)
                self._record(journal, result)
                log.info("stored %s", step.name)
                if on_step:
                    on_step(step.name)
            result.loaded_rows = self._load()
            for name, object_kind in self._warehouse.contents().items():
                (result.views if object_kind == "view" else result.tables).append(name)
            self._record(journal, result, finished=True)
        except Exception as error:
            result.error = f"{type(error).__name__}: {error}"
            log.error(
                "the run failed: %s",
                result.error,
                exc_info=log.isEnabledFor(logging.INFO),
            )
        return result

    def table_report(self) -> DataFrame:
        """Report the row count, trip count and revenue of each table and view via the catalog."""

        def summarize_table(
            name: str, trips_column: str | None, revenue_column: str | None
        ) -> DataFrame:
            return self._warehouse.table(name).agg(
                F.lit(name).alias("object_name"),
                F.lit("view" if name in VIEWS else "table").alias("object_kind"),
                F.count("*").alias("row_count"),
                (total(trips_column) if trips_column else F.lit(None))
                .cast("long")
                .alias("trip_count"),
                (total(revenue_column) if revenue_column else F.lit(None))
                .cast("double")
                .alias("revenue"),
            )

        return union_all(
            summarize_table(name, *columns) for name, columns in _MEASURES.items()
        )

    def inventory(self, result: RunResult) -> DataFrame:
        """Report the current row count of each warehouse object listed by a successful run."""
        return union_all(
            self._warehouse.table(name).agg(
                F.lit(name).alias("object_name"),
                F.lit("view" if name in result.views else "table").alias("object_kind"),
                F.count("*").alias("row_count"),
                F.lit(name in result.loaded_rows).alias("loaded_by_run"),
            )
            for name in result.tables + result.views
        )

    def trips_report(self, keys: StructType) -> DataFrame:
        """Report snapshot rows, processed trips and revenue, grouped by ``keys``.

        A key column that is missing from every file is read as null.
        """
        schema = extend_schema(keys, total_amount=DOUBLE)
        stage_paths = {
            True: self._layout.raw("trips"),
            False: self._layout.processed("trips"),
        }
        trips = union_all(
            read_parquet(self._spark, schema, path).withColumn("is_raw", F.lit(is_raw))
            for is_raw, path in stage_paths.items()
        )
        return trips.groupBy(*keys.names).agg(
            F.count_if("is_raw").alias("snapshot_rows"),
            F.count_if(~F.col("is_raw")).alias("trip_count"),
            total("total_amount", ~F.col("is_raw")).alias("revenue"),
        )

    def output_report(self) -> DataFrame:
        """Report row and trip counts for raw trips, processed trips and each stored aggregate."""
        outputs = {
            "raw_trips": (self._stored.trips, F.count("*")),
            "processed_trips": (self._stored.processed_trips, F.count("*")),
            **{
                name: (self._aggregate(name), total(_MEASURES[name][0]))
                for name in AGGREGATES
            },
        }
        return union_all(
            df.agg(
                F.lit(name).alias("output_name"),
                F.count("*").alias("row_count"),
                trip_count.alias("trip_count"),
            )
            for name, (df, trip_count) in outputs.items()
        )

    def _steps(self) -> list[_Step]:
        layout = self._layout
        snapshot_paths = [layout.raw(name) for name in SOURCE_NAMES]
        return [
            _Step(
                "raw_snapshots", partial(self._retry.run, self._extract), snapshot_paths
            ),
            _Step("processed_trips", self._process, [layout.processed("trips")]),
            *[
                _Step(n, partial(self._summarize, n), [layout.processed(n)])
                for n in AGGREGATES
            ],
        ]

    def _reusable(self, last_run: dict | None, steps: list[_Step]) -> list[str]:
        """Return the leading steps an interrupted run completed with the same files and options."""
        if not last_run or last_run["finished"] or not last_run["steps"]:
            return []
        self._retry.run(self._take_fingerprint)
        if self._fingerprint != last_run["sources"]:
            return []
        fs = HadoopFileSystem(self._spark)
        reusable_steps = []
        for step in steps:
            if step.name not in last_run["steps"] or not all(
                map(fs.is_complete, step.outputs)
            ):
                break
            reusable_steps.append(step.name)
        return reusable_steps

    def _record(
        self, journal: Journal, result: RunResult, finished: bool = False
    ) -> None:
        completed_steps = result.steps_reused + result.steps_run
        journal.append(
            {
                "sources": self._fingerprint,
                "steps": completed_steps,
                "finished": finished,
            }
        )

    def _take_fingerprint(self) -> None:
        source_fingerprint = self._sources.fingerprint(self._spark)
        self._fingerprint = (
            f"{source_fingerprint}, {self._sources.trip_options}, by_day={self._by_day}"
        )

    def _extract(self) -> None:
        self._take_fingerprint()
        output_dir = self._layout.folder
        snapshot_sources(
            self._spark, self._sources.read(self._spark, output_dir), output_dir
        )

    def _process(self) -> None:
        require_unique(self._stored.zones, "locationid")
        require_unique(self._stored.weather_days, "weather_date")
        keep_undeclared = self._sources.trip_options.keep_undeclared
        store_processed_trips(
            self._stored, self._layout.folder, self._by_day, keep_undeclared
        )

    def _summarize(self, name: str) -> None:
        store_aggregate(name, self._stored.processed_trips, self._layout.folder)

    def _aggregate(self, name: str) -> DataFrame:
        return read_parquet(self._spark, AGGREGATES[name], self._layout.processed(name))

    def _load(self) -> dict[str, int]:
        load_report = load_aggregates(
            self._warehouse, {n: self._aggregate(n) for n in AGGREGATES}
        )
        return dict(load_report.select("table_name", "loaded_rows").collect())
