"""Incrementally maintain the district and agency summaries, and publish a change feed per load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from geospend.jobs.expiry import expire_versions
from geospend.jobs.loads import YearlyMaster
from geospend.operators.attribution import (
    attribute_transactions,
    geocode_and_assign_cleaned_locations,
)
from geospend.operators.year_changes import (
    merge_yearly_locations,
    compute_year_signatures,
    aggregate_raw_locations_by_year,
)
from geospend.reports import summary_cells
from geospend.sinks.tables import (
    new_version,
    with_properties,
    write_table,
    write_version,
)
from geospend.sinks.yearly import (
    refresh_derived_years,
    read_side_table,
    write_side_table,
    write_changed_years,
)
from geospend.sources.files import latest_version, version_number
from geospend.sources.tables import (
    YearList,
    empty_table,
    resolve_retained_version,
    read_latest_properties,
    read_append_only_table,
    read_table,
    read_table_if_committed,
)
from geospend.workspace import materialize

FEED_SCHEMA = (
    "run_no int, congress int, geoid string, agency string, change string, "
    + summary_cells.VALUE_SCHEMA
)


class SummaryFeed:
    """Manages the tables under ``path`` that turn snapshot loads into summaries.

    ``master`` holds the current snapshots. ``transactions`` enriches them with points and
    districts, and ``subtotals`` aggregates those; both are partitioned by the source archive's
    fiscal year, and a year is rewritten only if its rows or points have changed. Appending to
    ``feed`` commits a run, and ``summaries`` is built by replaying that feed. If ``keep_versions``
    is set, older versions of every table except the feed expire after each run.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: int | None = None
    ):
        self._spark = spark
        self._path = path
        self._keep_versions = keep_versions
        self._master = YearlyMaster(spark, f"{path}/master")
        self._transactions = f"{path}/transactions"
        self._subtotals = f"{path}/subtotals"
        self._feed = f"{path}/feed"
        self._summaries = f"{path}/summaries"

    def summaries(self) -> DataFrame:
        """Return the current summary cells; see :mod:`geospend.reports.summary_cells`."""
        stored = read_table_if_committed(self._spark, self._summaries)
        return (
            empty_table(self._spark, summary_cells.CELL_SCHEMA)
            if stored is None
            else stored
        )

    def changes(self) -> DataFrame:
        """Return the cells added, changed or removed by each run, with their new values."""
        return read_append_only_table(self._spark, self._feed, FEED_SCHEMA)

    def apply_load(
        self,
        load: DataFrame,
        address_points: DataFrame,
        centroids: DataFrame,
        districts: DataFrame,
        run_no: int | None = None,
    ) -> None:
        """Ingest a load of raw actions and update all tables.

        If a run is interrupted, the previous summaries stay readable and retrying the call
        completes it. A no-op load creates no run, unless a scheduler passes a ``run_no`` greater
        than the last committed one.
        """
        self._replay_last_run()
        self._master.apply_load(load, always_publish=not self._master.version())
        last_state = read_latest_properties(self._spark, self._feed)
        master_version = str(self._master.version())
        last_run = int(last_state.get("run_no", 0))
        if last_state.get("master") != master_version or (run_no or 0) > last_run:
            facts = self._attribute(address_points, centroids, districts)
            subtotals = refresh_derived_years(
                self._spark, facts, summary_cells.yearly_subtotals, self._subtotals
            )
            self._publish(
                self._changes_since(last_state, subtotals),
                max(run_no or 0, last_run + 1),
            )
            self._replay_last_run()
        if self._keep_versions:
            for name in ("master", "transactions", "subtotals", "summaries"):
                expire_versions(
                    self._spark, f"{self._path}/{name}", self._keep_versions
                )

    def _attribute(
        self, address_points: DataFrame, centroids: DataFrame, districts: DataFrame
    ) -> YearList:
        snapshots = self._master.read()
        previous_locations = read_side_table(
            self._spark, self._transactions, "spellings"
        )
        raw_locations = aggregate_raw_locations_by_year(
            snapshots, self._master.signatures(), previous_locations
        )
        with new_version(self._spark, self._transactions) as version_dir:
            raw_locations = write_side_table(raw_locations, version_dir, "spellings")
            geocoded = geocode_and_assign_cleaned_locations(
                merge_yearly_locations(raw_locations),
                address_points,
                centroids,
                districts,
            )
            facts = attribute_transactions(
                snapshots.withColumnRenamed("fiscal_year", "stored"), geocoded, "stored"
            )
            renames = {"fiscal_year": "action_fiscal_year", "stored": "fiscal_year"}
            signatures = compute_year_signatures(raw_locations, geocoded)
            return write_changed_years(
                facts.withColumnsRenamed(renames), version_dir, signatures
            )

    def _changes_since(self, last_state: dict[str, str], new: YearList) -> DataFrame:
        spark, previous_cells, subtotals = (
            self._spark,
            self.summaries(),
            new.read(self._spark),
        )
        if last_state:
            old = YearList.of(
                spark,
                resolve_retained_version(
                    spark, self._subtotals, int(last_state["subtotals"])
                ),
            )
            changed_years = {
                year for year, _ in old.signatures.items() ^ new.signatures.items()
            }
            changed_areas = summary_cells.find_changed_areas(
                old.read(spark, changed_years), new.read(spark, changed_years)
            )
            areas = materialize(changed_areas)
            previous_cells, subtotals = (
                summary_cells.filter_by_areas(df, areas)
                for df in (previous_cells, subtotals)
            )
        return summary_cells.diff_cells(
            previous_cells, summary_cells.merge_cells(subtotals)
        )

    def _publish(self, changes: DataFrame, run_no: int) -> None:
        subtotals_version = version_number(latest_version(self._spark, self._subtotals))
        state = {
            "run_no": run_no,
            "master": self._master.version(),
            "subtotals": subtotals_version,
        }
        feed_rows = changes.select(lit(run_no).alias("run_no"), "*")
        write_version(
            with_properties(feed_rows, {key: str(state[key]) for key in state}),
            self._feed,
        )

    def _replay_last_run(self) -> None:
        last_state = read_latest_properties(self._spark, self._feed)
        if last_state != read_latest_properties(self._spark, self._summaries):
            changes = read_table(self._spark, self._feed)
            cells = summary_cells.apply_changes(self.summaries(), changes)
            write_table(cells, self._summaries, last_state)
