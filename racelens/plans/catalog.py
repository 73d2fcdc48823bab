"""The view catalog: 24 reusable views registered as Spark temporary views.

Each view is a function of the table set; :func:`register_views` builds every
view, registers it with ``createOrReplaceTempView`` (replacing any earlier
view of the same name), and reports per view whether that worked.  A failing
view does not stop the others; by default the job raises at the end if any
failed, after the report is complete.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..operators import championship, constructors, drivers, races, results, timing
from ..sources.tables import RAW_SCHEMAS, RaceTables

ViewBuilder = Callable[[RaceTables], DataFrame]

# The catalog, in registration order.
VIEWS: dict[str, ViewBuilder] = {
    "driver_details": lambda t: drivers.driver_details(t.drivers),
    "driver_career_stats": lambda t: drivers.driver_career_stats(t.results, t.drivers),
    "driver_normalized_points": lambda t: drivers.driver_normalized_points(t.results, t.drivers),
    "driver_yearly_progression": lambda t: drivers.driver_yearly_progression(
        t.driver_standings, t.races, t.drivers),
    "driver_dnf_stats": lambda t: drivers.driver_dnf_stats(t.results, t.status_codes, t.drivers),
    "driver_grid_performance": lambda t: drivers.driver_grid_performance(
        t.results, t.races, t.drivers),
    "teammate_comparison": lambda t: drivers.teammate_comparison(t.results, t.races, t.drivers),
    "constructor_season_points": lambda t: constructors.constructor_season_points(
        t.results, t.races, t.constructors),
    "constructor_season_avg_points": lambda t: constructors.constructor_season_avg_points(
        t.results, t.races, t.constructors),
    "constructor_decade_points": lambda t: constructors.constructor_decade_points(
        t.results, t.races, t.constructors),
    "driver_constructor_combos": lambda t: constructors.driver_constructor_combos(
        t.results, t.drivers, t.constructors),
    "race_retirements": lambda t: races.race_retirements(
        t.results, t.status_codes, t.races, t.circuits),
    "race_overtakes": lambda t: races.race_overtakes(t.results, t.races, t.circuits),
    "circuit_dnf_rates": lambda t: races.circuit_dnf_rates(
        t.results, t.races, t.circuits, t.status_codes),
    "driver_circuit_performance": lambda t: races.driver_circuit_performance(
        t.results, t.races, t.circuits, t.drivers),
    "driver_grid_vs_finish": lambda t: drivers.driver_grid_vs_finish(t.results, t.drivers),
    "sprint_vs_race_winners": lambda t: races.sprint_vs_race_winners(
        t.races, t.sprint_results, t.results, t.drivers, t.constructors),
    "driver_laptime_performance": lambda t: timing.driver_laptime_performance(
        t.lap_times, t.races, t.drivers),
    "driver_pitstop_stats": lambda t: timing.driver_pitstop_stats(t.pit_stops, t.races, t.drivers),
    "team_pitstop_performance": lambda t: timing.team_pitstop_performance(
        t.pit_stops, t.races, t.results, t.constructors),
    "pitstop_strategy": lambda t: timing.pitstop_strategy(t.pit_stops),
    "championship_leadership": lambda t: championship.championship_leadership(
        t.results, t.races, t.drivers),
    "title_fight_gaps": lambda t: championship.title_fight_gaps(
        t.constructor_standings, t.races, t.constructors),
    "summary_stats": lambda t: results.summary_stats(
        t.races, t.drivers, t.constructors, t.circuits, t.results),
}

REPORT_SCHEMA = "view_name string, ok boolean, error string"


class ViewRegistrationError(RuntimeError):
    """Raised after registration when at least one view failed.

    ``report`` has (view name, ok, error text) of every view.
    """

    def __init__(self, report: list[tuple[str, bool, str | None]]):
        self.report = report
        super().__init__("views failed:\n" + "\n".join(f"{name}: {error}" for name, ok, error in report if not ok))


def register_views(spark: SparkSession, tables: RaceTables,
                   views: dict[str, ViewBuilder] | None = None,
                   fail_on_error: bool = True, parallel_builds: int = 8) -> DataFrame:
    """Create or replace every view of the catalog and report each, sorted by view_name.

    A view counts as created once its plan has been analysed and registered
    (analysis errors such as a missing column surface here).  With
    ``fail_on_error`` the job raises :class:`ViewRegistrationError` after the
    whole catalog was attempted.  ``parallel_builds`` plans are built at a
    time.
    """
    catalog = views or VIEWS
    for name in RAW_SCHEMAS:
        # Create each table's DataFrame once, before the threads share the
        # accessor; a table that cannot be read fails the views that use it.
        try:
            tables.table(name)
        except Exception:  # reported by each view that reads the table
            pass

    def build(name: str) -> DataFrame:
        df = catalog[name](tables)
        df.schema  # analyse the plan now so that errors are reported per view
        return df

    # Building and analysing a plan is driver-side work of a fraction of a
    # second per view; the views are independent, so they are built
    # concurrently and then registered in catalog order.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_builds, len(catalog)))) as pool:
        pending = {name: pool.submit(build, name) for name in catalog}
    report = []
    for name, future in pending.items():
        try:
            future.result().createOrReplaceTempView(name)
            report.append((name, True, None))
        except Exception as exc:  # each failure is reported, not raised, until the end
            report.append((name, False, f"{type(exc).__name__}: {exc}".strip()))
    report.sort(key=lambda r: r[0])
    if fail_on_error and not all(ok for _, ok, _ in report):
        raise ViewRegistrationError(report)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def registered_views(spark: SparkSession) -> list[str]:
    """Names of the temporary views now registered in the session, sorted."""
    return sorted(t.name for t in spark.catalog.listTables() if t.isTemporary)


def run_register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return register_views(spark, RaceTables(spark, data_dir))
