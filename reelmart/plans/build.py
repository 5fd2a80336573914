"""The batch job: stage the catalogue, write five dimensions and the fact table, then drop the staging tables.

Each finished table is committed to the warehouse manifest, so an interrupted job can be resumed
from the same staged rows. An existing star schema stays readable until its replacement is complete.
"""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.session import run_once, run_concurrently
from reelmart.sources.catalogue import Catalogue
from reelmart.sources.csv_source import CsvSource
from reelmart.sources.loading import (
    OnBadLine,
    is_streamed,
    upload_formats,
    write_uploads,
)
from reelmart.sources.schemas import (
    CAST,
    DIRECTING,
    GENRES,
    NAMES,
    RATINGS,
    STAGING_TABLES,
    TableSpec,
)
from reelmart.star import changes, dimensions
from reelmart.star.dimensions import Grain
from reelmart.star.fact import SOURCE_MOVIE, ratings_fact
from reelmart.star.literal_fact import expand_runs, fact_runs
from reelmart.storage.parquet import Snapshot
from reelmart.storage.scratch import scratch_scope
from reelmart.storage.warehouse import (
    PARTS,
    TableExistsError,
    Warehouse,
    WarehouseError,
)

DIMENSIONS = ("dim_movies", "dim_directors", "dim_genres", "dim_roles", "dim_date")
FACT = "fact_ratings"
STAR_TABLES = (*DIMENSIONS, FACT)

# The star schema omits unrated films' links, uncredited people and credits of unknown people, all of which a
# later batch may need. A refreshable build therefore retains its inputs under these table names.
REFRESH_INPUTS = {
    NAMES: "known_people",
    RATINGS: "current_ratings",
    GENRES: "genre_links",
    DIRECTING: "director_links",
    CAST: "cast_links",
}

# Partition keys that a refreshable build uses for the star tables that a refresh overwrites.
PARTITION_KEYS = {
    "dim_directors": "director_id",
    "dim_roles": "role_id",
    FACT: SOURCE_MOVIE,
}

# Write-audit-publish hook, called on each written table before it is published. Raising stops the build at that table.
Audit = Callable[[str, DataFrame], None]


@dataclass
class BuildState:
    """Options and progress of the latest build, persisted in the warehouse."""

    grain: str
    refreshable: bool
    replacing: bool
    beside_stream: bool = False
    parts: int = PARTS
    run: int = 1
    finished: bool = False
    written_in_run: dict[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, warehouse: Warehouse) -> "BuildState | None":
        return cls(**warehouse.notes["build"]) if "build" in warehouse.notes else None

    def as_notes(self) -> dict[str, object]:
        return {"build": asdict(self)}

    def working_name(self, table: str) -> str:
        return f"next_{table}" if self.replacing else table

    def staged_name(self, table: str) -> str:
        """Return the staging table name, prefixed where needed to avoid replacing or dropping a stream's tables."""
        return f"build_{table}" if self.beside_stream else table


def write_staging(catalogue: Catalogue, warehouse: Warehouse) -> dict[str, Snapshot]:
    """Copy typed tables into the warehouse, so that a resumed build reads the same rows it started with."""
    return warehouse.write_all(
        {table.name: catalogue[table].to(table.schema) for table in STAGING_TABLES}
    )


def _get_staging_snapshots(warehouse: Warehouse) -> dict[str, Snapshot]:
    return {table.name: warehouse.snapshot(table.name) for table in STAGING_TABLES}


def _commit(
    warehouse: Warehouse,
    state: BuildState,
    name: str,
    snapshot: Snapshot,
    audit: Audit | None,
) -> None:
    if audit:
        audit(name, snapshot.read(warehouse.spark))
    state.written_in_run[name] = state.run
    warehouse.publish({state.working_name(name): snapshot}, notes=state.as_notes())


def _get_or_write_snapshot(
    warehouse: Warehouse, state: BuildState, name: str, derive: Callable[[], DataFrame]
) -> Snapshot:
    """Return the table's snapshot if an earlier run of this build committed it; otherwise write a new one."""
    if name in state.written_in_run:
        return warehouse.tables[state.working_name(name)]
    return warehouse.write(
        name,
        derive(),
        PARTITION_KEYS.get(name) if state.refreshable else None,
        state.parts,
    )


def _build_remaining_tables(
    warehouse: Warehouse, state: BuildState, audit: Audit | None
) -> None:
    """Build and commit the remaining dimensions, then the fact table.

    Fact rows are prepared concurrently with the dimensions, unless an audit could still abort the build.
    """
    spark = warehouse.spark
    staged = Catalogue(lambda table: warehouse.read(state.staged_name(table.name)))
    builders = {
        "dim_movies": lambda: dimensions.movie_dimension_of_stored(staged.movies),
        "dim_directors": lambda: dimensions.director_dimension(
            staged.names, staged.directing
        ),
        "dim_genres": lambda: dimensions.genre_dimension(
            staged.genres, Grain(state.grain)
        ),
        "dim_roles": lambda: dimensions.role_dimension(staged.names, staged.cast),
        "dim_date": lambda: dimensions.date_dimension(staged.movies),
    }
    writers = {
        name: run_once(
            partial(_get_or_write_snapshot, warehouse, state, name, builders[name])
        )
        for name in DIMENSIONS
    }

    def build_dimensions() -> None:
        for name, snapshot in run_concurrently(spark, writers).items():
            if name not in state.written_in_run:
                _commit(warehouse, state, name, snapshot, audit)

    def prepare_fact() -> DataFrame:
        if state.grain == Grain.LITERAL:
            return expand_runs(fact_runs(staged))
        return ratings_fact(
            staged, writers["dim_genres"]().read(spark), with_source=state.refreshable
        )

    steps = {"dimensions": build_dimensions, FACT: prepare_fact}
    results = (
        {name: step() for name, step in steps.items()}
        if audit
        else run_concurrently(spark, steps)
    )
    _commit(
        warehouse,
        state,
        FACT,
        _get_or_write_snapshot(warehouse, state, FACT, lambda: results[FACT]),
        audit,
    )


def _write_refresh_inputs(
    warehouse: Warehouse, state: BuildState
) -> dict[str, Snapshot]:
    """Write partitioned people and ratings tables, which a refresh overwrites, and reuse the staged link tables."""

    def retain_input(table: TableSpec) -> Snapshot:
        staged = warehouse.tables[state.staged_name(table.name)]
        if table not in (NAMES, RATINGS):
            return staged
        df = changes.with_null_version(staged.read(warehouse.spark))
        return warehouse.write(REFRESH_INPUTS[table], df, table.key[0], state.parts)

    return run_concurrently(
        warehouse.spark,
        {name: partial(retain_input, table) for table, name in REFRESH_INPUTS.items()},
    )


def _finalize_build(warehouse: Warehouse, state: BuildState) -> None:
    """Publish the new star schema and drop the staging tables in a single commit."""
    tables = {name: warehouse.tables[state.working_name(name)] for name in STAR_TABLES}
    if state.refreshable:
        tables |= _write_refresh_inputs(warehouse, state)
    tables_to_drop = [state.staged_name(table.name) for table in STAGING_TABLES]
    tables_to_drop += [*map(state.working_name, STAR_TABLES), *REFRESH_INPUTS.values()]
    state.finished = True
    warehouse.publish(tables, drop=tables_to_drop, notes=state.as_notes())


def build_star(
    warehouse: Warehouse,
    stage: Callable[[Warehouse], Mapping[str, Snapshot]] = _get_staging_snapshots,
    *,
    grain: Grain = Grain.CONFORMED,
    refreshable: bool = False,
    parts: int = PARTS,
    overwrite: bool = False,
    resume: bool = False,
    audit: Audit | None = None,
) -> Warehouse:
    """Build the star schema from the six tables that `stage` writes, by default those staged by a load or a stream.

    Existing star tables are replaced only with `overwrite`. With `resume`, an interrupted build continues from its
    first missing table, and a finished build is left unchanged. A `refreshable` build splits the tables that a refresh
    overwrites into `parts` partitions. A stream's tables are retained, so the next build sees all uploads again.
    """
    if refreshable and grain == Grain.LITERAL:
        raise WarehouseError(
            "A literal-grain fact has no unique rows to match, so it cannot be refreshed."
        )
    state = BuildState.of(warehouse)
    if resume and state and state.finished and not overwrite:
        return warehouse
    if resume and state and not state.finished:
        if (state.grain, state.refreshable) != (grain, refreshable):
            raise WarehouseError(
                "The stopped build had other options; repeat them, or start afresh with overwrite."
            )
        state.run += 1
        warehouse.publish({}, notes=state.as_notes())
    else:
        replacing = any(name in warehouse.tables for name in STAR_TABLES)
        if replacing and not overwrite:
            raise TableExistsError(
                f"Database {warehouse.database} holds star tables; ask for overwrite or resume."
            )
        state = BuildState(
            Grain(grain).value, refreshable, replacing, is_streamed(warehouse), parts
        )
        staged = {
            state.staged_name(name): snapshot
            for name, snapshot in stage(warehouse).items()
        }
        warehouse.publish(staged, notes=state.as_notes())
    if FACT not in state.written_in_run:
        with scratch_scope():
            _build_remaining_tables(warehouse, state, audit)
    _finalize_build(warehouse, state)
    return warehouse


def build_from_tables(
    catalogue: Catalogue, warehouse: Warehouse, **options
) -> Warehouse:
    """Build the star schema from typed tables, passing `options` to `build_star`."""
    return build_star(warehouse, partial(write_staging, catalogue), **options)


def build_from_csv(
    spark: SparkSession,
    source_folder: str,
    database: str,
    location: str | None = None,
    *,
    on_bad_line: OnBadLine = OnBadLine.QUARANTINE,
    multiline: bool = False,
    allow_missing: bool = False,
    **options,
) -> Warehouse:
    """Build the star schema in `database` from a folder of CSV uploads, passing `options` to `build_star`.

    If one of the six files is missing from every upload, the job fails without changes, unless `allow_missing` is set.
    """
    source = CsvSource(spark, source_folder, allow_missing=allow_missing)
    stage = partial(
        write_uploads,
        source,
        formats=upload_formats(multiline=multiline),
        on_bad_line=on_bad_line,
    )
    return build_star(Warehouse(spark, database, location), stage, **options)
