"""Job inputs, output directory and the tables shared across jobs."""

from collections.abc import Callable, Collection, Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from doorgrid.analysis.postal import cep_homes
from doorgrid.concurrency import (
    computed_by_one_thread,
    raise_if_errors,
    run_concurrently,
)
from doorgrid.functions.reuse import evaluate_once
from doorgrid.lineage import TREATED, Lineage, geolocated_stage_name
from doorgrid.operators import treat
from doorgrid.operators.batches import batch_by_position, batch_label_for_row
from doorgrid.operators.cache import GeocodeCache, build_entries_from_history
from doorgrid.operators.cells import with_cells
from doorgrid.operators.gazetteer import build_gazetteer, usable_addresses
from doorgrid.operators.geocode import LOCATION, Geocoder, match_fields
from doorgrid.operators.joins import union_all
from doorgrid.operators.merge import PersonLocations
from doorgrid.operators.places import Places
from doorgrid.operators.street_pages import StreetPages
from doorgrid.registers import (
    ADDRESS,
    CENSUS_ADDRESS,
    EQUAL_AREA,
    ESTABLISHMENT,
    FACILITY_CACHE,
    FAMILY,
    GRIDS,
    PERSON,
    SCHOOL,
    AddressColumns,
    Register,
    Scope,
)
from doorgrid.sources.catalog import Source
from doorgrid.sources.columns import require_columns
from doorgrid.sources.facilities import FACILITY_ADDRESS, extract_facility_addresses
from doorgrid.sources.inputs import InputTables
from doorgrid.sources.schemas import SCHEMAS
from doorgrid.sources.schools import parse_school_lines
from doorgrid.storage.branches import BranchTable
from doorgrid.storage.files import Folder, fingerprint
from doorgrid.storage.scratch import materialize, create_scratch_folder
from doorgrid.storage.upserts import UpsertTable
from doorgrid.storage.versioned import VersionedTable

CACHE_TABLE = "geocode_cache"


class Workspace:
    """Binds the operators to an input directory and an output directory.

    Later jobs reuse the gazetteer, geocode cache and register stages persisted in the output
    directory. If no output directory is given, everything is written to scratch space.

    By default, a corrupt census file fails every job that needs the gazetteer. Callers that report
    the error themselves can set ``spare_broken_census`` to reuse the persisted gazetteer or, if
    there is none, build it from the remaining files.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        scope: Scope = Scope(),
        spare_broken_census: bool = False,
    ):
        self.spark = spark
        self.inputs = InputTables(spark, data_dir, scope)
        self._spare_broken_census = spare_broken_census
        self._out_dir = out_dir
        self._out_dir_lock = Lock()
        self._stages: dict[str, BranchTable] = {}

    def path(self, name: str = "") -> str:
        """Return a path under the output directory."""
        with self._out_dir_lock:
            self._out_dir = self._out_dir or create_scratch_folder(self.spark)
        return f"{self._out_dir}/{name}"

    def versioned(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))

    def stage(self, register: Register, stage_name: str) -> BranchTable:
        name = f"{register.name}/{stage_name}"
        if name not in self._stages:
            self._stages[name] = BranchTable(
                self.spark, self.path(name), register.partition_by
            )
        return self._stages[name]

    @computed_by_one_thread
    def places(self) -> Places:
        return Places(self.inputs.table("states"), self.inputs.table("municipalities"))

    @computed_by_one_thread
    def lineage(self) -> Lineage:
        metadata_dir = Folder(self.spark, self.path(f"{CENSUS_ADDRESS.name}/_contents"))
        return Lineage(self.inputs, self.places, metadata_dir)

    def boundaries(self) -> DataFrame:
        return self.inputs.table("municipalities", "code_muni", "boundary")

    def usable_addresses(self) -> DataFrame:
        sources = self.lineage.readable_census() if self._spare_broken_census else None
        census_df = self.inputs.register(CENSUS_ADDRESS, sources)
        return usable_addresses(census_df, self.inputs.table("municipalities"))

    @computed_by_one_thread
    def cep_homes(self) -> DataFrame:
        """Lookup table from postal code to municipality, persisted alongside the gazetteer."""
        table = self.versioned("cep_homes")
        version = self.gazetteer_version
        if table.built_from == version:
            return table.read()
        lookup_df = cep_homes(self.usable_addresses())
        return table.replace(lookup_df, built_from=self.lineage.gazetteer_version())

    @computed_by_one_thread
    def gazetteer_version(self) -> str:
        """Version identifier that changes whenever the gazetteer needs rebuilding."""
        errors = self.lineage.census_errors()
        if not self._spare_broken_census:
            raise_if_errors(errors)
        if errors and self._gazetteer_table.exists:
            return self._gazetteer_table.built_from
        return self.lineage.gazetteer_version()

    @computed_by_one_thread
    def geocoder(self) -> Geocoder:
        """Geocoder backed by the persisted gazetteer, which is built first if missing or stale."""
        table = self._gazetteer_table
        version = self.gazetteer_version
        if table.built_from != version:
            gazetteer_df = build_gazetteer(self.usable_addresses())
            table.replace(gazetteer_df, partition_by=["tier"], built_from=version)
        return Geocoder.from_table(table, self.places, lambda: self.street_pages)

    @computed_by_one_thread
    def street_pages(self) -> StreetPages:
        """The gazetteer's addresses indexed by street, persisted alongside it on first use."""

        def get_or_build(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
            table = self.versioned(name)
            version = self.gazetteer_version
            if table.built_from == version:
                return table.read()
            return table.replace(compute(), built_from=version)

        return StreetPages.of(self.gazetteer, get_or_build)

    @property
    def gazetteer(self) -> DataFrame:
        return self.geocoder.gazetteer

    @computed_by_one_thread
    def cache(self) -> GeocodeCache:
        """Persisted geocode cache. Imports the input cache initially and whenever that changes."""
        return GeocodeCache(
            *run_concurrently(self.spark, self._cache_table, lambda: self.geocoder)
        )

    def geolocate(
        self,
        df: DataFrame,
        address: AddressColumns = ADDRESS,
        cache: str | None = None,
        grid: str = EQUAL_AREA,
    ) -> DataFrame:
        """Add ``nivel``, ``lon``, ``lat`` and cell ids to any table of addresses.

        If a ``cache`` name is given, each address is geocoded only the first time it is seen.
        """
        require_columns(df.columns, filter(None, address), "the address table")
        if conflicts := set(LOCATION).intersection(map(str.lower, df.columns)):
            raise ValueError(
                f"the address table already has the columns {sorted(conflicts)}"
            )
        if cache:
            geocoded_df = self.cache.geocode(df, cache, address)
        else:
            geocoded_df = self.geocoder.geocode(df, address)
        return with_cells(geocoded_df.select(*df.columns, *LOCATION), grid)

    def person_locations(self, name: str) -> PersonLocations:
        """Open the named person table, initializing it from the register if it does not exist."""
        table = UpsertTable(self.versioned(name), ["cpf"])
        locations = PersonLocations(table, self.geocoder)
        if not table.exists:
            locations.start_from(self.inputs.register(PERSON, spread=False))
        return locations

    def prepare_geocoding(self, *registers: Register) -> None:
        """Persist the gazetteer, and the geocode cache if any of the registers uses it."""
        for register in registers:
            getattr(self, "cache" if register.cache else "geocoder")

    def addresses(self, register: Register) -> DataFrame:
        """Read a register's cleaned rows from storage if up to date, otherwise compute them."""
        partitions = self._current_branches(register)
        if partitions is None:
            return self._treat(register, self.inputs.register(register), ["cpf"])
        stored_df = self.stage(register, TREATED).read(partitions)
        return stored_df.select(
            register.id, *register.partition_by, *register.address
        ).drop("lote")

    def person_addresses(self) -> DataFrame:
        """Return cleaned person addresses keyed by ``file_offset``, which is not persisted."""
        return treat.treat_persons(
            self.inputs.register(PERSON), self.places, ["file_offset"]
        )

    def treated(
        self, register: Register, sources: Collection[Source] | None = None
    ) -> DataFrame:
        """Recompute a register's cleaned rows for a partitioned write, labeling persons by batch.

        Avoids a shuffle unless the table is too small to keep all cores busy.
        """
        batches = self.inputs.scope.batches
        person_keys = ["cpf", "lote"]
        if not self.inputs.has_table(register.table):
            raw_df = self.inputs.delivered(register, sources)
            if register == PERSON:
                raw_df = raw_df.withColumn(
                    "lote", evaluate_once(batch_label_for_row(batches, "file_offset"))
                )
            return self._treat(register, raw_df, person_keys)
        raw_df = self.inputs.table(register.table)
        if register == PERSON:
            raw_df = raw_df.withColumn("lote", evaluate_once(self._person_batch))
        partition_cols = (
            ("ano", "code_state")
            if register == CENSUS_ADDRESS
            else register.partition_by
        )
        return self._treat(
            register, self.inputs.spread(raw_df, register, *partition_cols), person_keys
        )

    def geolocated_inputs(
        self, register: Register, grid: str, **extra: object
    ) -> dict[str, dict]:
        """Map each completed cleaned partition to the dependencies of its geolocated rows."""
        shared_inputs = {"gazetteer": self.gazetteer_version, "grid": grid, **extra}
        if register.cache:
            shared_inputs |= self.inputs.table_versions(CACHE_TABLE)
        completed = self.stage(register, TREATED).finished()
        return {
            partition: {"treated": completed[partition].built_from, **shared_inputs}
            for partition in completed
        }

    def stacked(self, *registers: Register) -> DataFrame:
        """Union the registers' cleaned addresses, with ``register``, ``id`` and ``ano`` columns."""
        return union_all(
            self.addresses(register).select(
                lit(register.name).alias("register"),
                col(register.id).cast("string").alias("id"),
                register.year().alias("ano"),
                *register.address.renamed(),
            )
            for register in registers
        )

    def match_fields(self, register: Register, *keep: str) -> DataFrame:
        """Return the ``keep`` columns and the match fields of a register's ``addresses``."""
        addresses_df = self.addresses(register)
        return match_fields(
            addresses_df, self.places, register.address, keep, register.is_standard
        )

    def locate(
        self,
        register: Register,
        cleaned_df: DataFrame,
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add ``nivel``, ``lon`` and ``lat``, using the register's cache if it has one.

        ``keep`` lists the input columns to retain and defaults to all of them.
        """
        keep = cleaned_df.columns if keep is None else keep
        if register.cache:
            geocoded_df = self.cache.geocode(
                cleaned_df, register.cache, register.address
            )
        else:
            geocoded_df = self.geocoder.geocode(
                cleaned_df, register.address, register.is_standard, keep
            )
        return geocoded_df.select(*keep, *LOCATION)

    def located(
        self, register: Register, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Geocode the register's ``addresses``, retaining the ``keep`` columns (default: all)."""

        def load_addresses() -> DataFrame:
            addresses_df = self.addresses(register)
            return materialize(addresses_df) if register.cache else addresses_df

        df, _ = run_concurrently(
            self.spark, load_addresses, lambda: self.prepare_geocoding(register)
        )
        return self.locate(register, df, keep)

    def points(self, register: Register) -> DataFrame:
        """Read each row's id, ``ano`` and location if up to date, otherwise compute them."""
        stored_df = self.stored_points(register)
        keep = [register.id, "ano"] if register.years else [register.id]
        return (
            _select_points(register, self.located(register, keep))
            if stored_df is None
            else stored_df
        )

    def stored_points(self, register: Register) -> DataFrame | None:
        """Read ``points`` from any grid's up-to-date geolocated table, or return None."""
        if partitions := self._current_branches(register):
            for grid in GRIDS:
                table = self.stage(register, geolocated_stage_name(register, grid))
                if not table.stale(self.geolocated_inputs(register, grid)):
                    return _select_points(register, table.read(partitions))
        return None

    def facilities(self) -> DataFrame:
        return extract_facility_addresses(self.inputs.facility_rows())

    def located_facilities(self) -> DataFrame:
        return self.cache.geocode(self.facilities(), FACILITY_CACHE, FACILITY_ADDRESS)

    def _current_branches(self, register: Register) -> list[str] | None:
        """Return the input partitions if all are up to date in the cleaned table, else None."""
        if self._out_dir is None or not self.stage(register, TREATED).exists:
            return None
        table = self.stage(register, TREATED)
        inputs = self.lineage.treated_inputs(
            register, self.lineage.feeding(register, table)
        )
        return None if table.stale(inputs) else list(inputs)

    def _treat(
        self, register: Register, raw_df: DataFrame, person_keys: Sequence[str]
    ) -> DataFrame:
        if register == PERSON:
            return treat.treat_persons(raw_df, self.places, person_keys)
        if register == CENSUS_ADDRESS:
            return treat.treat_census_addresses(raw_df, self.places)
        cleaners = {
            FAMILY: treat.treat_families,
            ESTABLISHMENT: treat.treat_establishments,
            SCHOOL: treat.treat_schools,
        }
        df = parse_school_lines(raw_df) if register == SCHOOL else raw_df
        return cleaners[register](df, self.places, self.inputs.scope.years_of(register))

    def _cache_table(self) -> VersionedTable:
        table = self.versioned(CACHE_TABLE)
        version = fingerprint(self.inputs.table_versions(CACHE_TABLE))
        if table.built_from == version:
            return table
        if self.inputs.has_table(CACHE_TABLE):
            history_df = self.inputs.table(CACHE_TABLE)
        else:
            history_df = self.spark.createDataFrame([], SCHEMAS[CACHE_TABLE])
        entries_df = build_entries_from_history(
            history_df, table.read() if table.exists else None
        )
        table.replace(entries_df, built_from=version)
        return table

    @computed_by_one_thread
    def _gazetteer_table(self) -> VersionedTable:
        return self.versioned("gazetteer")

    @computed_by_one_thread
    def _person_batch(self) -> Column:
        persons_df = self.inputs.table(PERSON.table)
        return batch_by_position(persons_df, n_batches=self.inputs.scope.batches)


def _select_points(register: Register, geocoded_df: DataFrame) -> DataFrame:
    return geocoded_df.select(register.id, register.year().alias("ano"), *LOCATION)
