"""Track the inputs of each branch in a register's two stages. A branch is stale if they change."""

import json
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from threading import Lock
from typing import NamedTuple

from doorgrid.functions.geo import is_valid_point
from doorgrid.operators.batches import batch_labels
from doorgrid.operators.places import Places
from doorgrid.registers import CENSUS_ADDRESS, PERSON, Register
from doorgrid.sources.catalog import Source
from doorgrid.sources.inputs import InputTables
from doorgrid.sources.schemas import column_names
from doorgrid.storage.branches import BranchTable
from doorgrid.storage.files import Folder, row_checksum_agg, fingerprint

TREATED, GEOLOCATED = STAGES = ("treated", "geolocated")
EXACT, TOLERANT, LEARNED = MATCHINGS = ("exact", "tolerant", "learned")


class CensusContents(NamedTuple):
    """The branches present in a census file and a checksum of its rows with valid coordinates."""

    branches: list[str]
    digest: int


def geolocated_stage_name(
    register: Register, grid: str | None = None, matching: str = EXACT
) -> str:
    """Return the geolocated table name, which is unique per matching strategy and grid."""
    suffixes = [
        option
        for option in (matching, grid)
        if option not in (EXACT, None, register.grid)
    ]
    return "_".join([GEOLOCATED, *suffixes])


class Lineage:
    """Maps sources to branches based on the input folder listing.

    Only census files are scanned, because they may contain rows from another state. Each file
    version is scanned once, and the result is cached in ``cache_folder``.
    """

    def __init__(self, inputs: InputTables, places: Places, cache_folder: Folder):
        self._inputs = inputs
        self._places = places
        self._records = cache_folder
        self._contents: dict[Source, CensusContents] | None = None
        self._contents_lock = Lock()
        self._errors: list[Exception] = []

    def feeding(
        self, register: Register, existing_table: BranchTable
    ) -> dict[str, list[Source]]:
        """Return the sources of each branch that has at least one.

        An existing batch or state branch that no longer receives rows keeps its recorded
        sources, so it is rebuilt as empty.
        """
        sources = self._inputs.sources(register)
        if not sources:
            raise self._inputs.not_found(register)
        sources_by_branch = defaultdict(list)
        for source in sources:
            for branch in self._branches(register, source):
                sources_by_branch[branch].append(source)
        if register in (PERSON, CENSUS_ADDRESS):
            sources_by_path = {source.path: source for source in sources}
            for branch, recorded in existing_table.recorded_inputs().items():
                if (
                    branch not in sources_by_branch
                    and sources_by_path.keys() >= recorded["sources"].keys()
                ):
                    sources_by_branch[branch] = [
                        sources_by_path[path] for path in recorded["sources"]
                    ]
        return dict(sources_by_branch)

    def treated_inputs(
        self, register: Register, sources_by_branch: Mapping[str, Collection[Source]]
    ) -> dict[str, dict]:
        """Return the source versions and place table versions for each branch."""
        versions = self._inputs.sources(register)
        shared_inputs = self._inputs.table_versions("states", "municipalities")
        if register == PERSON:
            shared_inputs["batches"] = self._inputs.scope.batches
        return {
            branch: {
                "sources": {source.path: versions[source] for source in sources},
                **shared_inputs,
            }
            for branch, sources in sources_by_branch.items()
        }

    def readable_census(self) -> list[Source]:
        """Return the census sources, excluding unreadable raw files."""
        if self._inputs.has_table(CENSUS_ADDRESS.table):
            return list(self._inputs.sources(CENSUS_ADDRESS))
        return list(self._census_contents())

    def census_errors(self) -> list[Exception]:
        """Return the error raised for each unreadable census file."""
        self.readable_census()
        return self._errors

    def gazetteer_version(self) -> str:
        """Fingerprint the gazetteer's inputs. Raw file rows count only with valid coordinates."""
        if self._inputs.has_table(CENSUS_ADDRESS.table):
            census_version = list(self._inputs.sources(CENSUS_ADDRESS).values())
        else:
            census_version = sum(
                contents.digest for contents in self._census_contents().values()
            )
        return fingerprint(
            [census_version, self._inputs.table_versions("municipalities")]
        )

    def _branches(self, register: Register, source: Source) -> Collection[str]:
        if register == PERSON:
            return batch_labels(self._inputs.scope.batches)
        if register != CENSUS_ADDRESS:
            years = (
                [source.ano] if source.ano else self._inputs.scope.years_of(register)
            )
            return [str(year) for year in years]
        if source.uf:
            contents = self._census_contents().get(source)
            return {
                f"{source.ano}/{source.uf}",
                *(contents.branches if contents else ()),
            }
        labelled_df = self._places.with_state_label(
            self._inputs.register(register, spread=False)
        )
        return [
            f"{ano}/{uf}"
            for ano, uf in labelled_df.select("ano", "uf").distinct().collect()
        ]

    def _census_contents(self) -> dict[Source, CensusContents]:
        with self._contents_lock:
            if self._contents is None:
                states_version = self._inputs.table_versions("states")
                cache_files = {
                    source: f"{fingerprint([source, version, states_version])}.json"
                    for source, version in self._inputs.sources(CENSUS_ADDRESS).items()
                }
                uncached_sources = [
                    source
                    for source in cache_files
                    if not self._records.exists(cache_files[source])
                ]
                for source, contents in self._inspect(uncached_sources).items():
                    self._records.write_text(cache_files[source], json.dumps(contents))
                self._contents = {
                    source: CensusContents(
                        *json.loads(self._records.read_text(filename))
                    )
                    for source, filename in cache_files.items()
                    if self._records.exists(filename)
                }
            return self._contents

    def _inspect(self, sources: Sequence[Source]) -> dict[Source, CensusContents]:
        """Scan census files in one job. On failure, bisect them to isolate the unreadable ones."""
        try:
            return self._scan(sources) if sources else {}
        except Exception as error:
            if len(sources) == 1:
                self._errors.append(error)
                return {}
            midpoint = len(sources) // 2
            return self._inspect(sources[:midpoint]) | self._inspect(sources[midpoint:])

    def _scan(self, sources: Sequence[Source]) -> dict[Source, CensusContents]:
        groups = (
            self._places.with_state_label(
                self._inputs.delivered(CENSUS_ADDRESS, sources)
            )
            .groupBy("source", "ano", "uf", is_valid_point().alias("is_located"))
            .agg(row_checksum_agg(*column_names(CENSUS_ADDRESS.table)).alias("digest"))
            .collect()
        )

        def summarize_source(source: Source) -> CensusContents:
            source_groups = [group for group in groups if group.source == source.path]
            digest = sum(
                int(group.digest) for group in source_groups if group.is_located
            )
            return CensusContents(
                sorted({f"{group.ano}/{group.uf}" for group in source_groups}), digest
            )

        return {source: summarize_source(source) for source in sources}
