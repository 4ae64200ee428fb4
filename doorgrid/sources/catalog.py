"""Catalog of expected source files and change detection between file listings."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    format_string,
    least,
    lit,
    stack,
    substring_index,
    unix_micros,
    when,
)

from doorgrid.functions.text import null_text
from doorgrid.operators.joins import union_all
from doorgrid.operators.places import state_label
from doorgrid.registers import (
    CENSUS_ADDRESS,
    ESTABLISHMENT,
    ESTABLISHMENT_EARLY_CSV_YEAR,
    ESTABLISHMENT_FIRST_CSV_YEAR,
    FAMILY,
    PERSON,
    SCHOOL,
    Scope,
)

# Path templates for each register, by year and state, relative to the delivery folder.
FAMILY_PATH = "family/cad_familia_12%d.parquet"
SCHOOL_PATH = "school/microdados_ed_basica_%d.csv"
ESTABLISHMENT_PATH = "establishment/estab%d"
PERSON_PATH = "person/cpf.csv"
CENSUS_PATH = "census_address/%d/%s.parquet"

SCHOOL_ENCODING = "ISO-8859-1"
_MAX_PATH_DEPTH = 3


class Source(NamedTuple):
    """An expected input: a single file or a folder of part files."""

    path: str
    register: str
    ano: int | None = None
    uf: str | None = None


def establishment_source(ano: int) -> Source:
    is_csv = ano == ESTABLISHMENT_EARLY_CSV_YEAR or ano >= ESTABLISHMENT_FIRST_CSV_YEAR
    return Source(
        ESTABLISHMENT_PATH % ano + (".csv" if is_csv else ""), ESTABLISHMENT.name, ano
    )


def national_sources(scope: Scope = Scope()) -> list[Source]:
    """Return the sources that are not partitioned by state."""
    return [
        *(
            Source(FAMILY_PATH % ano, FAMILY.name, ano)
            for ano in scope.years_of(FAMILY)
        ),
        *(
            Source(SCHOOL_PATH % ano, SCHOOL.name, ano)
            for ano in scope.years_of(SCHOOL)
        ),
        *map(establishment_source, scope.years_of(ESTABLISHMENT)),
        Source(PERSON_PATH, PERSON.name),
    ]


def build_source_catalog(states: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """List all expected sources, even missing ones, with year, state, format and encoding."""
    values = [lit(value) for source in national_sources(scope) for value in source[:3]]
    national_df = states.sparkSession.range(1, numPartitions=1).select(
        stack(lit(len(values) // 3), *values).alias(*Source._fields[:3]),
        null_text().alias("uf"),
    )
    census_dfs = [
        states.select(
            format_string(CENSUS_PATH, lit(ano), state_label()).alias("path"),
            lit(CENSUS_ADDRESS.name).alias("register"),
            lit(ano).alias("ano"),
            state_label().alias("uf"),
        )
        for ano in scope.years_of(CENSUS_ADDRESS)
    ]
    is_csv = col("path").endswith(".csv")
    is_school = col("register") == SCHOOL.name
    return union_all([national_df, *census_dfs]).select(
        *Source._fields,
        when(is_csv, "csv").otherwise("parquet").alias("file_format"),
        when(is_school, SCHOOL_ENCODING).when(is_csv, "UTF-8").alias("encoding"),
    )


def match_files_to_sources(listing: DataFrame, sources: DataFrame) -> DataFrame:
    """Inner join listed files to sources on the file path or one of its parent folders."""
    path_prefixes = [
        substring_index("file_path", "/", n + 1) for n in range(_MAX_PATH_DEPTH)
    ]
    candidates = listing.withColumn(
        "path", explode(array_distinct(array(*path_prefixes)))
    )
    return candidates.join(sources, "path")


def get_last_two_listings(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the previous and latest listings by ``scanned_at``. A missing listing is empty."""
    scan_time = unix_micros("scanned_at")
    scan_times = (
        listings.select(scan_time.alias("moment")).distinct().orderBy(desc("moment"))
    )
    latest, previous = [*(row.moment for row in scan_times.head(2)), None, None][:2]
    return listings.filter(scan_time == previous), listings.filter(scan_time == latest)


def compare_listings(
    previous: DataFrame, latest: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return each source's current size, change status and whether its branch needs a rebuild.

    A file is unchanged if its path, size and modification time all match.
    """
    join_keys = ["file_path", "size_bytes", "modified_at"]
    old_files = _select_distinct_with_flag(previous, join_keys, "was")
    new_files = _select_distinct_with_flag(latest, join_keys, "is")
    files = old_files.join(new_files, join_keys, "full")
    source_stats = (
        match_files_to_sources(files, sources.select("path"))
        .groupBy("path")
        .agg(
            count("is").alias("n_files"),
            F.sum(when(col("is"), col("size_bytes"))).alias("total_bytes"),
            _change_status(count("was"), count("is"), count("*")).alias("status"),
        )
    )
    return (
        sources.select("path", "register", "ano")
        .join(source_stats, "path", "left")
        .fillna({"n_files": 0, "total_bytes": 0, "status": "missing"})
        .withColumn("rebuild", col("status").isin("added", "changed"))
    )


def _select_distinct_with_flag(
    listing: DataFrame, columns: Sequence[str], flag: str
) -> DataFrame:
    return listing.select(*columns, lit(True).alias(flag)).distinct()


def _change_status(n_previous: Column, n_latest: Column, n_total: Column) -> Column:
    return (
        when(n_previous == 0, "added")
        .when(n_latest == 0, "removed")
        .when(least(n_previous, n_latest) == n_total, "unchanged")
        .otherwise("changed")
    )
