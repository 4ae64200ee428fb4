"""Ingestion jobs: catalog source files, detect changes and quarantine invalid rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from doorgrid.analysis.quality import with_person_defects
from doorgrid.concurrency import run_concurrently
from doorgrid.functions.text import null_text
from doorgrid.operators.batches import batch_label_for_row, plan_batches
from doorgrid.operators.joins import union_all
from doorgrid.operators.treat import prepare_trial, unify_establishment_schema
from doorgrid.registers import ESTABLISHMENT, PERSON, SCHOOL
from doorgrid.sources.catalog import (
    Source,
    build_source_catalog,
    compare_listings,
    establishment_source,
    get_last_two_listings,
    national_sources,
)
from doorgrid.sources.delivery import (
    PERSON_CSV_COLUMNS,
    is_checked_csv,
    read_validated_lines,
    read_establishments,
)
from doorgrid.sources.facilities import (
    extract_facility_addresses,
    find_unreadable_sheets,
)
from doorgrid.sources.inputs import InputTables
from doorgrid.sources.schools import parse_school_lines
from doorgrid.sources.text_files import number_lines, read_numbered_csv
from doorgrid.storage.scratch import materialize
from doorgrid.workspace import Workspace

# Maps person and employer column names to a common output schema.
_COMMON_COLUMN_NAMES = {
    "cpf": "id",
    "id_estab": "id",
    "uf_dom": "uf",
    "codmun_dom": "codemun",
}


def source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected sources of all five registers with year, state, format and encoding."""
    return build_source_catalog(InputTables(spark, data_dir).table("states"))


def changed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each source changed between the two latest listings of the delivery folder."""
    inputs = InputTables(spark, data_dir)
    previous, latest = get_last_two_listings(inputs.table("source_files"))
    return compare_listings(
        previous, latest, build_source_catalog(inputs.table("states"))
    )


def batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan consecutive person register batches, with size, rows to skip and file offset range."""
    return plan_batches(InputTables(spark, data_dir).register(PERSON, spread=False))


def read_person_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a person CSV file, adding a row number and batch label to each row."""
    numbered = read_numbered_csv(spark, path, PERSON_CSV_COLUMNS)
    return numbered.select(
        "row_no", batch_label_for_row().alias("lote"), *PERSON_CSV_COLUMNS
    )


def read_establishment_files(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Read all years of the employer register into one raw table. Every year must be present."""
    sources = [establishment_source(year) for year in ESTABLISHMENT.years]
    return unify_establishment_schema(read_establishments(spark, delivery_dir, sources))


def checked_csv_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the person and employer CSV files, marking each line 'ok' or 'malformed'.

    Person lines are numbered consecutively across files. Malformed lines are returned with null
    values, never dropped or repaired. Their path, raw text and reason go to ``csv_quarantine``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    expected = filter(is_checked_csv, national_sources())
    sources = [
        source for source in expected if workspace.inputs.folder.exists(source.path)
    ]
    if not sources:
        raise FileNotFoundError(f"{data_dir} has no person or employer CSV files")
    is_malformed = col("reason").isNotNull()
    value_columns = [
        _COMMON_COLUMN_NAMES.get(name, name) for name in PERSON_CSV_COLUMNS
    ]

    def read_source(source: Source) -> DataFrame:
        lines = read_validated_lines(spark, data_dir, source).withColumnsRenamed(
            _COMMON_COLUMN_NAMES
        )
        lines = lines.withColumn("raw_line", when(is_malformed, col("raw_line")))
        if source.register == PERSON.name:
            return number_lines(lines).withColumnRenamed("row_no", "line_no")
        missing = {
            name: null_text() for name in value_columns if name not in lines.columns
        }
        return materialize(lines).withColumns(
            {"line_no": lit(None).cast("long"), **missing}
        )

    lines = union_all(
        run_concurrently(spark, *(partial(read_source, source) for source in sources))
    )
    origin_columns = ("register", "ano", "line_no")
    quarantined = lines.filter(is_malformed).select(
        *origin_columns, "file_path", "raw_line", "reason"
    )
    workspace.versioned("csv_quarantine").replace(quarantined)
    status = when(is_malformed, "malformed").otherwise("ok")
    return lines.select(*origin_columns, status.alias("status"), *value_columns)


def read_school_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the school census, and store the lines that can't be read in ``school/quarantine``."""
    workspace = Workspace(spark, data_dir, out_dir)
    parsed = parse_school_lines(workspace.inputs.register(SCHOOL, spread=False))
    invalid_lines = parsed.filter(col("status") != "ok")
    workspace.versioned("school/quarantine").replace(
        invalid_lines.select("file_id", "line_no", "ano", "status", "raw_line")
    )
    return parsed.drop("raw_line")


def validate_person_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Divide the person register into ``person/clean`` and ``person/quarantine``.

    Both keep their rows whole. The result lists the quarantined rows and their reasons.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    validated = materialize(
        with_person_defects(workspace.inputs.whole_rows(PERSON), workspace.places)
    )
    is_valid = col("reasons").isNull()
    _, quarantined = run_concurrently(
        spark,
        lambda: workspace.versioned("person/clean").replace(
            validated.filter(is_valid).drop("reasons")
        ),
        lambda: workspace.versioned("person/quarantine").replace(
            validated.filter(~is_valid)
        ),
    )
    return quarantined.select("file_offset", "cpf", "reasons")


def preprocess_facility(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The facilities' addresses. Sheets that give none go to ``facility/unreadable_sheets``."""
    workspace = Workspace(spark, data_dir, out_dir)
    sheet_rows = workspace.inputs.facility_rows()
    workspace.versioned("facility/unreadable_sheets").replace(
        find_unreadable_sheets(sheet_rows)
    )
    return extract_facility_addresses(sheet_rows)


def prepare_establishment_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw 2019 employer addresses with zero-padded postal codes and resolved place names."""
    workspace = Workspace(spark, data_dir)
    return prepare_trial(
        workspace.inputs.register(ESTABLISHMENT, spread=False), workspace.places
    )
