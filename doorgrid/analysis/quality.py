"""Data quality checks for register addresses: completeness, consistency and match rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from doorgrid.functions.text import empty_to_null, standardize_cep, standardize_text
from doorgrid.operators.gazetteer import STREET
from doorgrid.operators.joins import lookup_join, prepare_for_join
from doorgrid.operators.ordering import top_per_group
from doorgrid.operators.places import Places
from doorgrid.operators.refine import find_unknown_streets
from doorgrid.operators.standardize import AddressFields
from doorgrid.operators.treat import PERSON_TEXT_PLACEHOLDER
from doorgrid.registers import ADDRESS
from doorgrid.storage.scratch import materialize


def with_person_defects(persons: DataFrame, places: Places) -> DataFrame:
    """Add ``reasons``: a raw person row's failed checks, comma-separated, or null if all pass."""
    duplicate_ids = (
        persons.groupBy("cpf").agg(count("*").alias("_copies")).filter("_copies > 1")
    )
    street = coalesce(standardize_text("logradouro"), lit(PERSON_TEXT_PLACEHOLDER))
    defects = {
        "bad_id": col("cpf").isNull() | ~col("cpf").rlike(r"\A[0-9]{11}\z"),
        "repeated_id": col("cpf").isNotNull() & col("_copies").isNotNull(),
        "unknown_state": col("state").isNull(),
        "unknown_muni": col("muni").isNull(),
        "state_mismatch": col("muni.code_state") != col("state.code"),
        "bad_cep": standardize_cep("cep").isNull(),
        "no_street": street == PERSON_TEXT_PLACEHOLDER,
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in defects.items())
    )
    persons_with_counts = lookup_join(persons, prepare_for_join(duplicate_ids), ["cpf"])
    enriched = places.with_place(persons_with_counts, "uf_dom", "codmun_dom")
    return enriched.select(*persons.columns, empty_to_null(reasons).alias("reasons"))


def compute_match_rates(geocoded: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute row counts and shares per group and match level, including an 'unmatched' level."""
    nivel = coalesce("nivel", lit("unmatched")).alias("nivel")
    counts = geocoded.groupBy(*group_cols, nivel).agg(count("*").alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy(*group_cols))
    return counts.withColumn("share", col("n_rows") / total)


def compute_completeness(
    df: DataFrame, raw_fields: AddressFields, group_cols: Sequence[str]
) -> DataFrame:
    """Count blank, rejected and distinct standardized values per group and field.

    ``df`` holds both the standardized fields and their source columns, given by ``raw_fields``.
    """
    field_structs = [
        struct(
            lit(field).alias("field"),
            col(field).alias("value"),
            when(col(field).isNull(), source).alias("unusable"),
        )
        for field, source in raw_fields.values().items()
    ]
    is_rejected = standardize_text("unusable").isNotNull()
    n_null = when(col("value").isNull(), col("n")).otherwise(0)
    return (
        df.select(*group_cols, inline(array(*field_structs)))
        .groupBy(*group_cols, "field", "value")
        .agg(count("*").alias("n"), count_if(is_rejected).alias("rejected"))
        .groupBy(*group_cols, "field")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(n_null - col("rejected")).alias("n_blank"),
            F.sum("rejected").alias("n_rejected"),
            count("value").alias("n_distinct"),
        )
    )


def find_duplicate_ids(addresses: DataFrame) -> DataFrame:
    """Find ids duplicated within a register and year, and label each a 'copy' or a 'conflict'."""
    key_cols = ["register", "id", "ano"]
    return (
        addresses.filter(col("id").isNotNull())
        .groupBy(*key_cols, *ADDRESS)
        .count()
        .groupBy(*key_cols)
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_addresses"))
        .filter(col("n_rows") > 1)
        .withColumn("kind", when(col("n_addresses") == 1, "copy").otherwise("conflict"))
    )


def rank_unknown_streets(
    df: DataFrame, gazetteer: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each municipality's ``top_n`` unknown streets, ranked by establishment count."""
    usage = df.groupBy(*STREET).agg(
        count("*").alias("n_rows"),
        count_distinct("id_estab").alias("n_establishments"),
        F.max("ano").alias("last_ano"),
    )
    order_by = [desc("n_establishments"), desc("n_rows"), "rua"]
    ranked = top_per_group(
        find_unknown_streets(usage, gazetteer), ["code_muni"], order_by, top_n
    )
    return ranked.select("code_muni", "place", *usage.columns[1:])


def stratified_sample(
    df: DataFrame,
    id_col: str,
    strata: Sequence[str],
    sample_size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``sample_size`` rows per stratum, with ``stratum_rows`` and sampling ``weight``.

    Rows are selected by a hash of their unique id, so the sample is independent of row order.
    """
    df = materialize(df.select(id_col, *strata))
    sampled = top_per_group(
        df, strata, [xxhash64(lit(seed), id_col), id_col], sample_size
    )
    stratum_sizes = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(sample_size))
    return (
        lookup_join(sampled, stratum_sizes, strata)
        .drop("place")
        .withColumn("weight", weight)
    )
