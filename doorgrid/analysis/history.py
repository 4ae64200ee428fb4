"""Longitudinal analysis of families, establishments and schools.

Rows are first reduced to one per id and year, so per-id windows and arrays are bounded by the
number of years, regardless of how many duplicates an id has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    getbit,
    greatest,
    lag,
    least,
    lit,
    struct,
    transform,
    when,
)

from doorgrid.functions.geo import distance_m, is_valid_point
from doorgrid.functions.hexgrid import cell_of
from doorgrid.functions.street import clean_line, split_line, street_of
from doorgrid.operators.gazetteer import CEP_OR_FINER, LEVELS, STREET_OR_FINER
from doorgrid.operators.joins import lookup_join
from doorgrid.registers import ADDRESS
from doorgrid.storage.scratch import materialize


def compute_address_spells(families: DataFrame) -> DataFrame:
    """Find each family's runs of consecutive years at one address; conflicting years are gaps."""
    family_years = _get_unambiguous_years(families, struct(*ADDRESS))
    continues_spell = (col("earlier_ano") == col("ano") - 1) & (
        col("earlier") == col("value")
    )
    spell_no = (
        F.sum(when(continues_spell, 0).otherwise(1))
        .over(_family_year_window())
        .cast("int")
    )
    return (
        family_years.withColumn("spell_no", spell_no)
        .groupBy("id_familia", "spell_no", "value")
        .agg(F.min("ano").alias("first_ano"), F.max("ano").alias("last_ano"))
        .select("id_familia", "spell_no", "first_ano", "last_ano", "value.*")
    )


def detect_moves(geocoded: DataFrame, min_distance_m: float = 500) -> DataFrame:
    """Detect family moves over ``min_distance_m``, using years matched at street level or finer."""
    precise_matches = geocoded.filter(col("nivel").isin(*STREET_OR_FINER))
    from_point = ("earlier.lon", "earlier.lat")
    to_point = ("value.lon", "value.lat")
    return (
        _get_unambiguous_years(precise_matches, struct("lon", "lat"))
        .select(
            "id_familia",
            col("earlier_ano").alias("from_ano"),
            col("ano").alias("to_ano"),
            cell_of(8, *from_point).alias("from_cell"),
            cell_of(8, *to_point).alias("to_cell"),
            distance_m(*from_point, *to_point).alias("distance_m"),
        )
        .filter(col("distance_m") > min_distance_m)
    )


def compute_migration_flows(residences: DataFrame) -> DataFrame:
    """Count families that changed ``code_muni`` year over year, by origin and destination."""
    has_migrated = (col("earlier_ano") == col("ano") - 1) & (
        col("earlier") != col("value")
    )
    muni_cols = ("from_muni", "to_muni")
    pair_window = Window.partitionBy("ano", least(*muni_cols), greatest(*muni_cols))
    return (
        _get_unambiguous_years(residences, col("code_muni"))
        .filter(has_migrated)
        .groupBy(
            "ano", col("earlier").alias("from_muni"), col("value").alias("to_muni")
        )
        .agg(count("*").alias("n_families"))
        .withColumn(
            "net_families",
            2 * col("n_families") - F.sum("n_families").over(pair_window),
        )
    )


def compute_cell_changes(geocoded: DataFrame, years: range) -> DataFrame:
    """Count resident families, arrivals and departures per resolution 8 cell for every year."""
    is_present = _has_year_bit("years", years)
    was_present = _has_year_bit("years", years, back=1)
    has_previous_year = col("ano") > years[0]
    return (
        geocoded.filter(col("nivel").isin(*CEP_OR_FINER))
        .groupBy(cell_of(8).alias("cell_res8"), "id_familia")
        .agg(_year_bitmask(years).alias("years"))
        .withColumn("ano", explode(lit(list(years))))
        .groupBy("cell_res8", "ano")
        .agg(
            count_if(is_present).alias("n_families"),
            when(has_previous_year, count_if(is_present & ~was_present)).alias(
                "n_arrived"
            ),
            when(has_previous_year, count_if(was_present & ~is_present)).alias(
                "n_left"
            ),
        )
    )


def compute_turnover(establishments: DataFrame, years: range) -> DataFrame:
    """Count active, opened, closed and relocated establishments per municipality and year.

    The first year is excluded. ``establishments`` has ``id_estab``, ``ano`` and ``code_muni``
    (null if unknown).
    """
    is_in_muni = _has_year_bit("here", years)
    was_in_muni = _has_year_bit("here", years, back=1)
    is_active = _has_year_bit("anywhere", years)
    was_active = _has_year_bit("anywhere", years, back=1)
    return (
        establishments.filter(col("id_estab") != "")
        .groupBy("id_estab", "code_muni")
        .agg(_year_bitmask(years).alias("here"))
        .withColumn("anywhere", bit_or("here").over(Window.partitionBy("id_estab")))
        .withColumn("ano", explode(lit(list(years[1:]))))
        .filter(col("code_muni").isNotNull() & (is_in_muni | was_in_muni))
        .groupBy("code_muni", "ano")
        .agg(
            count_if(is_in_muni).alias("n_active"),
            count_if(~was_active).alias("n_opened"),
            count_if(was_active & ~was_in_muni).alias("n_moved_in"),
            count_if(~is_active).alias("n_closed"),
            count_if(is_active & ~is_in_muni).alias("n_moved_out"),
        )
    )


def backfill_bairro(establishments: DataFrame) -> DataFrame:
    """Impute an establishment's missing neighbourhood from its nearest year on the same street.

    Ties are broken by earliest year, then alphabetically. ``source_ano`` records the source year.
    """
    join_keys = ["id_estab", "estado", "municipio", "rua"]
    street = street_of(split_line(clean_line("logradouro")))
    df = materialize(establishments.drop("cep").withColumn("rua", street))
    donors = (
        df.dropna(subset=[*join_keys, "bairro"])
        .groupBy(*join_keys, "ano")
        .agg(F.min("bairro").alias("bairro"))
        .groupBy(*join_keys)
        .agg(collect_list(struct("ano", "bairro")).alias("donors"))
    )

    def donor_sort_key(donor: Column) -> Column:
        return struct(F.abs(donor["ano"] - col("ano")), donor.alias("donor"))

    nearest_donor = array_min(transform("donors", donor_sort_key))["donor"]
    source = when(col("bairro").isNull(), nearest_donor).otherwise(
        struct("ano", "bairro")
    )
    return (
        lookup_join(df, donors, join_keys)
        .withColumn("source", source)
        .withColumn("source_ano", col("source.ano"))
        .select("id_estab", "ano", "logradouro", "source.bairro", "source_ano")
    )


def select_best_school_locations(geocoded: DataFrame) -> DataFrame:
    """Select each school's most precise location, breaking ties by latest year.

    ``max_shift_m`` is the maximum distance from that location to the school's other points.
    """
    points = materialize(
        geocoded.filter(col("co_entidade").isNotNull())
        .select("co_entidade", "ano", "nivel", "lon", "lat")
        .distinct()
    )
    precision = coalesce(array_position(lit(list(LEVELS[::-1])), col("nivel")), lit(0))
    sort_key = struct(-precision, -col("ano"), "lon", "lat", "nivel", "ano")
    best_locations = points.groupBy("co_entidade").agg(
        count_distinct("ano").alias("n_years"),
        F.min(when(is_valid_point(), sort_key)).alias("best"),
    )
    shift_m = when(is_valid_point(), distance_m("lon", "lat", "best.lon", "best.lat"))
    return (
        lookup_join(points, best_locations, ["co_entidade"])
        .groupBy(*best_locations.columns)
        .agg(F.max(shift_m).alias("max_shift_m"))
        .select(
            "co_entidade",
            "n_years",
            col("best.ano").alias("best_ano"),
            "best.nivel",
            "best.lon",
            "best.lat",
            cell_of(9, "best.lon", "best.lat").alias("cell_res9"),
            "max_shift_m",
        )
    )


def _family_year_window():
    return Window.partitionBy("id_familia").orderBy("ano")


def _get_unambiguous_years(df: DataFrame, value: Column) -> DataFrame:
    """Keep family-years with one distinct ``value`` and add the lagged value as ``earlier``."""
    return (
        df.groupBy("id_familia", "ano")
        .agg(F.min(value).alias("value"), F.max(value).alias("largest"))
        .filter(col("value") == col("largest"))
        .withColumn("earlier", lag("value").over(_family_year_window()))
        .withColumn("earlier_ano", lag("ano").over(_family_year_window()))
    )


def _year_bitmask(years: range) -> Column:
    """Aggregate ``ano`` into a bitmask, with bit 1 for the first year. Supports up to 62 years."""
    return bit_or(expr(f"shiftleft(1L, ano - {years[0] - 1})"))


def _has_year_bit(bitmask_col: str, years: range, back: int = 0) -> Column:
    return getbit(bitmask_col, col("ano") - (years[0] - 1 + back)) == 1
