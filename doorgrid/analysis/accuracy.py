"""Positional accuracy of geocoded, cached and surveyed coordinates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from doorgrid.functions.geo import distance_m, is_valid_point
from doorgrid.functions.hexgrid import RESOLUTIONS, cell_of
from doorgrid.operators.gazetteer import (
    DOOR,
    MATCH_FIELDS,
    TIERS,
    nivel_of,
    select_tier_rows,
    explode_by_tier,
)
from doorgrid.operators.geocode import Geocoder, Matcher, with_first_match, match_fields
from doorgrid.operators.joins import broadcast_if_small, lookup_join, union_all
from doorgrid.operators.nearby import POINT
from doorgrid.operators.ordering import exact_median, top_per_group
from doorgrid.operators.places import Places
from doorgrid.operators.polygons import with_containing_area
from doorgrid.registers import ADDRESS, AddressColumns
from doorgrid.storage.scratch import materialize

_MATCHED_POINT_COLS = ("matched_point.lon", "matched_point.lat")


def compute_position_errors(addresses: DataFrame) -> DataFrame:
    """Compute the leave-one-out geocoding error for each usable census address.

    Adds ``tier``, ``nivel``, ``matched_address``, ``matched_point`` and ``error_m``. Holding out an
    address affects only the gazetteer keys it represents, so the top two candidates per key are
    sufficient.
    """
    addresses = materialize(addresses)
    top_candidates = materialize(_get_top_two_per_key(addresses), partition_by=["tier"])
    tiers = {
        tier: select_tier_rows(top_candidates, tier, "offer")
        for tier in range(len(TIERS))
    }
    candidates = (get("offer", index) for index in (0, 1))
    non_self_matches = (
        when(candidate["code_address"] != col("code_address"), candidate)
        for candidate in candidates
    )
    return with_first_match(addresses, tiers, coalesce(*non_self_matches)).select(
        *addresses.columns,
        "match.tier",
        nivel_of("match.tier").alias("nivel"),
        col("match.code_address").alias("matched_address"),
        struct("match.lon", "match.lat").alias("matched_point"),
        distance_m("lon", "lat", "match.lon", "match.lat").alias("error_m"),
    )


def _get_top_two_per_key(addresses: DataFrame) -> DataFrame:
    """Collect the two lowest-id addresses per tier and key in ``offer``, repeated if only one."""
    key_cols = ["tier", *MATCH_FIELDS]
    entry = struct("code_address", "tier", "lon", "lat")
    # Put a hash first so the window sort can compare one number instead of six fields.
    entries = explode_by_tier(addresses).withColumn("_hash", xxhash64(*key_cols))
    return (
        top_per_group(entries, ["_hash", *key_cols], ["code_address"], 2)
        .groupBy("_hash", *key_cols)
        .agg(array(F.min(entry), F.max(entry)).alias("offer"))
        .drop("_hash")
    )


def get_confirmed_cases(
    reviews: DataFrame, addresses: DataFrame, places: Places
) -> DataFrame:
    """Return match fields for manually confirmed raw addresses, with the census match as ``truth``.

    The census address must be usable and have a street name. Repeated confirmations of a pair are
    not deduplicated.
    """
    ground_truth = addresses.filter(col("rua").isNotNull()).select(
        "code_address", struct(*DOOR, "lon", "lat").alias("truth")
    )
    municipalities = places.municipalities.select(
        "code_muni", col("code_muni").alias("municipio")
    )
    cases = reviews.filter("same_place").join(ground_truth, "code_address")
    cases_with_muni = cases.join(
        broadcast_if_small(municipalities), "code_muni", "left"
    )
    return match_fields(cases_with_muni, places, AddressColumns(estado=None), ["truth"])


def evaluate_matchers(
    cases: DataFrame, addresses: DataFrame, matchers: Mapping[str, Matcher]
) -> DataFrame:
    """Evaluate each matcher against the ground truth, by match level.

    Reports the case count, correct street and house-number matches, and the median error.
    """
    matches = union_all(
        matcher.match(cases).select(
            lit(name).alias("matcher"),
            coalesce("nivel", lit("unmatched")).alias("nivel"),
            col("matched_address").alias("code_address"),
            distance_m("lon", "lat", "truth.lon", "truth.lat").alias("error_m"),
            "truth",
        )
        for name, matcher in matchers.items()
    )
    predictions = materialize(
        lookup_join(matches, addresses.select("code_address", *DOOR), ["code_address"])
    )
    same_muni, same_street, same_number = (
        col(field) == col(f"truth.{field}") for field in DOOR
    )
    group_cols = ["matcher", "nivel"]
    counts = predictions.groupBy(*group_cols).agg(
        count("*").alias("n_cases"),
        count_if(same_muni & same_street).alias("n_right_street"),
        count_if(same_muni & same_street & same_number).alias("n_right_door"),
    )
    medians = exact_median(predictions, group_cols, "error_m").withColumnRenamed(
        "median", "median_error_m"
    )
    return counts.join(medians.drop("n_rows"), group_cols, "left")


def compute_cell_agreement(errors: DataFrame) -> DataFrame:
    """Compute the share of points geocoded to the correct cell, per match level and resolution."""
    cell_checks = [
        struct(
            lit(resolution).alias("resolution"),
            (cell_of(resolution) == cell_of(resolution, *_MATCHED_POINT_COLS)).alias(
                "is_right"
            ),
        )
        for resolution in RESOLUTIONS
    ]
    return (
        errors.filter(col("nivel").isNotNull())
        .select("nivel", inline(array(*cell_checks)))
        .groupBy("nivel", "resolution")
        .agg(count("*").alias("n_rows"), count_if("is_right").alias("n_right_cell"))
        .withColumn("right_cell_share", col("n_right_cell") / col("n_rows"))
    )


def compute_error_quantiles(errors: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate error quantiles per state and match level; a null state is nationwide."""
    quantiles = percentile_approx("error_m", [0.5, 0.9, 0.99], accuracy)
    quantile_cols = [
        quantiles[i].alias(name) for i, name in enumerate(("p50_m", "p90_m", "p99_m"))
    ]
    grouping_sets = [["code_state", "nivel"], ["nivel"]]
    matched = errors.filter(col("nivel").isNotNull())
    return matched.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        count("*").alias("n_rows"), *quantile_cols
    )


def detect_cache_drift(
    entries: DataFrame, geocoder: Geocoder, tolerance_m: float = 500
) -> DataFrame:
    """Re-geocode each cache entry and compare the result with the cached location."""
    old_point = when(is_valid_point(), struct("lon", "lat")).alias("old")
    old_nivel = col("nivel").alias("old_nivel")
    cached = entries.select("entry_id", "cache_name", *ADDRESS, old_nivel, old_point)
    shift_m = distance_m("old.lon", "old.lat", "lon", "lat")
    status = (
        when(col("shift_m") <= tolerance_m, "agrees")
        .when(col("shift_m").isNotNull(), "moved")
        .when(col("new_nivel").isNotNull(), "gained")
        .when(col("old").isNotNull(), "lost")
        .otherwise("unmatched")
    )
    return (
        geocoder.geocode_each(cached)
        .withColumns({"new_nivel": col("nivel"), "shift_m": shift_m})
        .withColumn("verdict", status)
        .select(
            "entry_id", "cache_name", "old_nivel", "new_nivel", "shift_m", "verdict"
        )
    )


def check_municipalities(census: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Find the municipality containing each census point and compare it with the declared one."""
    status = (
        when(~is_valid_point(), "no_point")
        .when(col("found_muni").isNull(), "outside")
        .when(col("found_muni") == col("code_muni"), "agrees")
        .otherwise("differs")
    )
    joined = with_containing_area(census, boundaries, "code_muni", "found_muni")
    return joined.select(
        "code_address", "code_muni", "found_muni", status.alias("verdict")
    )


def find_point_outliers(
    addresses: DataFrame,
    min_rows: int = 5,
    min_distance_m: float = 1000,
    min_ratio: float = 5,
) -> DataFrame:
    """Find census points far from the median point of their street within its neighbourhood.

    An outlier's distance exceeds both ``min_distance_m`` and ``min_ratio`` times the street's
    median distance. An outlier flagged ``is_representative`` mislocates every match to its street.
    """
    street_key = struct("code_muni", "rua", "bairro").alias("street")
    points = materialize(addresses.select(street_key, "code_address", *POINT))
    street_points = points.filter(col("street.rua").isNotNull())
    distances = materialize(_compute_distances_from_median(street_points, min_rows))
    # The median distance is only needed for the few streets with a point beyond min_distance_m.
    candidate_streets = (
        distances.groupBy("street")
        .agg(
            F.min("code_address").alias("first"), F.max("distance_m").alias("farthest")
        )
        .filter(col("farthest") > min_distance_m)
    )
    candidates = materialize(
        lookup_join(distances, candidate_streets, ["street"], "inner")
    )
    median_distances = exact_median(candidates, ["street"], "distance_m")
    return (
        lookup_join(
            candidates.filter(col("distance_m") > min_distance_m),
            median_distances,
            ["street"],
        )
        .filter(col("distance_m") > min_ratio * col("median"))
        .select(
            "code_address",
            "distance_m",
            col("median").alias("median_distance_m"),
            (col("code_address") == col("first")).alias("is_representative"),
        )
    )


def _compute_distances_from_median(points: DataFrame, min_rows: int) -> DataFrame:
    """Compute distances to the median point of each ``street`` with at least ``min_rows`` rows."""
    coordinates = points.unpivot("street", list(POINT), "axis", "degrees")
    median_cols = (
        max_by("median", col("axis") == axis).alias(f"mid_{axis}") for axis in POINT
    )
    median_points = (
        exact_median(coordinates, ["street", "axis"], "degrees")
        .filter(col("n_rows") >= min_rows)
        .groupBy("street")
        .agg(*median_cols)
    )
    distance = distance_m(*POINT, "mid_lon", "mid_lat").alias("distance_m")
    return lookup_join(points, median_points, ["street"], "inner").select(
        "street", "code_address", distance
    )
