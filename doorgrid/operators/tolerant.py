"""Geocoding that tolerates abbreviations, typos, missing municipalities and unknown numbers."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from doorgrid.operators.gazetteer import nivel_of
from doorgrid.operators.geocode import Geocoder, split_by_match, with_match_unpacked
from doorgrid.operators.joins import broadcast_if_small, lookup_join
from doorgrid.operators.refine import with_corrected_streets, with_interpolation
from doorgrid.operators.street_pages import StreetPages
from doorgrid.storage.scratch import materialize


class TolerantMatcher:
    """Runs an exact match, then corrects and retries only addresses whose street wasn't found.

    A missing municipality is filled from the postal code using the stored ``cep_homes`` lookup
    table. The optional ``respell`` transform is applied next, followed by street name correction.
    A house number missing from the census is ``interpolated`` if it lies between two known ones.
    ``exact_nivel`` is the match level before these steps. House-number matches never change.
    """

    answer = ("exact_nivel", "nivel", "matched_address", "interpolated", "lon", "lat")

    def __init__(
        self,
        geocoder: Geocoder,
        cep_homes: DataFrame,
        respell: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.places = geocoder.places
        self._geocoder = geocoder
        self._homes = broadcast_if_small(
            cep_homes.select("cep", col("code_muni").alias("_home"))
        )
        self._respell = respell

    def match(
        self, fields_df: DataFrame, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Geocode each row and return the ``keep`` columns plus the ``answer`` columns.

        ``keep`` defaults to all input columns, with corrections applied to the match fields.
        Rows whose street is known are shuffled once. The result is read from scratch tables.
        """
        geocoder = self._geocoder
        pages = self._geocoder.street_pages()
        keep = [*(fields_df.columns if keep is None else keep), "interpolated"]
        exact_nivel = {"exact_nivel": nivel_of("match.tier")}
        matched, unmatched = split_by_match(
            _match_and_interpolate(fields_df, pages), keep
        )
        unmatched = (
            geocoder.match_areas(unmatched)
            .withColumns(exact_nivel)
            .drop("match", "interpolated")
        )
        corrected = self._mended(
            materialize(unmatched) if geocoder.shuffles_areas else unmatched
        )
        retried = geocoder.match_areas(_match_and_interpolate(corrected, pages))
        retried = materialize(
            retried.select(*keep, "exact_nivel", "match"), compact=True
        )
        combined = matched.withColumns(exact_nivel).unionByName(retried)
        return with_match_unpacked(combined, [*keep, "exact_nivel"])

    def _mended(self, fields_df: DataFrame) -> DataFrame:
        enriched = lookup_join(fields_df, self._homes, ["cep"])
        enriched = enriched.withColumn("code_muni", coalesce("code_muni", "_home"))
        if self._respell:
            enriched = materialize(self._respell(enriched))
        return with_corrected_streets(enriched, self._geocoder.gazetteer).select(
            *fields_df.columns
        )


def _match_and_interpolate(fields_df: DataFrame, pages: StreetPages) -> DataFrame:
    """Add ``match`` for known streets, with coordinates ``interpolated`` where possible."""
    is_between = col("method") == "between"
    interpolated_match = col("match")
    for axis in ("lon", "lat"):
        interpolated_match = interpolated_match.withField(axis, col(axis))
    return with_interpolation(pages.match_with_anchors(fields_df)).select(
        *fields_df.columns,
        is_between.alias("interpolated"),
        when(is_between, interpolated_match).otherwise(col("match")).alias("match"),
    )
