"""Resolve states and municipalities by code, abbreviation or name."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    concat_ws,
    expr,
    get,
    posexplode,
    substring,
    when,
)

from doorgrid.functions.reuse import built_once, evaluate_once
from doorgrid.functions.text import ColumnOrName, as_text, to_column, standardize_text
from doorgrid.operators.joins import broadcast_if_small, fits_broadcast
from doorgrid.storage.partitioned import estimate_size_bytes


def short_muni_code() -> Column:
    """Return ``code_muni`` without its check digit, the format some registers use."""
    return substring(as_text("code_muni"), 1, 6)


def state_label() -> Column:
    """Return the state code and abbreviation as used in census file names, e.g. '61_KA'."""
    return concat_ws("_", "code_state", "abbrev_state")


class Places:
    """State and municipality lookup tables, indexed by code, abbreviation and name.

    An ambiguous spelling resolves to the smallest code. Lookups never drop or duplicate rows.
    Set ``is_standardized`` to skip standardization when values are already standardized text.
    """

    def __init__(self, states: DataFrame, municipalities: DataFrame):
        self.states = states
        self.municipalities = municipalities

    def with_state(
        self, df: DataFrame, state: ColumnOrName, is_standardized: bool = False
    ) -> DataFrame:
        """Add ``state``, a struct of code and standardized name, or null if no state matches."""
        return _lookup_by_spelling(df, state, is_standardized, self._state_spellings)

    def with_place(
        self,
        df: DataFrame,
        state: ColumnOrName,
        muni: ColumnOrName,
        is_standardized: bool = False,
    ) -> DataFrame:
        """Add ``state`` and ``muni``, a struct of code, standardized name and ``code_state``.

        Municipality codes match regardless of state; names match only within the given state.
        """
        df = self.with_state(df, state, is_standardized)
        df = _lookup_by_spelling(df, muni, is_standardized, self._muni_spellings)
        return df.withColumn("muni", evaluate_once(_resolve_municipality()))

    def with_state_label(self, df: DataFrame) -> DataFrame:
        """Add ``uf``, the label for each row's ``code_state``, defaulting to 'unknown'."""
        labels = self.states.select("code_state", state_label().alias("uf"))
        return df.join(broadcast_if_small(labels), "code_state", "left").fillna(
            {"uf": "unknown"}
        )

    @cached_property
    def _state_spellings(self) -> DataFrame:
        spellings = array(
            as_text("code_state"), standardize_text("abbrev_state"), "name"
        )
        standardized = self.states.withColumn("name", standardize_text("name_state"))
        return _index_by_spelling(
            standardized, spellings, "min(struct(code_state as code, name)) as state"
        )

    @cached_property
    def _muni_spellings(self) -> DataFrame:
        """Lookup table from each spelling to its few candidate municipalities, best match first."""
        spellings = array(as_text("code_muni"), short_muni_code(), "name")
        standardized = self.municipalities.withColumn(
            "name", standardize_text("name_muni")
        )
        candidate_sql = (
            "struct(form, code_muni as code, name, code_state, form = 2 as by_name)"
        )
        return _index_by_spelling(
            standardized,
            spellings,
            f"sort_array(collect_list({candidate_sql})) as muni",
        )


def _index_by_spelling(places: DataFrame, spellings: Column, agg_sql: str) -> DataFrame:
    """Aggregate places by spelling. A small table is indexed without a shuffle, and broadcast."""
    exploded = places.select("*", posexplode(spellings).alias("form", "_spelling"))
    if fits_broadcast(estimate_size_bytes(places)):
        return broadcast(exploded.coalesce(1).groupBy("_spelling").agg(expr(agg_sql)))
    return exploded.groupBy("_spelling").agg(expr(agg_sql))


def _lookup_by_spelling(
    df: DataFrame, value: ColumnOrName, is_standardized: bool, index: DataFrame
) -> DataFrame:
    spelling = to_column(value) if is_standardized else standardize_text(value)
    return (
        df.withColumn("_spelling", spelling)
        .join(index, "_spelling", "left")
        .drop("_spelling")
    )


@built_once
def _resolve_municipality() -> Column:
    """Select the first code match in the ``muni`` array, or else the name match in ``state``."""
    first_candidate = get("muni", 0)
    state_match_pos = array_position(col("muni.code_state"), col("state.code"))
    return when(
        first_candidate["by_name"], get("muni", state_match_pos.cast("int") - 1)
    ).otherwise(first_candidate)
