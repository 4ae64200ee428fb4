"""Index gazetteer doors by street, so one join finds a door, its street and its neighbours.

Most streets fit on one page (one index row). A long street is split into one page per non-empty
range of house numbers, and each page also includes the nearest doors outside its range. A segment
(``stretch`` in column names) is the part of a street within one neighbourhood.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    collect_set,
    expr,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from doorgrid.functions.reuse import evaluate_once
from doorgrid.operators.gazetteer import (
    ANY_DOOR,
    ANY_STREET,
    DOOR,
    DOOR_IN_BAIRRO,
    STREET,
    STREET_IN_BAIRRO,
    select_tier_rows,
)
from doorgrid.operators.joins import broadcast_if_small, prepare_for_join, union_all
from doorgrid.storage.scratch import materialize

LONG_STREET_ADDRESSES = 1_000
NUMBERS_PER_PAGE = 500

_ENTRY_COLUMNS = ("code_address", "lon", "lat")

# Takes a table name and a function that computes the table, and returns the persisted table.
Store = Callable[[str, Callable[[], DataFrame]], DataFrame]


class StreetPages(NamedTuple):
    """The persisted ``pages`` index and the page boundaries of the ``long_streets``."""

    pages: DataFrame
    long_streets: DataFrame

    @classmethod
    def of(cls, gazetteer: DataFrame, store: Store | None = None) -> "StreetPages":
        """Build a gazetteer's index, persisted by ``store`` or in scratch storage by default."""
        store = store or (lambda _, compute: materialize(compute()))
        long_streets = broadcast_if_small(
            store("long_streets", lambda: _compute_page_boundaries(gazetteer))
        )
        return cls(
            store("street_pages", lambda: _build_pages(gazetteer, long_streets)),
            long_streets,
        )

    def match(self, addresses: DataFrame) -> DataFrame:
        """Add ``match``, the entry from the first matching door or street tier, or null."""
        return self._opened(addresses).select(*addresses.columns, "match")

    def match_with_anchors(self, addresses: DataFrame) -> DataFrame:
        """Like ``match``, but add the known doors ``low`` and ``high`` around a missing number.

        These anchors share the number's parity and lie in the matched segment. Each is a struct
        of ``number``, ``lon`` and ``lat``, or null.
        """
        candidate_indices_sql = f"""if(match.tier >= {STREET_IN_BAIRRO} and _number is not null,
            filter(transform(_numbers, (n, i) -> i),
                i -> _door_stretches[i] = greatest(_stretch, 1) and _numbers[i] % 2 = _number % 2),
            null)"""

        def find_anchor(comparison: str, position: int) -> Column:
            index_sql = f"try_element_at(filter(_beside, i -> _numbers[i] {comparison} _number), {position})"
            door_sql = "struct(_numbers[j] as number, _lons[j] as lon, _lats[j] as lat)"
            anchor = expr(
                f"transform(array({index_sql}), j -> if(j is null, null, {door_sql}))[0]"
            )
            return when(col("_beside").isNotNull(), anchor)

        return (
            self._opened(addresses)
            .withColumn("_beside", expr(candidate_indices_sql))
            .withColumns({"low": find_anchor("<", -1), "high": find_anchor(">", 1)})
            .select(*addresses.columns, "match", "low", "high")
        )

    def _opened(self, addresses: DataFrame) -> DataFrame:
        """Join each address to its page and compute its ``match``. Positions are 1-based."""
        has_street_key = col("code_muni").isNotNull() & col("rua").isNotNull()
        # Salt rows with a null street key: they match no page and would otherwise skew one task.
        salt = F.hash("cep", "bairro", "numero") % 256
        number_sql = "try_cast(numero as long)"
        page_key = when(has_street_key, _page_start(number_sql)).otherwise(salt)
        # Sorting by address greatly improves compression in the shuffle and all downstream files.
        # The generator in evaluate_once prevents the optimizer from dropping the sort.
        queries = (
            addresses.join(self.long_streets, list(STREET), "left")
            .withColumn("_sought", page_key)
            .drop("_starts")
            .sortWithinPartitions(*DOOR)
            .withColumn("_page", evaluate_once(col("_sought")))
        )
        first_door_pos_sql = (
            "if(string(_number) = numero, int(array_position(_numbers, _number)), 0)"
        )
        # Entries with the same house number are contiguous, with at most one per segment.
        candidate_segments_sql = "slice(_door_stretches, _first, size(_stretches))"
        segment_door_pos_sql = f"_first - 1 + int(nullif(array_position({candidate_segments_sql}, _stretch), 0))"

        def build_door_sql(tier: int, position: str) -> str:
            return build_entry_sql(
                tier,
                *(
                    f"{array_col}[{position} - 1]"
                    for array_col in ("_codes", "_lons", "_lats")
                ),
            )

        def build_street_sql(tier: int, position: str) -> str:
            return build_entry_sql(
                tier, *(f"_stretches[{position} - 1].{name}" for name in _ENTRY_COLUMNS)
            )

        def build_entry_sql(tier: int, code: str, lon: str, lat: str) -> str:
            return f"struct({tier} as tier, {code} as matched_address, {lon} as lon, {lat} as lat)"

        match_sql = f"""case when _numbers[_own - 1] = _number then {build_door_sql(DOOR_IN_BAIRRO, "_own")}
            when _first > 0 then {build_door_sql(ANY_DOOR, "_first")}
            when _stretch > 0 then {build_street_sql(STREET_IN_BAIRRO, "_stretch")}
            when _stretches is not null then {build_street_sql(ANY_STREET, "1")} end"""
        return (
            # There are far fewer pages than addresses; a hash join avoids sorting the larger side.
            queries.join(self.pages.hint("shuffle_hash"), [*STREET, "_page"], "left")
            .withColumn("_number", expr(number_sql))
            .withColumn(
                "_stretch", expr("int(array_position(_stretches.bairro, bairro))")
            )
            .withColumn("_first", expr(first_door_pos_sql))
            .withColumn("_own", when(col("_first") > 0, expr(segment_door_pos_sql)))
            .withColumn("match", evaluate_once(expr(match_sql)))
        )


def _select_doors(gazetteer: DataFrame) -> DataFrame:
    doors = select_tier_rows(gazetteer, DOOR_IN_BAIRRO, *_ENTRY_COLUMNS)
    return doors.withColumn("number", col("numero").try_cast("long"))


def _compute_page_boundaries(gazetteer: DataFrame) -> DataFrame:
    is_long = col("n_addresses") > LONG_STREET_ADDRESSES
    long_streets = prepare_for_join(
        select_tier_rows(gazetteer.filter(is_long), ANY_STREET)
    )
    page_start = col("number") - col("number") % NUMBERS_PER_PAGE
    page_starts = array_union(array(lit(0).cast("long")), collect_set(page_start))
    doors = _select_doors(gazetteer).join(long_streets, list(STREET), "left_semi")
    return doors.groupBy(*STREET).agg(sort_array(page_starts).alias("_starts"))


def _page_start(number: str) -> Column:
    """Return the page key for ``number``: the house number at which its page starts."""
    return expr(f"coalesce(array_max(filter(_starts, start -> start <= {number})), 0)")


def _build_pages(gazetteer: DataFrame, long_streets: DataFrame) -> DataFrame:
    """Build one row per page, with segments sorted by census id and doors by number and id."""
    doors = _select_doors(gazetteer)
    door = struct("number", *_ENTRY_COLUMNS, "bairro").alias("door")
    parity_window = Window.partitionBy(*STREET, "bairro", col("number") % 2).orderBy(
        "number"
    )
    short_street_doors = doors.join(long_streets, list(STREET), "left_anti")
    long_street_doors = doors.join(long_streets, list(STREET)).withColumns(
        {
            "previous": lag("number").over(parity_window),
            "next": lead("number").over(parity_window),
        }
    )
    in_range_sql = "start between first_page and coalesce(next, start)"
    door_pages = expr(f"explode(filter(_starts, start -> {in_range_sql})) _page")
    segments = select_tier_rows(
        gazetteer, STREET_IN_BAIRRO, struct(*_ENTRY_COLUMNS, "bairro").alias("stretch")
    )
    all_pages = expr("explode(coalesce(_starts, array(0L))) _page")
    entries = [
        short_street_doors.select(*STREET, door, lit(0).alias("_page")),
        long_street_doors.withColumn("first_page", _page_start("previous")).select(
            *STREET, door, door_pages
        ),
        segments.join(long_streets, list(STREET), "left").select(
            *STREET, "stretch", all_pages
        ),
    ]
    # Wrap the neighbourhood in a struct to make the comparison null-safe.
    segment_names = expr("transform(_stretches, s -> struct(s.bairro as name))")
    segment_pos_sql = "int(array_position(names, struct(d.bairro as name)))"
    return (
        union_all(entries)
        .groupBy(*STREET, "_page")
        .agg(
            sort_array(collect_list("stretch")).alias("_stretches"),
            sort_array(collect_list("door")).alias("doors"),
        )
        .withColumn("names", evaluate_once(segment_names))
        .selectExpr(
            *(*STREET, "_page", "_stretches"),
            *("doors.number as _numbers", "doors.code_address as _codes"),
            *("doors.lon as _lons", "doors.lat as _lats"),
            f"transform(doors, d -> {segment_pos_sql}) as _door_stretches",
        )
    )
