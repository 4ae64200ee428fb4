"""An exact edit distance join, implemented as equi-joins on unedited segments (blocking).

Each left string is split into segments, of which k edits can change at most k. It is indexed in
one block per combination of unedited segments. Each right string probes the corresponding blocks
for every possible length, so no pair is missed. Strings with a long common substring produce
oversized blocks. Instead of being compared pairwise, they are blocked again on their edited
segments only.

Strings are shuffled before splitting, so a block's sub-blocks are built and searched within one
task. Sub-blocks are only shuffled when their parent block is too large for a single task.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    inline,
    levenshtein,
    size,
    struct,
    when,
    xxhash64,
)

from doorgrid.functions.text import extract_digits
from doorgrid.operators.joins import (
    broadcast_if_small,
    repartition_for_compute,
    union_all,
)
from doorgrid.storage.scratch import materialize, materialize_if_nonempty

MAX_BLOCK_TEXTS = 128
# A cut is one (string, layout) pair. Blocks above this limit are split across multiple tasks.
MAX_CUTS_IN_PLACE = 4_000_000

_SPLITS_PER_TASK = 1_000_000
_SEGMENTS_BY_EDITS = {1: 5, 2: 4}

# Indices of the first and last edited segments, followed by the change in length of each.
SegmentLayout = tuple[int, int, int, int]


def edit_distance_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], text: str, max_edits: int
) -> DataFrame:
    """Join rows with equal ``keys`` whose ``text`` has the same digits and is 1 or 2 edits apart.

    The result has the structs ``left`` and ``right`` and the Levenshtein distance ``edits``,
    which is at most ``max_edits``. Probing generates more keys than indexing, so ``right`` should
    be the smaller table.
    """
    if max_edits not in _SEGMENTS_BY_EDITS:
        raise ValueError(f"max_edits must be 1 or 2, not {max_edits}")
    indexed = _assign_initial_blocks(left, "left", keys, text)
    probes = _assign_initial_blocks(right, "right", keys, text)
    left_text = col(f"left.{text}")
    right_text = col(f"right.{text}")
    distance = levenshtein(left_text, right_text, max_edits)
    return (
        _generate_candidate_pairs(indexed, probes, [*keys, "_digits"], max_edits)
        .filter((left_text != right_text) & (distance > 0))
        .select("left", "right")
        .distinct()
        .withColumn("edits", distance)
    )


def _assign_initial_blocks(
    df: DataFrame, side: str, keys: Sequence[str], text: str
) -> DataFrame:
    """Wrap each row in a struct named by ``side`` and hash its keys and digits into ``_block``."""
    return df.select(
        *keys,
        struct(*df.columns).alias(side),
        extract_digits(text).alias("_digits"),
        col(text).alias("_text"),
    ).withColumn("_block", xxhash64(*keys, "_digits"))


def _generate_candidate_pairs(
    indexed: DataFrame, probes: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Generate candidate pairs, splitting blocks repeatedly until none is oversized."""
    texts, pairs = union_all([indexed, probes]), []
    for key in keys:
        texts = texts.filter(col(key).isNotNull())
    # Stop at single-character segments, where all strings in a block are already near matches.
    is_splittable = col("left").isNotNull() & (
        col("_size") > _SEGMENTS_BY_EDITS[max_edits]
    )
    while True:
        split_dfs = [
            _split_blocks(df, max_edits)
            for df in _repartition_by_block(texts, max_edits)
        ]
        block_sizes = (
            df.filter(is_splittable).groupBy("_block", "_parent").count()
            for df in split_dfs
        )
        oversized = materialize_if_nonempty(
            union_all(block_sizes).filter(col("count") > MAX_BLOCK_TEXTS)
        )
        if oversized is None:
            return union_all(
                [*pairs, *(_pair_within_blocks(df, keys) for df in split_dfs)]
            )
        oversized = broadcast_if_small(oversized)
        pairs += [
            _pair_within_blocks(df.join(oversized, "_block", "left_anti"), keys)
            for df in split_dfs
        ]
        texts = materialize(union_all(split_dfs).join(oversized, "_block", "left_semi"))


def _repartition_by_block(texts: DataFrame, max_edits: int) -> list[DataFrame]:
    """Repartition by block (``_parent``), spreading skewed blocks evenly in a separate DataFrame."""
    texts = texts.withColumn("_parent", col("_block"))
    blocks = texts.groupBy("_parent").agg(
        F.sum(size(_layouts_for_side(max_edits))).alias("cuts")
    )
    total_splits, max_splits = (
        n or 0 for n in blocks.agg(F.sum("cuts"), F.max("cuts")).first()
    )
    n_tasks = total_splits // _SPLITS_PER_TASK
    if max_splits <= MAX_CUTS_IN_PLACE:
        return [repartition_for_compute(texts, "_parent", at_least=n_tasks)]
    skewed = broadcast_if_small(
        materialize(blocks.filter(col("cuts") > MAX_CUTS_IN_PLACE))
    )
    return [
        repartition_for_compute(
            texts.join(skewed, "_parent", "left_anti"), "_parent", at_least=n_tasks
        ),
        repartition_for_compute(
            texts.join(skewed, "_parent", "left_semi"), "_parent", "_text"
        ),
    ]


def _pair_within_blocks(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair each right row with every left row in the same block."""
    left_rows = collect_list("left").over(
        Window.partitionBy("_block", "_parent", *keys)
    )
    probes = texts.withColumn("_filed", left_rows).filter(col("right").isNotNull())
    return probes.select(explode("_filed").alias("left"), "right")


def _layouts_for_side(max_edits: int) -> Column:
    """Return layouts with no length change for left rows, and all layouts for right rows."""
    layouts = _enumerate_layouts(max_edits)
    same_length = [layout for layout in layouts if layout[2:] == (0, 0)]
    index_layouts, probe_layouts = (
        expr(f"array({', '.join(map(str, subset))})")
        for subset in (same_length, layouts)
    )
    return when(col("left").isNotNull(), index_layouts).otherwise(probe_layouts)


def _enumerate_layouts(max_edits: int) -> list[SegmentLayout]:
    segments = range(_SEGMENTS_BY_EDITS[max_edits])
    length_deltas = (0, -1, 1)
    if max_edits == 1:
        return [
            (segment, segment, delta, 0)
            for segment in segments
            for delta in length_deltas
        ]
    layouts = {}
    for first, last in combinations(segments, 2):
        for deltas in product(length_deltas, repeat=2):
            # For adjacent edited segments, only the total length change matters.
            layouts.setdefault(
                (first, last, deltas if last > first + 1 else sum(deltas)), deltas
            )
    return [(first, last, *deltas) for (first, last, _), deltas in layouts.items()]


def _split_blocks(texts: DataFrame, max_edits: int) -> DataFrame:
    """Explode by layout: hash unedited segments into ``_block`` and keep the rest as ``_text``."""
    n_segments = _SEGMENTS_BY_EDITS[max_edits]
    first_start, first_end, last_start, last_end = (
        f"int(({segment}) * _size div {n_segments})"
        for segment in ("_first", "_first + 1", "_last", "_last + 1")
    )
    gap_start = f"{first_end} + _grew + 1"
    gap_len = f"{last_start} - {first_end}"
    block_key = f"""xxhash64(_parent, _size, _first, _last, left(_text, {first_start}),
        substring(_text, {gap_start}, {gap_len}), right(_text, _size - {last_end}))"""
    span = f"substring(_text, {first_start} + 1, {last_end} - {first_start} + _grew + _grew2)"
    edited_text = f"if({gap_len} > 0, overlay({span}, '', {gap_start} - {first_start}, {gap_len}), {span})"
    layout_cols = ("_first", "_last", "_grew", "_grew2")
    return (
        texts.select("*", inline(_layouts_for_side(max_edits)).alias(*layout_cols))
        .withColumn("_size", expr("length(_text) - _grew - _grew2"))
        .withColumns({"_block": expr(block_key), "_text": expr(edited_text)})
        .drop(*layout_cols)
    )
