"""Exact NTILE and Pareto classification without a global sort.

`ntile() OVER (ORDER BY x)` and `sum(x) OVER (ORDER BY x)` move all rows to a single partition. A
row's class depends only on how it compares to a few cut points, which histogram-based selection can
find: count the rows in ordered cells (histogram bins), keep the cell containing each cut, and refine
it until it is a single point. Only the cell counts are shuffled, each task sorts at most one
histogram, and heavily skewed values are split like any other cell. Each pass narrows a cell by
`CELL_BITS` bits, so three passes are usually enough for billions of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.skew import Lookup
from tillbook.scratch import checkpoint_with_metrics

CELL_BITS = 16

# Bounds are unknown on the first pass, so it uses log-scale cells with a relative width of 1/4096.
_MAGNITUDE = "floor(signum(key) * log1p(abs(key)) * 4096)"

# A cell's bounds are the min and max of its rows' sort key and tiebreaker.
_BOUNDS = [(agg, field) for field in ("key", "tie") for agg in ("min", "max")]


def ntiles(
    df: DataFrame,
    measures: Mapping[str, Column],
    tiebreaker: str,
    n: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `ntile(n) OVER (PARTITION BY by ORDER BY measure DESC, tiebreaker)` for each measure.

    Measures and `tiebreaker` must be non-null integers, `tiebreaker` must be unique within a group,
    and the `by` columns must be non-null.
    """
    tile_starts = [
        f"{i} * (total DIV {n}) + least({i}, total % {n})" for i in range(1, n)
    ]
    ranked_df, predicates = _find_cuts(df, measures, tiebreaker, "1L", tile_starts, by)
    scores = [
        f"1 + {' + '.join(f'IF({pred}, 1, 0)' for pred in predicates[name])} AS {name}"
        for name in measures
    ]
    return ranked_df.selectExpr(*df.columns, *scores)


def pareto_classes(
    df: DataFrame,
    measures: Mapping[str, Column],
    percents: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a Pareto class for each measure: the number of `percents` that the row's cumulative share exceeds.

    The cumulative share is the sum of the group's values greater than or equal to this row's, divided
    by the group total, so ties get the same class. Measures must be non-negative integers, and
    percents must be below 100. The class is null when the total is 0.
    """
    thresholds = [
        f"CAST(total AS DECIMAL(19,0)) * {percent} DIV 100" for percent in percents
    ]
    ranked_df, predicates = _find_cuts(df, measures, "0", "-key", thresholds, by)
    classes = [
        f"{' + '.join(f'INT({pred})' for pred in predicates[name])} AS {name}"
        for name in measures
    ]
    return ranked_df.selectExpr(*df.columns, *classes)


def _find_cuts(
    df: DataFrame,
    measures: Mapping[str, Column],
    tie: str,
    weight: str,
    positions: Sequence[str],
    by: Sequence[str],
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return `df` with helper columns, and a SQL predicate for each measure and cut point.

    Each group's rows are ranked in ascending (key, tie) order, where key is the negated measure and
    `tie` is the tiebreaker. Each row occupies `weight` positions. A cut point is the row at one of the
    zero-based `positions`, which are SQL expressions over the ranking's `total` weight. A predicate is
    true for rows at or after its cut point, and null if the cut point does not exist.
    """
    if not positions:
        raise ValueError("a ranking needs at least two classes")
    keys = {f"_{name}_key": -value.cast("long") for name, value in measures.items()}
    df, metrics = checkpoint_with_metrics(df.withColumns(keys), rows=F.count("*"))
    entries = df.selectExpr(
        *by,
        f"posexplode(array({', '.join(keys)})) AS (measure, key)",
        f"BIGINT({tie}) AS tie",
    )
    points, max_groups = _select(
        entries.selectExpr("*", f"{weight} AS weight"), by, positions, metrics["rows"]
    )

    cut_columns: dict[str, tuple[int, int, str]] = {}
    predicates: dict[str, list[str]] = {name: [] for name in measures}
    for measure, (name, key) in enumerate(zip(measures, keys, strict=True)):
        for cut in range(len(positions)):
            cut_key = f"_{name}_key{cut}"
            cut_tie = f"_{name}_tie{cut}"
            cut_columns |= {
                cut_key: (measure, cut, "min_key"),
                cut_tie: (measure, cut, "min_tie"),
            }
            predicates[name].append(
                f"{key} > {cut_key} OR ({key} = {cut_key} AND {tie} >= {cut_tie})"
            )
    return _attach_cut_points(df, points, cut_columns, by, max_groups), predicates


def _attach_cut_points(
    df: DataFrame,
    points: DataFrame,
    columns: Mapping[str, tuple[int, int, str]],
    by: Sequence[str],
    max_groups: int,
) -> DataFrame:
    """Add each named (measure, cut, bound) from the group's cut `points` as a column, using literals if ungrouped."""
    if not by:
        points_by_cut = {
            (point.measure, point.cut): point.asDict() for point in points.collect()
        }
        literals = [
            f"BIGINT({points_by_cut.get((measure, cut), {}).get(bound, 'NULL')}) AS {name}"
            for name, (measure, cut, bound) in columns.items()
        ]
        return df.selectExpr("*", *literals)
    pivot_exprs = [
        F.expr(
            f"max({bound}) FILTER (WHERE measure = {measure} AND cut = {cut}) AS {name}"
        )
        for name, (measure, cut, bound) in columns.items()
    ]
    return Lookup(points.groupBy(*by).agg(*pivot_exprs), by, max_groups).join(
        df, "left"
    )


def _select(
    entries: DataFrame, by: Sequence[str], positions: Sequence[str], row_count: int
) -> tuple[DataFrame, int]:
    """Return one single-point cell per ranking and cut, and an upper bound on the number of groups."""
    ranking_keys = [*by, "measure"]
    max_sort_rows = 2**CELL_BITS
    max_cell_size = max_groups = row_count

    if row_count <= max_sort_rows:
        cells = entries.selectExpr(
            "*",
            "1L AS row_count",
            *(f"{field} AS {agg}_{field}" for agg, field in _BOUNDS),
        )
    else:
        cells = _histogram(entries, ranking_keys, _MAGNITUDE)
    total_weight = F.sum("weight").over(Window.partitionBy(*ranking_keys))
    cells = _with_preceding_weight(cells, ranking_keys).withColumn(
        "total", total_weight
    )
    cuts_expr = f"posexplode(array({', '.join(positions)})) AS (cut, position)"
    cells = _cells_at_position(cells.selectExpr("*", cuts_expr), ranking_keys)

    while max_cell_size > max_sort_rows:
        cells, metrics = checkpoint_with_metrics(
            cells, cells=F.count("*"), widest=F.max("points")
        )
        max_groups = metrics["cells"]
        max_cell_size = metrics["widest"] or 0
        if max_cell_size > 1:
            cells = _refine_cells(entries, cells, ranking_keys, max_groups)
    return cells, max_groups


def _refine_cells(
    entries: DataFrame, cells: DataFrame, ranking_keys: Sequence[str], cell_count: int
) -> DataFrame:
    """Split each cell by the leading bits of its (key, tie) range, or into single points if it is small enough."""

    def bits_expr(field: str) -> str:
        return f"ceil(log2(CAST(max_{field} AS DECIMAL(20,0)) - min_{field} + 1))"

    def shift(range_bits: str) -> str:
        return f"IF(points <= {2**CELL_BITS}, 0, CAST(least(greatest({range_bits} - {CELL_BITS}, 0), 63) AS INT))"

    cells = cells.selectExpr(
        "*",
        f"{shift(bits_expr('key'))} AS key_shift",
        f"{shift(bits_expr('key') + ' + ' + bits_expr('tie'))} AS tie_shift",
    )
    matched = Lookup(cells, ranking_keys, cell_count).join(entries)
    matched = matched.filter(
        "key BETWEEN min_key AND max_key AND tie BETWEEN min_tie AND max_tie"
    )
    cut_keys = [*ranking_keys, "cut", "position"]
    prefixes = (
        "shiftright(key, key_shift)",
        "IF(key_shift = 0, shiftright(tie, tie_shift), 0)",
    )
    return _cells_at_position(
        _with_preceding_weight(_histogram(matched, cut_keys, *prefixes), cut_keys),
        ranking_keys,
    )


def _histogram(
    entries: DataFrame, group_keys: Sequence[str], *cell_exprs: str
) -> DataFrame:
    """Compute each cell's row count, weight and bounds. `cell_exprs` must be non-decreasing in rank order."""
    bounds = [f"{agg}({field}) AS {agg}_{field}" for agg, field in _BOUNDS]
    agg_exprs = map(F.expr, ["count(*) AS row_count", "sum(weight) AS weight", *bounds])
    return entries.groupBy(*group_keys, *map(F.expr, cell_exprs)).agg(*agg_exprs)


def _with_preceding_weight(cells: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(group_keys)} ORDER BY min_key, min_tie ROWS UNBOUNDED PRECEDING"
    return cells.selectExpr("*", f"sum(weight) OVER ({window_spec}) - weight AS before")


def _cells_at_position(cells: DataFrame, ranking_keys: Sequence[str]) -> DataFrame:
    """Keep the cell containing `position`, and make the position relative to that cell's start."""
    return cells.filter("position >= before AND position < before + weight").selectExpr(
        *ranking_keys,
        "cut",
        "position - before AS position",
        "IF(min_key = max_key AND min_tie = max_tie, 1, row_count) AS points",
        *(f"{agg}_{field}" for agg, field in _BOUNDS),
    )
