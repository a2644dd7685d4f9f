"""Natural-breaks points bands: one-dimensional k-means on ln(1 + points), with a bounded optimality gap.

Spark aggregates the points into a histogram of bounded size, and dynamic programming finds the optimal breaks
between its bins (Wang and Song, "Ckmeans.1d.dp", 2011). If B is the cost of that split on the bin means
and W is the within-bin sum of squares, the split costs B + W and no split costs less than
(sqrt(B) - sqrt(W))^2. The bins with the largest sums of squares are refined until the gap is within tolerance.
"""

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log1p, var_pop

from ranklake.operators.standings import get_current_points
from ranklake.schema import POINTS
from ranklake.sources.scratch import checkpoint
from ranklake.sources.tables import create_small_dataframe

_BINS_PER_PASS = 1024
_BAND_SCHEMA = "band_no int, min_puntos double, max_puntos double, players bigint"


def fit_bands(players: DataFrame, bands: int = 4, tolerance: float = 0.02) -> DataFrame:
    """Cluster the current non-negative points into bands whose cost is within `tolerance` of the optimum."""
    non_negative_df = get_current_points(players).filter(col(POINTS) >= 0)
    points_df = checkpoint(non_negative_df.select(F.abs(POINTS).alias(POINTS)))
    edges: set[float] = {0.0}
    while True:
        bins = _histogram(points_df, edges)
        starts, between_cost = _find_optimal_breaks(bins, bands)
        within_cost = sum(row.spread for row in bins)
        lower_bound = max(math.sqrt(between_cost) - math.sqrt(within_cost), 0) ** 2
        new_edges = _refine_bin_edges(bins)
        if not new_edges or (
            len(bins) >= bands
            and between_cost + within_cost <= (1 + tolerance) * lower_bound
        ):
            break
        edges |= new_edges
    bins_by_band = [
        bins[start:end] for start, end in zip(starts, [*starts[1:], len(bins)])
    ]
    rows = [
        (
            band_no,
            band_bins[0].low,
            band_bins[-1].high,
            sum(row.players for row in band_bins),
        )
        for band_no, band_bins in enumerate(bins_by_band, start=1)
    ]
    return create_small_dataframe(players.sparkSession, rows, _BAND_SCHEMA)


def _histogram(points_df: DataFrame, edges: set[float]) -> list[Row]:
    binned_df = Bucketizer(
        splits=[-math.inf, *sorted(edges), math.inf], inputCol=POINTS, outputCol="bin"
    ).transform(points_df)
    log_points = log1p(POINTS)
    bin_stats_df = binned_df.groupBy("bin").agg(
        F.min(POINTS).alias("low"),
        F.max(POINTS).alias("high"),
        count("*").alias("players"),
        avg(log_points).alias("mean"),
        (var_pop(log_points) * count("*")).alias("spread"),
    )
    return sorted(bin_stats_df.collect(), key=lambda row: row.low)


def _refine_bin_edges(bins: list[Row]) -> set[float]:
    """Return about `_BINS_PER_PASS` new edges, allocated in proportion to each bin's sum of squares."""
    splittable_bins = sorted(
        (row for row in bins if row.low < row.high), key=lambda row: -row.spread
    )[:_BINS_PER_PASS]
    total_spread = sum(row.spread for row in splittable_bins) or 1.0
    edges = {row.high for row in splittable_bins}
    for row in splittable_bins:
        log_edges = np.linspace(
            math.log1p(row.low),
            math.log1p(row.high),
            int(_BINS_PER_PASS * row.spread / total_spread) + 2,
        )
        edges.update(np.expm1(log_edges[1:-1]).tolist())
    return edges


def _find_optimal_breaks(bins: list[Row], num_bands: int) -> tuple[list[int], float]:
    """Find the minimum-cost split of the weighted bin means. Return each band's first bin index and the total cost."""
    num_bands = min(num_bands, len(bins))
    weights = np.array([row.players for row in bins], dtype=float)
    means = np.array([row.mean for row in bins])
    cost = np.full((num_bands + 1, len(bins) + 1), np.inf)
    cost[0, 0] = 0.0
    backpointers = np.zeros(cost.shape, dtype=int)
    for end in range(1, len(bins) + 1):
        # Accumulate backwards from the band's last bin and centre on it to preserve precision for narrow bands.
        deviations = means[:end] - means[end - 1]
        weight_sum, first_moment, second_moment = (
            np.cumsum((weights[:end] * deviations**power)[::-1])[::-1]
            for power in range(3)
        )
        candidate_costs = cost[:-1, :end] + np.maximum(
            second_moment - first_moment**2 / weight_sum, 0
        )
        cost[1:, end], backpointers[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)
    starts = [len(bins)]
    for band in range(num_bands, 0, -1):
        starts.insert(0, int(backpointers[band, starts[0]]))
    return starts[:-1], float(cost[num_bands, len(bins)])
