"""Per-group minimum covariance determinant (MCD) estimation using built-in Spark functions.

The MCD estimate is the mean and covariance of the half of a group with the smallest covariance
determinant, so it tolerates almost 50% outliers. It is computed with the concentration steps
(C-steps) of Rousseeuw and Van Driessen (1999): compute each point's distance from the current
estimate, then refit on the closest half. As in Boudt et al. (2020), the covariance is regularized
by adding the identity matrix, so it stays invertible when half the points share a coordinate value.
Vectors should therefore be scaled so that one unit is the smallest meaningful spread.

Each step is a single aggregation over all points that sums their moments in narrow distance buckets
(shells). The closest half is selected from these buckets, so a group's points are never sorted or
collected, regardless of its size.
"""

from dataclasses import dataclass, replace
from itertools import combinations_with_replacement
from math import exp, lgamma, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftload.functions.aggregates import row_count
from driftload.operators.skew import salted_join
from driftload.scratch import materialize
from driftload.session import CODEGEN_SETTINGS, session_settings

# Each bucket spans about 2% in squared distance. Points in the same bucket are treated as ties.
SHELLS_PER_DOUBLING = 32
# A group has converged once its log determinant (bounded below by 0) drops by at most this much.
CONVERGENCE_TOLERANCE = 0.01
# The final estimate is fitted on all points within this distance quantile of the raw MCD estimate.
REWEIGHT_QUANTILE = 0.975
MAX_BROADCAST_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class Estimates:
    """A materialized table of `size` rows, each with a `group`, `center` and `precision` matrix."""

    table: DataFrame
    size: int
    dimensions: int

    def measure(self, points: DataFrame, how: str = "inner") -> DataFrame:
        """Join each point to its group's estimates, and add its squared Mahalanobis `distance`."""
        row_bytes = 8 * (self.dimensions + 3) ** 2
        if self.size * row_bytes <= MAX_BROADCAST_BYTES:
            joined = points.join(F.broadcast(self.table), "group", how)
        else:
            joined = salted_join(points, self.table, ["group"], how)
        deltas = {
            f"gap{i}": F.expr(f"vector[{i}] - center[{i}]")
            for i in range(self.dimensions)
        }
        terms = (
            f"{1 if i == j else 2} * gap{i} * gap{j} * precision[{i}][{j}]"
            for i, j in _upper_triangle_indices(self.dimensions)
        )
        distance = F.abs(F.expr(" + ".join(terms)))
        return joined.withColumns(deltas).withColumn("distance", distance).drop(*deltas)


def fit_groups(points: DataFrame, dimensions: int, min_points: int) -> Estimates:
    """Fit a reweighted MCD estimate for each integer `group` with at least `min_points` vectors.

    Each group is initialized twice, from its empirical covariance and from an identity covariance
    centered on its median. The run that converges to the smaller determinant is kept. `points` is
    scanned once per step, so it should be materialized.
    """
    with session_settings(points.sparkSession, CODEGEN_SETTINGS):
        initial = materialize(_initial_estimates(points, dimensions, min_points))
        estimates = Estimates(initial, initial.count(), dimensions)
        is_improving = F.col("gain") > CONVERGENCE_TOLERANCE
        while not (unconverged := estimates.table.where(is_improving)).isEmpty():
            updated = _concentration_step(points, replace(estimates, table=unconverged))
            table = materialize(
                updated.unionByName(estimates.table.where(~is_improving))
            )
            estimates = replace(estimates, table=table)
        best = F.min_by(
            F.struct("center", "precision"), F.struct("log_det", "start")
        ).alias("best")
        best_estimates = (
            estimates.table.groupBy("group").agg(best).select("group", "best.*")
        )
        reweighted = materialize(
            _reweight(points, replace(estimates, table=best_estimates))
        )
        return Estimates(reweighted, reweighted.count(), dimensions)


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with `dof` degrees of freedom at a positive value."""
    shape, x = dof / 2, value / 2
    terms = range(int(2 * value) + 100)
    return sum(exp((shape + n) * log(x) - x - lgamma(shape + n + 1)) for n in terms)


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _initial_estimates(
    points: DataFrame, dimensions: int, min_points: int
) -> DataFrame:
    axes = range(dimensions)
    # The median aggregate keeps a counter per distinct value, so round to reduce cardinality.
    median = F.array(*(F.expr(f"median(round(vector[{i}], 1))") for i in axes)).alias(
        "median"
    )
    groups = points.groupBy("group").agg(median, *_moment_sums(dimensions))
    empirical = _with_estimate(
        groups.where(F.col("n") >= min_points), dimensions, inflation=1.0
    )
    identity = F.lit([[float(i == j) for j in axes] for i in axes])
    candidates = F.array(
        F.struct("center", "precision"),
        F.struct(F.col("median").alias("center"), identity.alias("precision")),
    )
    infinity = F.lit(float("inf"))
    return empirical.select(
        "group", F.posexplode(candidates).alias("start", "estimate")
    ).select(
        "group",
        "start",
        "estimate.*",
        infinity.alias("log_det"),
        infinity.alias("gain"),
    )


def _concentration_step(points: DataFrame, estimates: Estimates) -> DataFrame:
    """Refit on the closest half of the points, giving the boundary bucket a fractional weight."""
    dimensions = estimates.dimensions
    bucket = F.floor(F.log2(F.col("distance") + 1e-3) * SHELLS_PER_DOUBLING).alias(
        "shell"
    )
    bucket_moments = (
        estimates.measure(points)
        .groupBy("group", "start", bucket)
        .agg(F.max("log_det").alias("before"), *_moment_sums(dimensions))
    )
    window = Window.partitionBy("group", "start")
    support_size = F.floor((F.sum("n").over(window) + dimensions + 1) / 2)
    n_closer = F.sum("n").over(window.orderBy("shell")) - F.col("n")
    weighted_sums = (
        F.expr(f"sum(weight * {name}) AS {name}") for name in _moments(dimensions)
    )
    sums = (
        bucket_moments.withColumn(
            "weight", F.least((support_size - n_closer) / F.col("n"), F.lit(1.0))
        )
        .where(F.col("weight") > 0)
        .groupBy("group", "start")
        .agg(F.max("before").alias("before"), *weighted_sums)
    )
    return _with_estimate(
        sums, dimensions, _consistency_factor(0.5, dimensions)
    ).selectExpr(
        "group", "start", "center", "precision", "log_det", "before - log_det AS gain"
    )


def _reweight(points: DataFrame, estimates: Estimates) -> DataFrame:
    dimensions = estimates.dimensions
    inlier = F.col("distance") <= chi_square_quantile(REWEIGHT_QUANTILE, dimensions)
    sums = (
        estimates.measure(points)
        .where(inlier)
        .groupBy("group")
        .agg(*_moment_sums(dimensions))
    )
    estimated = _with_estimate(
        sums, dimensions, _consistency_factor(REWEIGHT_QUANTILE, dimensions)
    )
    return estimated.select("group", "center", "precision")


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the covariance correction factor for normal data trimmed to its central `fraction`."""
    return fraction / chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )


def _with_estimate(sums: DataFrame, dimensions: int, inflation: float) -> DataFrame:
    """Add `center`, `precision` and `log_det` columns computed from the moment sums."""
    axes = range(dimensions)

    def covariance_sql(i: int, j: int) -> str:
        covariance = f"sum{min(i, j)}_{max(i, j)} / n - sum{i} / n * sum{j} / n"
        return f"{inflation:e} * ({covariance}) + {int(i == j)}"

    rows = ", ".join(
        f"array({', '.join(covariance_sql(i, j) for j in axes)})" for i in axes
    )
    return (
        sums.withColumn("center", F.array(*(F.expr(f"sum{i} / n") for i in axes)))
        .withColumn("inverted", _invert_matrix(f"array({rows})", dimensions))
        .selectExpr("*", "inverted.cells AS precision", "inverted.log_det")
    )


def _invert_matrix(matrix: str, dimensions: int) -> Column:
    """Return the inverse (`cells`) and `log_det` of a positive definite matrix via Gauss-Jordan."""
    return F.expr(f"""
        aggregate(
            sequence(0, {dimensions - 1}),
            named_struct('cells', {matrix}, 'log_det', 0D),
            (m, k) -> named_struct(
                'cells', transform(m.cells, (line, i) -> transform(line, (cell, j) -> CASE
                    WHEN i = k AND j = k THEN 1 / cell
                    WHEN i = k THEN cell / m.cells[k][k]
                    WHEN j = k THEN -cell / m.cells[k][k]
                    ELSE cell - line[k] * m.cells[k][j] / m.cells[k][k] END)),
                'log_det', m.log_det + ln(m.cells[k][k])))
    """)


def _moments(dimensions: int) -> dict[str, Column]:
    first_moments = {f"sum{i}": F.expr(f"sum(vector[{i}])") for i in range(dimensions)}
    second_moments = {
        f"sum{i}_{j}": F.expr(f"sum(vector[{i}] * vector[{j}])")
        for i, j in _upper_triangle_indices(dimensions)
    }
    return {"n": row_count()} | first_moments | second_moments


def _moment_sums(dimensions: int) -> list[Column]:
    return [total.alias(name) for name, total in _moments(dimensions).items()]


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))
