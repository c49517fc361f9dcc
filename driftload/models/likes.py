"""Impute hidden or unparsable like counts from views and subscribers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Predictors whose squared correlation is this close to 1 are collinear up to floating-point error.
COLLINEAR_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LikesModel:
    """Linear regression of ln(1 + likes) on ln(1 + views) and ln(1 + subscribers)."""

    intercept: float
    per_view: float
    per_subscriber: float

    def estimate(self) -> Column:
        log_likes = (
            self.intercept
            + self.per_view * F.log1p("views")
            + self.per_subscriber * F.log1p("channel_subscribers")
        )
        return F.greatest(F.expm1(log_likes), F.lit(0.0))


def fit_likes_model(df: DataFrame) -> LikesModel | None:
    """Fit least squares on all rows with known counts. Return None if the solution is not unique.

    The closed-form solution uses means and covariances computed in a single aggregation.
    """
    x = F.log1p("views")
    z = F.log1p("channel_subscribers")
    y = F.log1p("likes")
    features_vary = (F.min(x) < F.max(x)) & (F.min(z) < F.max(z))
    covariances = [
        F.covar_pop(*pair) for pair in ((x, x), (z, z), (x, z), (x, y), (z, y))
    ]
    moments = df.where(_has_valid_features() & (F.col("likes") >= 0)).agg(
        features_vary, F.avg(x), F.avg(z), F.avg(y), *covariances
    )
    has_variance, mean_x, mean_z, mean_y, xx, zz, xz, xy, zy = moments.first()
    if (
        not has_variance
        or (determinant := xx * zz - xz * xz) <= COLLINEAR_TOLERANCE * xx * zz
    ):
        return None
    views_coef = (xy * zz - zy * xz) / determinant
    subscribers_coef = (zy * xx - xy * xz) / determinant
    intercept = mean_y - views_coef * mean_x - subscribers_coef * mean_z
    return LikesModel(intercept, views_coef, subscribers_coef)


def impute_likes(df: DataFrame) -> DataFrame:
    """Return the rows with missing likes and valid features, with `estimated_likes` added."""
    model = fit_likes_model(df)
    estimate = model.estimate() if model else F.lit(None).cast("double")
    is_missing = F.col("likes").isNull() | (F.col("likes") < 0)
    return df.where(_has_valid_features() & is_missing).select(
        "partition_date",
        "channel_name",
        "video_title",
        "views",
        "channel_subscribers",
        estimate.alias("estimated_likes"),
    )


def _has_valid_features() -> Column:
    return (F.col("views") >= 0) & (F.col("channel_subscribers") >= 0)
