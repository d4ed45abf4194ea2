"""Customer return prediction and segmentation."""

from __future__ import annotations

import sys
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    when,
)

from pitlake.functions.status import is_completed
from pitlake.parallel import run_in_parallel
from pitlake.plans.customers.loyalty import compute_rfm_metrics
from pitlake.plans.models.learning import build_feature_vector, fit_linear_model
from pitlake.sources.workspace import materialize

_LOOKBACK_DAYS = (91, 182, 365)
_CELLS_PER_DEVIATION = 8


def predict_returns(
    orders: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Predict each existing customer's probability of a completed order within the horizon.

    The horizon starts at the cutoff. The model trains on snapshots taken one and two horizons
    earlier, whose labels were known by the cutoff.
    """
    snapshot_lag = col("spans_back")
    age = col("age")
    snapshot_date = add_months(lit(cutoff), -horizon_months * snapshot_lag)
    in_horizon = (age <= 0) & (
        col("data_entrada") < add_months(snapshot_date, horizon_months)
    )
    histories = materialize(
        orders.where(is_completed())
        .select(
            "cliente_id", "data_entrada", explode(lit([0, 1, 2])).alias("spans_back")
        )
        .withColumn("age", datediff(snapshot_date, "data_entrada"))
        .groupBy("cliente_id", snapshot_lag)
        .agg(
            bool_or(in_horizon).alias("returned"),
            F.min(when(age > 0, age)).alias("recency"),
            F.max(age).alias("tenure"),
            count_if(age > 0).alias("visits"),
            *(
                count_if(age.between(1, days)).alias(f"within_{days}")
                for days in _LOOKBACK_DAYS
            ),
        )
        .where(col("visits") > 0)
    )
    train_df = histories.where(snapshot_lag > 0)
    label = col("returned")
    predict = fit_linear_model(train_df, _build_behavior_features(), label, "binomial")
    return predict(histories.where(snapshot_lag == 0)).select(
        "cliente_id", label, col("prediction").alias("probability")
    )


def _build_behavior_features() -> list[Column]:
    recency = col("recency")
    tenure = col("tenure")
    visits = col("visits")
    # Add one quarter (91 days) to avoid inflating the visit rate of new customers.
    visits_per_year = 365 * visits / (tenure + 91)
    visits_missed = recency * visits / (tenure - recency + 91)
    recent_visits = (col(f"within_{days}") for days in _LOOKBACK_DAYS)
    return [
        log1p(x)
        for x in (
            recency,
            tenure,
            visits,
            visits_per_year,
            visits_missed,
            *recent_visits,
        )
    ]


def segment_customers(
    orders: DataFrame, num_segments: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Segment customers with k-means on standardized log recency, frequency and spend.

    Centroids are fitted to a fine grid of cells weighted by customer count. The grid does not grow
    with the data, so it is cheap to try several seeds and keep the lowest-cost model.
    """
    customers = compute_rfm_metrics(orders)
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    rfm_columns = ["recency_days", "total_visitas", "gasto_total"]
    clipped_values = (
        least(greatest(name, lit(0)), lit(sys.float_info.max)) for name in rfm_columns
    )
    features = _standardize_features(
        customers, [log1p(value) for value in clipped_values]
    )
    cell_centroid = build_feature_vector([avg(feature) for feature in features])
    cells = materialize(
        customers.groupBy(
            *(floor(feature * _CELLS_PER_DEVIATION) for feature in features)
        )
        .agg(cell_centroid.alias("features"), count("*").alias("n"))
        .select("features", "n")
        .orderBy("features")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(k=num_segments, seed=seed, maxIter=60, tol=0.01, solver="row")
        return kmeans.setWeightCol("n").setPredictionCol("segment").fit(cells)

    models = run_in_parallel(
        orders.sparkSession,
        fit_kmeans,
        {str(seed): seed for seed in range(num_restarts)},
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(
        customers.withColumn("features", build_feature_vector(features))
    ).drop("features")


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    stats = df.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / (stddev or float("inf"))
        for feature, (mean, stddev) in zip(features, stats)
    ]
