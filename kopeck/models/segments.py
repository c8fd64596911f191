"""Client segmentation based on payment metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopeck.models.outcome import ModelResult
from kopeck.operators.marts import client_totals
from kopeck.operators.sizing import count_by
from kopeck.scratch import stage

FEATURES = {
    "paid": "PaymentAmt",
    "received": "EnrollementAmt",
    "tax": "TaxAmt",
    "clearing": "ClearAmt",
    "food": "FoodAmt",
    "to_persons": "FLAmt",
}


def segment_clients(owned: DataFrame, segments: int = 8, seed: int = 0) -> ModelResult:
    """Cluster the clients in :func:`kopeck.operators.marts.owned_days`, returning their six features and ``segment``.

    Each feature is ln(1 + total) of a metric, so clients are compared by order of magnitude; negative totals are
    clipped to 0. Segments are k-means clusters, numbered in ascending order of their centroid's coordinate sum.
    ``unexplained_variance`` is the within-cluster sum of squares divided by the total sum of squares.
    """
    features = [
        F.log1p(F.greatest(metric, F.lit(0))).alias(feature)
        for feature, metric in FEATURES.items()
    ]
    clients = stage(
        client_totals(owned, list(FEATURES.values())).select("ClientId", *features),
        "client-totals",
    )
    (total_sum_of_squares,) = clients.agg(
        sum(map(F.var_pop, FEATURES)) * F.count("*")
    ).first()
    distinct_count = count_by(clients, *FEATURES).count()
    if distinct_count < 2:
        return ModelResult(
            clients.withColumn("segment", F.lit(0)), {"unexplained_variance": None}
        )

    training_df = clients.withColumn("features", array_to_vector(F.array(*FEATURES)))
    # MLlib fails if initialisation finds fewer than k centroids, which can happen with the default of two steps.
    model = KMeans(
        k=min(segments, distinct_count),
        initSteps=2 * segments,
        seed=seed,
        maxIter=100,
        tol=0.01,
    ).fit(training_df)
    sort_keys = [
        (centroid.sum(), cluster_id)
        for cluster_id, centroid in enumerate(model.clusterCenters())
    ]
    segment = F.lit([sorted(sort_keys).index(key) for key in sort_keys])[
        F.col("prediction")
    ]
    return ModelResult(
        model.transform(training_df).select(*clients.columns, segment.alias("segment")),
        {"unexplained_variance": model.summary.trainingCost / total_sum_of_squares},
    )
