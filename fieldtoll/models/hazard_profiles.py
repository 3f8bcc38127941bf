"""Cluster municipalities by their distribution of disaster categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, isnotnull, lit
from pyspark.sql.types import StructType

from fieldtoll.core.columns import filter_not_null
from fieldtoll.core.distribution import prepare_lookup_side, with_row_number
from fieldtoll.core.workspace import checkpoint, materialize
from fieldtoll.functions.measures import labels, to_aliased_columns, record_count, sums
from fieldtoll.functions.text import known_label
from fieldtoll.schemas import PLACE_COLUMNS
from fieldtoll.sources.tables import replace_table


def cluster_hazard_profiles(
    records_df: DataFrame, profiles_path: str, num_clusters: int = 5, num_seeds: int = 2
) -> DataFrame:
    """Assign each place a `cluster_id` and compute its `distance` from the cluster centroid.

    A profile is the share of a place's records in each disaster category. K-means runs once per
    seed and the lowest-cost model is kept. Each cluster's `mean_share` per category is written to
    `profiles_path`. Profiles are sparse vectors, so any number of categories is supported.
    """
    counts_df = materialize(
        filter_not_null(records_df, *PLACE_COLUMNS)
        .groupBy(
            *labels(*PLACE_COLUMNS),
            *to_aliased_columns(category=known_label("disaster_category")),
        )
        .agg(record_count())
        .filter(isnotnull("category"))
    )
    numbered_df = with_row_number(
        counts_df.select("category").distinct(), ["category"], "place"
    )
    categories_df = materialize(
        numbered_df.selectExpr("category", "int(place - 1) AS index")
    )
    num_categories = categories_df.count()
    shares = expr("transform(seen.record_count, count -> count / record_count)")
    profiles_df = checkpoint(
        counts_df.join(prepare_lookup_side(categories_df), "category")
        .groupBy(*PLACE_COLUMNS)
        .agg(
            *to_aliased_columns(
                seen="sort_array(collect_list(struct(index, record_count)))"
            ),
            *sums("record_count"),
        )
        .select(
            *PLACE_COLUMNS,
            "record_count",
            col("seen.index").alias("index"),
            shares.alias("share"),
        )
        .withColumn("features", _sparse_vector(num_categories, "index", "share"))
    )
    if num_categories:
        means = KMeans(
            k=num_clusters, predictionCol="cluster_id", maxIter=100, tol=1e-3
        )
        models = [means.setSeed(seed).fit(profiles_df) for seed in range(num_seeds)]
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(profiles_df)
    else:
        clustered_df = profiles_df.withColumn("cluster_id", lit(0))
    places_df = materialize(clustered_df.drop("features"))
    means = replace_table(
        _compute_centroids(places_df, categories_df, num_clusters), profiles_path
    )
    return _with_distances(places_df, means)


def _sparse_vector(size: int, indices: str, values: str) -> Column:
    """Build a sparse vector column via JSON, since Spark has no function to construct one."""
    vector_sql = f"named_struct('type', 0, 'size', {size}, 'indices', {indices}, 'values', {values})"
    vector_json = expr(f"to_json(named_struct('vector', {vector_sql}))")
    return from_json(vector_json, StructType().add("vector", VectorUDT())).vector


def _explode_categories(places_df: DataFrame) -> DataFrame:
    return places_df.selectExpr(
        "* EXCEPT (index, share)", "inline(arrays_zip(index, share))"
    )


def _compute_centroids(
    places_df: DataFrame, categories_df: DataFrame, num_clusters: int
) -> DataFrame:
    cluster_sizes_df = places_df.groupBy("cluster_id").agg(
        *to_aliased_columns(places="count(*)")
    )
    share_totals_df = (
        _explode_categories(places_df)
        .groupBy("cluster_id", "index")
        .agg(*sums("share"))
    )
    return (
        categories_df.selectExpr(
            "*", f"explode(sequence(0, {num_clusters - 1})) AS cluster_id"
        )
        .join(prepare_lookup_side(cluster_sizes_df), "cluster_id")
        .join(share_totals_df, ["cluster_id", "index"], "left")
        .selectExpr(
            "cluster_id",
            "category AS disaster_category",
            "coalesce(share, 0) / places AS mean_share",
            "places",
            "index",
        )
    )


def _with_distances(places_df: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Compute each place's Euclidean distance from its cluster centroid.

    Categories missing from a place's profile contribute the rest of the centroid's squared norm.
    """
    sum_of_squares = "sum(mean_share * mean_share)"
    norm_aggs = to_aliased_columns(
        whole=sum_of_squares, used="count_if(mean_share > 0)"
    )
    norms_df = centroids_df.groupBy("cluster_id").agg(*norm_aggs)
    missing_contribution = (
        f"if(count(*) = used, 0, greatest(whole - {sum_of_squares}, 0))"
    )
    return (
        _explode_categories(places_df)
        .join(
            prepare_lookup_side(centroids_df.join(norms_df, "cluster_id")),
            ["cluster_id", "index"],
        )
        .groupBy(*PLACE_COLUMNS, "record_count", "cluster_id", "whole", "used")
        .agg(
            *to_aliased_columns(
                distance=f"sqrt(sum(pow(share - mean_share, 2)) + {missing_contribution})"
            )
        )
        .drop("whole", "used")
    )
