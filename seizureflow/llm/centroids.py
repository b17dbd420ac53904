"""Clusters of integer vectors around moving centroids, with Spark's own expressions alone.

Components become integers, floor(scale * x), so every sum is exact and the result does not depend on
how rows are spread. Each round puts the centroids into the plan as literal arrays: `zip_with` and
`aggregate` give a vector's squared distance to each, `array_min` of (distance, number) picks the
nearest, ties to the smaller number, and one sum per component and cluster, added up within each task
first, moves the centroids. Only those sums, clusters times components, reach the driver.

Vectors of another length, null ones and those with a null, NaN or infinite component take no part.
Repeated rows count as often as they stand there. Fewer vectors than clusters give fewer clusters;
none give no rows. Squared distances must fit 64 bits, so scaled components must stay below 2**27.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from seizureflow.llm.graph import stored

Centroids = list[list[int]]


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and cells (integers) of the usable rows of vec_id and vector."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    return vectors.where((F.size("vector") == dimensions) & finite).select(
        "vec_id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("cells"))


def first_centroids(cells: DataFrame, clusters: int, seed: int) -> Centroids:
    """The vectors whose ids have the smallest hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [row.cells for row in cells.orderBy(order, "cells").limit(clusters).collect()]


def nearest(cells: Column, centroids: Centroids) -> Column:
    """Struct of the squared distance to the nearest centroid and its number."""
    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with(cells, F.lit(centroid).cast("array<long>"), lambda x, y: (x - y) * (x - y))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)

    return F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids))))


def moved(cells: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays."""
    sums = [F.sum(F.col("cells")[i]).alias(f"sum{i}") for i in range(len(centroids[0]))]
    rows = cells.select("cells", nearest(F.col("cells"), centroids)["cluster"].alias("cluster")).groupBy("cluster").agg(F.count("*"), *sums).collect()
    means = {cluster: [total // count for total in totals] for cluster, count, *totals in rows}
    return [means.get(i, centroid) for i, centroid in enumerate(centroids)]


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """vec_id, cluster, distance (squared), cluster_inertia, inertia (distances summed over the cluster
    and over all) and centroid (its final components) of every usable row of vec_id and vector."""
    cells = whole_vectors(vectors, dimensions, scale)
    centroids = first_centroids(cells, clusters, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved(cells, centroids)
    # without centroids there are no rows either, and any centroid will do for the plan
    found = nearest(F.col("cells"), centroids or [[0] * dimensions])
    assigned = stored(cells.select("vec_id", found.alias("found")).select("vec_id", "found.cluster", "found.distance"), "clusters")
    inertia = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    by_cluster = lambda values: F.array(*map(F.lit, values))[F.col("cluster")]
    numbers = range(max(len(centroids), 1))
    return assigned.select(
        "vec_id", "cluster", "distance",
        by_cluster([inertia.get(i, 0) for i in numbers]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        by_cluster([centroids[i] if centroids else [0] for i in numbers]).cast("array<long>").alias("centroid"))
