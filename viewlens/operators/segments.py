"""Household segmentation: feature vectors, principal components, k-means segments, systematic subsets and the
stations each subset watches more than everyone else.

Features are min-max scaled numbers followed by one-hot blocks from a Spark ML encoder fitted on the complete
profiles. Centres are model parameters (k vectors),
so assigning a household to its nearest centre is a column expression over its feature array: no join, no
Python per row. The within-segment ranking does not sort a segment in one task (one segment may hold a third
of all households); it numbers rows inside range partitions of the global order and adds each partition's
offset.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, OneHotEncoder, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.schedule import airing_start
from viewlens.operators.cleaning import complete_rows
from viewlens.operators.measures import share_percent, top_per_group
from viewlens.schemas import PROFILE_CATEGORICAL, PROFILE_NUMERIC
from viewlens.session import checkpoint_root

# Subsets drawn from each segment: every row, every third and every seventeenth by closeness to the centre.
SUBSET_STEPS = (("Full", 1), ("3rds", 3), ("17ths", 17))


def _index_cols(categorical: Sequence[str]) -> list[str]:
    return [f"{c}_index" for c in categorical]


def _onehot_cols(categorical: Sequence[str]) -> list[str]:
    return [f"{c}_onehot" for c in categorical]


def category_encoder(categorical: Sequence[str] = PROFILE_CATEGORICAL) -> Pipeline:
    """One-hot blocks for the categorical columns.

    Labels are indexed by falling frequency, ties by label. The indexer keeps unseen labels under one extra
    index, which its output metadata already counts; the encoder drops that last slot, so each block has one slot
    per seen label and an unseen label encodes as all zeros.
    """
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=list(categorical),
                outputCols=_index_cols(categorical),
                handleInvalid="keep",
                stringOrderType="frequencyDesc",
            ),
            OneHotEncoder(
                inputCols=_index_cols(categorical),
                outputCols=_onehot_cols(categorical),
                handleInvalid="error",
                dropLast=True,
            ),
        ]
    )


def with_category_blocks(complete: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Adds each categorical column's one-hot block as an array; without rows there are no labels to fit."""
    names = _onehot_cols(categorical)
    if complete.isEmpty():
        return complete.withColumns({c: F.array().cast("array<double>") for c in names})
    encoded = category_encoder(categorical).fit(complete).transform(complete)
    return encoded.withColumns({c: vector_to_array(F.col(c)) for c in names})


def complete_profiles(profiles: DataFrame) -> DataFrame:
    """Profile rows with no missing value in any column; repeats stay."""
    return complete_rows(profiles)


def _scaled(complete: DataFrame, numeric: Sequence[str]) -> list[Column]:
    """(x - min) / (max - min) per numeric column over ``complete``, 0.5 for a constant column.

    The bounds are one aggregate, used as scalar subqueries, so the scaling stays a plain column expression.
    """
    bounds = complete.agg(
        F.struct(*[F.min(c).alias(f"min_{c}") for c in numeric], *[F.max(c).alias(f"max_{c}") for c in numeric])
    ).scalar()
    scaled = []
    for c in numeric:
        lo = bounds[f"min_{c}"].cast("double")
        hi = bounds[f"max_{c}"].cast("double")
        scaled.append(
            F.when(hi == lo, F.lit(0.5)).otherwise((F.col(c).cast("double") - lo) / (hi - lo)).alias(c)
        )
    return scaled


def household_features(
    profiles: DataFrame,
    numeric: Sequence[str] = PROFILE_NUMERIC,
    categorical: Sequence[str] = PROFILE_CATEGORICAL,
) -> DataFrame:
    """(household_id, features array<double>) for every complete profile row: six scaled numbers, then the
    one-hot blocks."""
    complete = complete_profiles(profiles)
    return with_category_blocks(complete, categorical).select(
        "household_id", F.concat(F.array(*_scaled(complete, numeric)), *_onehot_cols(categorical)).alias("features")
    )


def profile_features(
    profiles: DataFrame,
    numeric: Sequence[str] = PROFILE_NUMERIC,
    categorical: Sequence[str] = PROFILE_CATEGORICAL,
) -> DataFrame:
    """Complete profile rows with all their columns plus ``features``, for reports that need both."""
    complete = complete_profiles(profiles)
    return with_category_blocks(complete, categorical).select(
        *complete.columns, F.concat(F.array(*_scaled(complete, numeric)), *_onehot_cols(categorical)).alias("features")
    )


def segment_profiles(
    assigned: DataFrame,
    numeric: Sequence[str] = PROFILE_NUMERIC,
    categorical: Sequence[str] = PROFILE_CATEGORICAL,
) -> DataFrame:
    """Per segment: households, the mean of each numeric column and the most common label of each categorical
    column (ties to the lowest label), so a segment can be described in the profile's own terms.

    Label counts are one aggregate over (segment, column, label); the most common label is picked by ``min_by``
    over those counts, so no segment's rows are gathered in one place.
    """
    means = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("households"), *[F.avg(c).alias(f"avg_{c}") for c in numeric]
    )
    pairs = assigned.select(
        "cluster",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in categorical])
        ).alias("pair"),
    ).select("cluster", "pair.column_name", "pair.label")
    modes = (
        pairs.groupBy("cluster", "column_name", "label")
        .agg(F.count(F.lit(1)).alias("frequency"))
        .groupBy("cluster")
        .pivot("column_name", list(categorical))
        .agg(F.min_by("label", F.struct((-F.col("frequency")).alias("f"), F.col("label").alias("l"))))
    )
    return means.join(modes, "cluster", "inner").select(
        "cluster", "households", *[f"avg_{c}" for c in numeric], *[F.col(c).alias(f"top_{c}") for c in categorical]
    )


def scale_min_max(profiles: DataFrame, numeric: Sequence[str] = PROFILE_NUMERIC) -> DataFrame:
    """household_id and each numeric column rescaled to (x - min) / (max - min) over complete rows, else 0.5."""
    complete = complete_profiles(profiles)
    return complete.select("household_id", *_scaled(complete, numeric))


def label_frequencies(profiles: DataFrame, categorical: Sequence[str] = PROFILE_CATEGORICAL) -> DataFrame:
    """(column_name, label, frequency, label_index): indexes by falling frequency, ties by label."""
    complete = complete_profiles(profiles)
    pairs = complete.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in categorical])
        ).alias("pair")
    ).select("pair.column_name", "pair.label")
    counts = pairs.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("frequency"))
    by_frequency = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("label").asc())
    return counts.withColumn("label_index", (F.row_number().over(by_frequency) - 1).cast("int"))


def one_hot(profiles: DataFrame, categorical: Sequence[str] = PROFILE_CATEGORICAL) -> DataFrame:
    """(household_id, column_name, vector array<double>): one row per complete row and categorical column."""
    complete = complete_profiles(profiles)
    blocks = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_onehot").alias("vector")) for c in categorical]
    )
    return with_category_blocks(complete, categorical).select("household_id", F.explode(blocks).alias("block")).select(
        "household_id", "block.column_name", "block.vector"
    )


def _literal(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def squared_distance(features: Column, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from a feature array to a fixed centre."""
    diffs = F.zip_with(features, _literal(centre), lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def dot(features: Column, weights: Sequence[float]) -> Column:
    products = F.zip_with(features, _literal(weights), lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def lowest_id_centres(features: DataFrame, k: int = 6) -> list[list[float]]:
    """Feature vectors of the ``k`` lowest distinct household ids, in ascending id order.

    Only ids are shuffled to find the ``k`` lowest (a partial aggregate collapses copies first); the vectors of
    those ``k`` ids are then fetched through a broadcast of the ``k`` ids, and only ``k`` vectors reach the
    driver. An id with differing vectors contributes its smallest.
    """
    lowest = features.select("household_id").distinct().orderBy("household_id").limit(k)
    rows = (
        features.join(F.broadcast(lowest), "household_id", "left_semi")
        .groupBy("household_id")
        .agg(F.min("features").alias("features"))
        .orderBy("household_id")
        .collect()
    )
    return [list(r.features) for r in rows]


def assign_clusters(features: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Adds cluster (nearest centre by squared distance rounded to 9 places, ties to the lowest) and
    distance_from_centroid (Euclidean, computed in double and stored as a 32-bit float)."""
    distances = F.array(*[squared_distance(F.col("features"), c) for c in centres]).cast("array<double>")
    candidates = F.transform(
        distances,
        lambda d, i: F.struct(F.round(d, 9).alias("rounded"), i.alias("cluster"), d.alias("squared")),
    )
    return features.withColumn("nearest", F.array_min(candidates)).select(
        *features.columns,
        F.col("nearest.cluster").cast("int").alias("cluster"),
        F.sqrt("nearest.squared").cast("float").alias("distance_from_centroid"),
    )


def fit_clusters(
    features: DataFrame, k: int = 6, seed: int = 3, max_iter: int = 20, starts: int = 1
) -> list[list[float]]:
    """Fits k-means (parallel k-means++ start) on the full feature vectors and returns the centres.

    Of several ``starts``, seeded ``seed``, ``seed`` + 1 and so on, the fit with the lowest cost wins. Without rows
    there are no centres.
    """
    if features.isEmpty():
        return []
    vectors = features.select(array_to_vector("features").alias("feature_vector"))
    models = [
        KMeans(k=k, seed=seed + i, maxIter=max_iter, featuresCol="feature_vector").fit(vectors) for i in range(starts)
    ]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return [list(map(float, c)) for c in best.clusterCenters()]


def centres_frame(spark, centres: Sequence[Sequence[float]]) -> DataFrame:
    """The centres as rows (cluster, centre array<double>)."""
    return spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>"
    )


def orient_components(pc: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """Flips each column so its entry of largest magnitude is positive.

    One-hot blocks often give two entries of equal magnitude and opposite sign; entries within ``tolerance``
    (relative) of the largest count as equal, and the first of them decides.
    """
    pc = pc.copy()
    for j in range(pc.shape[1]):
        size = np.abs(pc[:, j])
        lead = int(np.flatnonzero(size >= size.max() * (1 - tolerance))[0])
        if pc[lead, j] < 0:
            pc[:, j] = -pc[:, j]
    return pc


def principal_components(features: DataFrame, k: int = 2) -> np.ndarray:
    """The first ``k`` principal components of the centred features (unit length) as oriented columns.

    Spark fits them from the covariance matrix, which it aggregates across the cluster; only the small
    features x features matrix is decomposed on the driver.
    """
    vectors = features.select(array_to_vector("features").alias("feature_vector"))
    model = PCA(k=k, inputCol="feature_vector").fit(vectors)
    return orient_components(model.pc.toArray())


def project_pca(features: DataFrame, k: int = 2) -> DataFrame:
    """(household_id, pc1, pc2, ...): dot products of the uncentred features with the components."""
    if features.isEmpty():
        return features.select("household_id", *[F.lit(None).cast("double").alias(f"pc{j + 1}") for j in range(k)])
    pc = principal_components(features, k)
    return features.select(
        "household_id", *[dot(F.col("features"), pc[:, j]).alias(f"pc{j + 1}") for j in range(pc.shape[1])]
    )


def projection_density(points: DataFrame, bins: int = 20, x: str = "pc1", y: str = "pc2") -> DataFrame:
    """(x_bin, y_bin, households) over a ``bins`` x ``bins`` grid spanning the points; the maximum lands in the
    last bin and a zero-width axis puts every point in bin 1."""
    bounds = points.agg(
        F.struct(F.min(x).alias("x_lo"), F.max(x).alias("x_hi"), F.min(y).alias("y_lo"), F.max(y).alias("y_hi"))
    ).scalar()

    def bin_of(col: str, lo_name: str, hi_name: str) -> Column:
        lo = bounds[lo_name]
        hi = bounds[hi_name]
        raw = F.floor(F.lit(float(bins)) * (F.col(col) - lo) / (hi - lo)) + 1
        return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")

    return (
        points.select(bin_of(x, "x_lo", "x_hi").alias("x_bin"), bin_of(y, "y_lo", "y_hi").alias("y_bin"))
        .groupBy("x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("households"))
    )


def rank_within_groups(
    df: DataFrame, group: str, order: Sequence[str], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Adds ``name``: the 1-based row number within ``group`` by ``order`` (ascending), without sorting a group in
    one task.

    The rows are range-partitioned on (group, order) and a seeded random number, which spreads copies of a row, so
    each partition holds a contiguous stretch of the global order. A checkpoint fixes the partition number. Rows are
    numbered per (partition, group), and the totals of earlier partitions (a table of at most partitions x groups
    rows) are added as offsets. Rows with equal keys take consecutive numbers. The output holds ``group``, ``order``
    and ``name``.

    ``df`` should come from a stored table without a shuffle in between, so that a retried task draws the same
    random numbers.
    """
    keys = [group, *order]
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.select(*keys, F.rand(seed=7).alias("spread"))
        .repartitionByRange(parts, *keys, "spread")
        .select(*keys, F.spark_partition_id().alias("part"))
        .checkpoint()
    )
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("part", group)
        .agg(F.count(F.lit(1)).alias("part_total"))
        .select("part", group, F.coalesce(F.sum("part_total").over(earlier), F.lit(0)).alias("offset"))
    )
    local = F.row_number().over(Window.partitionBy("part", group).orderBy(*order))
    return (
        ranged.withColumn("local", local)
        .join(offsets, ["part", group], "inner")
        .select(*keys, (F.col("offset") + F.col("local")).cast("int").alias(name))
    )


def systematic_subsets(assigned: DataFrame, steps: Sequence[tuple[str, int]] = SUBSET_STEPS) -> DataFrame:
    """(household_id, cluster, rank_in_cluster, subset_type): rank by closeness to the centre (ties by id), then
    every row of a subset whose rank is a multiple of its step."""
    ranked = rank_within_groups(
        assigned.select("cluster", "distance_from_centroid", "household_id"),
        "cluster",
        ["distance_from_centroid", "household_id"],
        name="rank_in_cluster",
    )
    kinds = F.array_compact(
        F.array(*[F.when(F.col("rank_in_cluster") % step == 0, F.lit(label)) for label, step in steps])
    )
    return ranked.select(
        "household_id", "cluster", "rank_in_cluster", F.explode(kinds).alias("subset_type")
    )


def complete_events(station_views: DataFrame) -> DataFrame:
    """Household viewing rows with no missing value; repeats each count."""
    return complete_rows(station_views)


def station_share(events: DataFrame) -> DataFrame:
    """(station_num, views, share): each station's events and percentage of all events."""
    counts = events.groupBy("station_num").agg(F.count(F.lit(1)).alias("views"))
    total = counts.agg(F.sum("views")).scalar()
    return counts.withColumn("share", share_percent(F.col("views"), total))


def station_lift(subsets: DataFrame, events: DataFrame) -> DataFrame:
    """Per (cluster, subset_type, station): the subset's percentage at the station minus everyone's.

    Events are counted per (household, station) before the join, so a household with many events joins once
    per station; a household listed twice in a subset counts twice. Only stations the subset watched appear.
    """
    per_home = events.groupBy("household_id", "station_num").agg(F.count(F.lit(1)).alias("events"))
    general = per_home.groupBy("station_num").agg(F.sum("events").alias("station_events"))
    total = general.agg(F.sum("station_events")).scalar()
    subset_counts = (
        subsets.select("household_id", "cluster", "subset_type")
        .join(per_home, "household_id", "inner")
        .groupBy("cluster", "subset_type", "station_num")
        .agg(F.sum("events").alias("subset_events"))
    )
    subset_totals = subset_counts.groupBy("cluster", "subset_type").agg(
        F.sum("subset_events").alias("subset_total")
    )
    return (
        subset_counts.join(subset_totals, ["cluster", "subset_type"], "inner")
        .join(general, "station_num", "inner")
        .select(
            "cluster",
            "subset_type",
            "station_num",
            share_percent(F.col("subset_events"), F.col("subset_total")).alias("subset_rating"),
            share_percent(F.col("station_events"), total).alias("general_rating"),
        )
        .withColumn("diff_rank", F.col("subset_rating") - F.col("general_rating"))
    )


def weekly_station_lift(subsets: DataFrame, events: DataFrame) -> DataFrame:
    """``station_lift`` for each week, named by its Monday; events without a real yyyyMMdd date count nowhere."""
    day = airing_start("event_date", F.lit("000000")).cast("date")
    per_home = (
        events.withColumn("week_start", F.next_day(F.date_sub(day, 7), "Mon"))
        .where(F.col("week_start").isNotNull())
        .groupBy("household_id", "week_start", "station_num")
        .agg(F.count(F.lit(1)).alias("events"))
    )

    def rated(counts: DataFrame, group: list[str], name: str) -> DataFrame:
        total = F.sum("events").over(Window.partitionBy(*group))
        return (
            counts.groupBy(*group, "station_num")
            .agg(F.sum("events").alias("events"))
            .select(*group, "station_num", share_percent(F.col("events"), total).alias(name))
        )

    watched = subsets.select("household_id", "cluster", "subset_type").join(per_home, "household_id", "inner")
    return (
        rated(watched, ["week_start", "cluster", "subset_type"], "subset_rating")
        .join(rated(per_home, ["week_start"], "general_rating"), ["week_start", "station_num"], "inner")
        .select(
            "week_start",
            "cluster",
            "subset_type",
            "station_num",
            "subset_rating",
            "general_rating",
            (F.col("subset_rating") - F.col("general_rating")).alias("diff_rank"),
        )
    )


def top_stations(lift: DataFrame, n: int = 7) -> DataFrame:
    """The ``n`` stations with the highest lift per (cluster, subset_type), ties by station, ranked from 1."""
    order = [F.col("diff_rank").desc(), F.col("station_num").asc_nulls_last()]
    return top_per_group(lift, ["cluster", "subset_type"], order, n).select(
        "cluster", "subset_type", "station_num", "diff_rank", "rank"
    )


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """(cluster, households): complete profile rows per segment, repeats included."""
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("households"))


def _split(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre, by the rule of ``assign_clusters``, and its squared distance to that."""
    squared = np.stack([((rows - c) ** 2).sum(axis=1) for c in centres], axis=1)
    own = squared.round(9).argmin(axis=1)
    return own, squared[np.arange(len(rows)), own]


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (b.column(0).flatten().to_numpy().reshape(len(b), -1) for b in batches if len(b))


def separations(features: DataFrame, fits: Sequence[Sequence[Sequence[float]]]) -> list[tuple[float, float]]:
    """(cost, silhouette) for each of several lists of centres, where each row belongs to its nearest centre.

    The cost is the sum of squared distances to the own centre. The silhouette, from -1 to 1, is the mean over all rows of
    (b - a) / max(a, b): ``a`` is a row's mean squared distance to the rest of its segment, ``b`` the smallest to another
    one. Both follow exactly from each segment's number of rows, vector sum and sum of squared lengths, so no pair of rows
    is compared. A row alone in its segment, or with equal ``a`` and ``b``, counts as 0.

    Two passes over the rows serve all fits: one adds up the segments, the other measures each row against them.
    """
    fits = [np.array(centres, float) for centres in fits]
    vectors = features.select("features")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(c), c.shape[1] + 2)) for c in fits]
        for rows in _matrices(batches):
            parts = np.column_stack([np.ones(len(rows)), (rows**2).sum(axis=1), rows])
            for total, centres in zip(totals, fits, strict=True):
                total += (_split(rows, centres)[0] == np.arange(len(centres))[:, None]).astype(float) @ parts
        for i, total in enumerate(totals):
            ids = [pa.array(np.full(len(total), i, np.int32)), pa.array(np.arange(len(total), dtype=np.int32))]
            yield pa.RecordBatch.from_arrays([*ids, pa.array(total.tolist(), pa.list_(pa.float64()))], ["fit", "cluster", "parts"])

    parts = vectors.mapInArrow(add_up, "fit int, cluster int, parts array<double>")
    parts = parts.select("fit", "cluster", F.posexplode("parts").alias("place", "value"))
    segments = [np.zeros((len(c), c.shape[1] + 2)) for c in fits]
    for r in parts.groupBy("fit", "cluster", "place").agg(F.sum("value").alias("total")).collect():
        segments[r.fit][r.cluster, r.place] = r.total

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(fits), 3))
        for rows in _matrices(batches):
            length = (rows**2).sum(axis=1)[:, None]
            for total, centres, segment in zip(totals, fits, segments, strict=True):
                own, squared = _split(rows, centres)
                n, mine = segment[:, 0], own[:, None] == np.arange(len(centres))
                far = n * length - 2 * rows @ segment[:, 2:].T + segment[:, 1]
                far = (far / np.maximum(n - mine, 1)).round(9)  # so that equal rows are 0 apart
                a, b = far[mine], np.where(mine | (n == 0), np.inf, far).min(axis=1)
                most = np.maximum(a, b)
                known = (n[own] > 1) & np.isfinite(b) & (most > 0)
                total += len(rows), squared.sum(), ((b - a)[known] / most[known]).sum()
        columns = [pa.array(np.arange(len(fits), dtype=np.int32)), *map(pa.array, totals.T.copy())]
        yield pa.RecordBatch.from_arrays(columns, ["fit", "n", "cost", "score"])

    sums = vectors.mapInArrow(measure, "fit int, n double, cost double, score double").groupBy("fit")
    found = sums.agg(F.sum("cost").alias("cost"), (F.sum("score") / F.sum("n")).alias("score")).orderBy("fit").collect()
    return [(r.cost, r.score) for r in found]


def separation(features: DataFrame, centres: Sequence[Sequence[float]]) -> tuple[float, float]:
    """(cost, silhouette) of rows that each belong to their nearest centre; see ``separations``."""
    return separations(features, [centres])[0]


def choose_segment_count(features: DataFrame, counts: Sequence[int] = range(2, 11), seed: int = 3, starts: int = 2) -> DataFrame:
    """(k, centres, cost, silhouette, chosen) for every number of segments; the highest silhouette is ``chosen``, of equal
    ones the first. ``features`` should be a stored table. Without rows there is nothing to choose from."""
    counts = [] if features.isEmpty() else list(counts)
    fits = [fit_clusters(features, k=k, seed=seed, starts=starts) for k in counts]
    measured = separations(features, fits) if fits else []
    found = [(k, centres, *values) for k, centres, values in zip(counts, fits, measured, strict=True)]
    best = max(found, key=lambda row: (row[3], -row[0]), default=(None,))[0]
    schema = "k int, centres array<array<double>>, cost double, silhouette double, chosen boolean"
    return features.sparkSession.createDataFrame([(*row, row[0] == best) for row in found], schema)
