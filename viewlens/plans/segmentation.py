"""The segmentation job and its steps as stand-alone queries.

The job builds household feature vectors, fits six k-means segments (seed 3), ranks households inside each
segment by closeness to its centre, draws the full set, every third and every seventeenth household, and reports
the seven stations each subset over-watches most compared with all viewing. Features, centres, assignments and
subsets are written as tables on the way, so a lost executor costs one step, not the whole chain.

The stand-alone steps use fixed centres instead of fitted ones: the feature vectors of the six lowest household
ids. Their results are then reproducible, which fitted k-means centres are not across partitionings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators import segments
from viewlens.schemas import PROFILE_CATEGORICAL, PROFILE_NUMERIC
from viewlens.session import checkpoint_root, run_folder
from viewlens.sources import load, write_table

SEGMENTS = 6
# Fits tried where the segments are kept or described; the best one is used.
STARTS = 3


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return segments.household_features(load(spark, folder, "profiles"))


def _stored_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vectors checkpointed to the shared folder: the centres and the assignment both read them."""
    checkpoint_root(spark)
    return _features(spark, folder).checkpoint()


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return segments.complete_events(load(spark, folder, "station_views"))


def given_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete profile row with its nearest of the six lowest-id centres and its distance."""
    features = _stored_features(spark, folder)
    return segments.assign_clusters(features, segments.lowest_id_centres(features, SEGMENTS))


def given_subsets(spark: SparkSession, folder: str) -> DataFrame:
    """Systematic subsets under the six lowest-id centres."""
    return segments.systematic_subsets(given_assignments(spark, folder))


def segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Size, mean numeric values and most common labels of each segment under the six lowest-id centres."""
    checkpoint_root(spark)
    rows = segments.profile_features(load(spark, folder, "profiles")).checkpoint()
    assigned = segments.assign_clusters(rows, segments.lowest_id_centres(rows, SEGMENTS))
    return segments.segment_profiles(assigned)


def scale_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """The six numeric profile columns rescaled to 0..1 over complete profiles."""
    return segments.scale_min_max(load(spark, folder, "profiles"))


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the six categorical profile columns with frequency and index."""
    return segments.label_frequencies(load(spark, folder, "profiles"))


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot vector of each categorical value of each complete profile."""
    return segments.one_hot(load(spark, folder, "profiles"))


def household_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vector of each complete profile."""
    return _features(spark, folder)


def project_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Projection of every feature vector on the first two principal components."""
    return segments.project_pca(_features(spark, folder), k=2)


def projection_density(spark: SparkSession, folder: str) -> DataFrame:
    """Households per cell of a 20 x 20 grid over the two-component projection."""
    return segments.projection_density(segments.project_pca(_features(spark, folder), k=2), bins=20)


def fit_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Centres of six k-means segments fitted on the full feature vectors with seed 3."""
    centres = segments.fit_clusters(_features(spark, folder), k=SEGMENTS, seed=3)
    return segments.centres_frame(spark, centres)


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete profile with its nearest of six given centres."""
    return given_assignments(spark, folder).select("household_id", "cluster")


def centroid_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete profile with its segment and distance to the segment's centre."""
    return given_assignments(spark, folder).select("household_id", "cluster", "distance_from_centroid")


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Complete profiles per segment under six given centres."""
    return segments.cluster_sizes(given_assignments(spark, folder))


def systematic_subsets(spark: SparkSession, folder: str) -> DataFrame:
    """Full, every-third and every-seventeenth households of each segment by closeness to its centre."""
    return given_subsets(spark, folder)


def station_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's household viewing events and percentage of all of them."""
    return segments.station_share(_events(spark, folder))


def station_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Each subset's share of viewing per station against everyone's, in percentage points."""
    return segments.station_lift(given_subsets(spark, folder), _events(spark, folder))


def top_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The seven stations each subset over-watches most."""
    return segments.top_stations(segments.station_lift(given_subsets(spark, folder), _events(spark, folder)), n=7)


def weekly_station_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Each subset's share of viewing per station against everyone's, week by week."""
    return segments.weekly_station_lift(given_subsets(spark, folder), _events(spark, folder))


def fitted_segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Centre, size, mean numbers and most common labels of six fitted segments, so that each can be named."""
    checkpoint_root(spark)
    rows = segments.profile_features(load(spark, folder, "profiles")).checkpoint()
    centres = segments.fit_clusters(rows, k=SEGMENTS, starts=STARTS)
    described = segments.segment_profiles(segments.assign_clusters(rows, centres))
    return segments.centres_frame(spark, centres).join(described, "cluster", "inner").select(
        "cluster",
        "centre",
        "households",
        *[F.col(f"avg_{c}").alias(c) for c in PROFILE_NUMERIC],
        *[F.col(f"top_{c}").alias(c) for c in PROFILE_CATEGORICAL],
    )


def choose_segment_count(spark: SparkSession, folder: str) -> DataFrame:
    """Cost and silhouette of two to ten fitted segments, to choose their number."""
    return segments.choose_segment_count(_stored_features(spark, folder))


def fit_segments(
    spark: SparkSession, folder: str, out: str, k: int = SEGMENTS, seed: int = 3, starts: int = 1
) -> DataFrame:
    """Fits segments and writes features, centres, assignments and subsets under ``out``; returns the subsets."""
    features = write_table(_features(spark, folder), f"{out}/features")
    centres = segments.fit_clusters(features, k=k, seed=seed, starts=starts)
    write_table(segments.centres_frame(spark, centres), f"{out}/centres")
    assigned = write_table(
        segments.assign_clusters(features, centres).select("household_id", "cluster", "distance_from_centroid"),
        f"{out}/assignments",
    )
    return write_table(segments.systematic_subsets(assigned), f"{out}/subsets")


def run(spark: SparkSession, folder: str, out: str, k: int = SEGMENTS, seed: int = 3, n: int = 7) -> DataFrame:
    """The segmentation job: fits the segments and writes their subsets' top stations, all under ``out``."""
    lift = segments.station_lift(fit_segments(spark, folder, out, k=k, seed=seed), _events(spark, folder))
    return write_table(segments.top_stations(lift, n=n), f"{out}/top_stations")


def household_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted segments' subsets and the seven stations each over-watches most."""
    return run(spark, folder, run_folder(spark, "household_segmentation"))
