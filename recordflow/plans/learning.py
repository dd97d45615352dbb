"""Plans that train and apply models. Supervised plans hold out 20% of the ids as a test set."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.geo import has_valid_coordinates
from recordflow.ingest.normalize import flatten
from recordflow.learning.detector import SyntheticDetector
from recordflow.learning.matching import link_records
from recordflow.learning.nations import NationModel
from recordflow.learning.segments import assign_segments, fit_centres
from recordflow.sources.synthetic import LOGIN_PREFIX
from recordflow.sources.tables import read_table
from recordflow.workspace import materialize, new_temp_path


def geo_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit twelve cluster centres and assign each user to the nearest one."""
    users = read_table(spark, data_dir, "flat_users")
    return assign_segments(users, fit_centres(users))


def learn_synthetic_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a synthetic user detector, then score the held-out raw users."""
    login_uuid = F.col("login.uuid")
    raw_users = read_table(spark, data_dir, "raw_users").where(login_uuid.isNotNull())
    label = login_uuid.startswith(LOGIN_PREFIX).alias("is_synthetic")
    labelled = materialize(
        flatten(raw_users, keep=["raw_id", label]).distinct(), "labelled"
    )
    detector = SyntheticDetector.fit(labelled.where(~_is_held_out("raw_id")))
    detector.save(spark, new_temp_path(spark, "detector"))
    scored = detector.score(labelled.where(_is_held_out("raw_id")))
    return scored.select("raw_id", "is_synthetic", "score", "predicted")


def learn_missing_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write users with missing nations imputed, and return predictions for non-training records."""
    users = read_table(spark, data_dir, "flat_users")
    is_training = F.col("nation").isNotNull() & ~_is_held_out("record_id")
    model = NationModel.fit(
        users.where(is_training), new_temp_path(spark, "nation-model")
    )
    model.fill(users).write.parquet(new_temp_path(spark, "filled-users"))
    predictions = model.predict(users.where(has_valid_coordinates() & ~is_training))
    return predictions.select("record_id", "nation", "predicted_nation")


def learn_person_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records, write the scored pairs, and return each record's person id and match score."""
    linkage = link_records(read_table(spark, data_dir, "flat_users"))
    linkage.pairs.write.parquet(new_temp_path(spark, "scored-pairs"))
    return linkage.persons


def _is_held_out(id_column: str) -> Column:
    return F.col(id_column) % 5 == 0
