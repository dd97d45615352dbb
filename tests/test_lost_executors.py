"""Tests that results are unchanged after losing executor shuffle output and cached blocks."""

import pytest

from recordflow.plans import health, people
from tests.support.brute_force import health as expected_health
from tests.support.brute_force import people as expected_people
from tests.support.compare import assert_same_rows


def lose_executor_data(spark):
    """Drop all shuffle output and cached blocks to simulate losing the only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "plan, brute_force",
    [
        (people.identity_clusters, expected_people.identity_clusters),
        (people.similar_names_at_address, expected_people.similar_names_at_address),
        (health.api_outages, expected_health.api_outages),
    ],
)
def test_recomputes_result_after_executor_loss(
    spark, as_if_large, built_tables, plan, brute_force
):
    result_df = plan(spark, built_tables.folder)
    result_df.collect()
    lose_executor_data(spark)
    assert_same_rows(result_df, brute_force(built_tables))
