"""A customer that holds a large share of all sales is split over several tasks."""

import os

import pytest

from sievekit.jobs.inputs import SalesInputs
from sievekit.operators.enrich import enrich
from sievekit.settings import HOT_KEY_BYTES, HOT_KEY_SETTING
from tests.test_plans import plan

LOW_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def low_limits(spark):
    before = {k: spark.conf.get(k, None) for k in LOW_LIMITS}
    for k, v in LOW_LIMITS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_hot_customer_is_split_by_size(spark, data_root, low_limits):
    inputs = SalesInputs(spark, os.path.join(data_root, "sf0.01"))
    # Spark splits by map task, so the sales have to come from several.
    trusted = enrich(inputs.valid.repartition(8), inputs.current_customers)
    assert len(trusted.collect()) == inputs.valid.count()
    assert "skew=true" in plan(trusted, mode="simple")


def test_hot_keys_are_split_early_unless_the_session_says_otherwise(spark, sf_small, low_limits):
    inputs = SalesInputs(spark, sf_small)
    assert inputs.trusted is not None
    assert spark.conf.get(HOT_KEY_SETTING) == LOW_LIMITS[HOT_KEY_SETTING]
    spark.conf.unset(HOT_KEY_SETTING)
    enrich(inputs.valid, inputs.current_customers)
    assert spark.conf.get(HOT_KEY_SETTING) == HOT_KEY_BYTES
