"""Source settings and the shared root."""

from __future__ import annotations

from orderlake.sources.messages import KafkaSource
from orderlake.sources.tables import Lake, shared_root


def test_kafka_subscription_options():
    # Made-up broker address and credentials.
    opts = KafkaSource("broker.example:9093", "order-events", username="$Conn",
                       password='pa"ss').options()
    assert opts["subscribe"] == "order-events"
    assert opts["startingOffsets"] == "earliest"
    assert opts["failOnDataLoss"] == "true"
    assert opts["maxOffsetsPerTrigger"] == "10000"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert opts["kafka.sasl.mechanism"] == "PLAIN"
    assert 'username="$Conn" password="pa\\"ss";' in opts["kafka.sasl.jaas.config"]
    assert "kafka.sasl.jaas.config" not in KafkaSource("b:9092", "t").options()


def test_lakes_live_under_the_session_checkpoint_dir(spark):
    root = shared_root(spark)
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == named.rstrip("/")
    lake = Lake.fresh(spark)
    assert lake.root.startswith(root + "/")
    assert lake.checkpoint("orders_raw").startswith(lake.root)


def test_a_replace_interrupted_after_staging_is_finished_on_recover(spark):
    lake = Lake.fresh(spark)
    lake.replace(spark.range(3).toDF("x"), "dim")
    # As if a run stopped after writing staging, mid-way through the overwrite.
    lake.replace(spark.range(5).toDF("x"), "dim__staging")
    lake.replace(spark.range(1).toDF("x"), "dim")
    assert lake.recover("dim")
    assert lake.table("dim").count() == 5
    assert not lake.exists("dim__staging")
    assert not lake.recover("dim")
