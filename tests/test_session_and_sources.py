"""Work-folder rules, topic reader options and declared schemas."""

from __future__ import annotations

from ledgerlens import session
from ledgerlens.sources import kafka
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.tables import read_table


def test_work_dirs_live_under_the_configured_checkpoint_dir(spark):
    root = session.checkpoint_root(spark)
    assert root == spark.conf.get(session.CHECKPOINT_CONF).rstrip("/")
    a, b = session.work_dir(spark, "job"), session.work_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


def test_topic_options_read_from_earliest():
    opts = kafka.topic_options("broker:9092", "ops.commands", group_id="g1")
    assert opts["startingOffsets"] == "earliest"
    assert opts["subscribe"] == "ops.commands" and opts["kafka.group.id"] == "g1"
    assert "kafka.group.id" not in kafka.topic_options("b:1", "t")


def test_tables_read_with_declared_schemas(spark):
    from folders import roots

    root = roots("sf0.001")[0]
    for name, schema in SCHEMAS.items():
        df = read_table(spark, root, name)
        assert df.schema == schema
        assert df.count() >= 1
