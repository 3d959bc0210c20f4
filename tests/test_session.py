"""Tests for cluster-specific session configuration and the precedence of user settings."""

from types import SimpleNamespace

import pytest

from crewledger.session import build_session, apply_conf_defaults
from crewledger.sources.scratch import get_checkpoint_dir


def make_fake_session(master, conf):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    assert (
        get_checkpoint_dir(
            make_fake_session(master, {"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session(master, {}))


def test_defaults_do_not_override_user_settings(spark, configure):
    configure({"spark.sql.shuffle.partitions": "7"})
    assert apply_conf_defaults(spark, {"spark.sql.shuffle.partitions": "9"}) == []
    assert build_session().conf.get("spark.sql.shuffle.partitions") == "7"
