import os

from marketlens.session import cached, checkpoint_root, work_path


def test_checkpoint_root_follows_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    assert work_path(spark, "a", "b") == os.path.join(root.removeprefix("file:"), "marketlens", "a", "b")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_cached_frames_have_partitions_merged_by_size(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        kept = cached(spark.range(1000).selectExpr("id % 100 AS k").groupBy("k").count())
        assert kept.count() == 100 and kept.rdd.getNumPartitions() < 64
        kept.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
