"""Session helpers: the shared checkpoint folder, fresh job folders and landed tables stored as folders."""

from __future__ import annotations

import os

from tidepool.session import checkpoint_root, fresh_folder
from tidepool.sources.log import read_log_stream, read_table


def test_checkpoint_root_reads_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()


def test_fresh_folders_are_new_and_under_the_root(spark):
    a, b = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert a != b
    root = checkpoint_root(spark).replace("file:", "")
    assert a.replace("file:", "").startswith(root)


def test_a_log_may_be_a_file_or_a_folder(spark, sf001, scratch):
    raw = read_table(spark, sf001, "post_log")
    raw.repartition(3).write.parquet(os.path.join(scratch, "post_log.parquet"))
    assert read_table(spark, scratch, "post_log").count() == raw.count()
    stream = read_log_stream(spark, scratch, "post_log").writeStream.format("parquet").option(
        "checkpointLocation", os.path.join(scratch, "state")).trigger(availableNow=True).start(os.path.join(scratch, "copy"))
    stream.awaitTermination()
    assert spark.read.parquet(os.path.join(scratch, "copy")).count() == raw.count()
