"""Tests that scratch data goes to the cluster's shared checkpoint directory, never to a node's local disk."""

from types import SimpleNamespace

import pytest

from wakemap.sources import files
from wakemap.sources.scratch import (
    materialise,
    materialise_step,
    new_folder,
    short_lived_tables,
)


def test_materialise_writes_to_checkpoint_dir(spark):
    (file_path,) = materialise(spark.range(3, numPartitions=1), "example").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_step_cleans_up_only_its_own_intermediate_tables(spark):
    def table_exists(df) -> bool:
        return files.exists(spark, df.inputFiles()[0])

    def run_step():
        intermediate_dfs.append(materialise(upstream_df, "on-the-way"))
        return intermediate_dfs[0]

    upstream_df = materialise(spark.range(3), "earlier")
    intermediate_dfs = []
    with short_lived_tables(spark):
        result_df = materialise_step(spark, run_step, "result")
        assert result_df.count() == 3 and not table_exists(intermediate_dfs[0])
    assert table_exists(upstream_df) and not table_exists(result_df)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_is_rejected(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "example")
