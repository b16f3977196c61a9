"""End-to-end pipeline: preprocess, render and post-process raw tracks into a tiled map."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wakemap.plans.post_process import post_process
from wakemap.plans.preprocess import preprocess
from wakemap.plans.render import render
from wakemap.settings import Settings


def make_map(spark: SparkSession, settings: Settings, output_dir: str) -> DataFrame:
    """Preprocess the settings' input into ``output_dir/tracks``, render and post-process it; return the images.

    Each stage reads what the one before wrote, so any of them can be rerun alone.
    """
    store = preprocess(
        spark,
        settings.input_file,
        f"{output_dir}/tracks",
        assumed_crs=settings.assumed_crs,
    )
    run = render(spark, replace(settings, input_file=store.path), output_dir)
    return post_process(spark, run.path)
