"""Tests that intermediate tables are cleaned up, even when several jobs write concurrently."""

from pathlib import Path

from riskloom.execution import map_concurrently, get_checkpoint_dir
from riskloom.llm.frames import ScratchStorage


def test_concurrent_jobs_restore_session_config_and_clean_up_tables(spark):
    original_conf = spark.conf.getAll

    def run_job(size: int):
        with ScratchStorage(spark, "leftover") as scratch:
            remainders_df = scratch.store(
                "remainders",
                spark.range(100).selectExpr(f"id % {size} AS id").distinct(),
            )
            return scratch.keep("result", remainders_df)

    assert [
        result_df.count() for result_df in map_concurrently(spark, run_job, range(1, 7))
    ] == list(range(1, 7))
    assert {
        name: value
        for name, value in spark.conf.getAll.items()
        if original_conf.get(name, "false") != value
    } == {}
    assert list(Path(get_checkpoint_dir(spark)).glob("leftover*")) == []
