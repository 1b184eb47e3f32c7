"""A job's output directory on any Hadoop-compatible file system."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from riskloom.execution import map_concurrently, get_checkpoint_dir

log = logging.getLogger(__name__)

_COMPLETE_MARKER = "_COMPLETE"


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Workspace:
    """Named tables and models stored under ``root``. Existing output is never overwritten or deleted."""

    spark: SparkSession
    root: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, output_dir: str | None = None
    ) -> Workspace:
        """Return a workspace at ``output_dir``, defaulting to a unique path under the shared checkpoint directory."""
        root = str(
            output_dir or f"{get_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
        ).rstrip("/")
        log.info("%s writes to %s", job_name, root)
        return cls(spark, root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def folder(self, name: str) -> Workspace:
        return Workspace(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back, returning a DataFrame with truncated lineage."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(escape_glob(self.path(name)))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(escape_glob(self.path(name)))

    def save_model(self, name: str, *stages: Transformer) -> PipelineModel:
        """Save the fitted stages, in order, as a ``PipelineModel`` and return it."""
        pipeline = PipelineModel(list(stages))
        pipeline.save(self.path(name))
        return pipeline

    def load_model(self, name: str) -> PipelineModel:
        return PipelineModel.load(self.path(name))

    def once(self, step: str, build_fn: Callable[[Workspace], object]) -> Workspace:
        """Run ``build_fn`` unless ``step`` is already complete, and return the step's output workspace.

        Each attempt writes to its own directory and is committed with a completion marker, so later
        runs never read partial output from an interrupted attempt.
        """
        completed_steps = self.completed(step)
        if completed_steps:
            log.info("%s is already complete", self.path(step))
            return completed_steps[step]
        attempt = self.folder(f"{step}/attempt-{uuid.uuid4().hex}")
        build_fn(attempt)
        file_system, marker_path = self._locate(attempt.path(_COMPLETE_MARKER))
        file_system.create(marker_path, False).close()
        return attempt

    def completed(self, pattern: str) -> dict[str, Workspace]:
        """Return the completed steps whose names match a glob pattern, sorted by name."""
        file_system, marker_glob = self._locate(
            f"{escape_glob(self.root)}/{pattern}/attempt-*/{_COMPLETE_MARKER}"
        )
        statuses = file_system.globStatus(marker_glob) or []
        attempt_paths = sorted(
            status.getPath().getParent().toString() for status in statuses
        )
        return {
            path.split("/")[-2]: Workspace(self.spark, path) for path in attempt_paths
        }

    def _locate(self, path: str):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )
