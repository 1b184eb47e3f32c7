"""DataFrame helpers for the corpus operators: input preparation, skew handling and intermediate storage."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskloom.execution import truncate_lineage
from riskloom.functions.sql import quote
from riskloom.llm.batches import iter_row_slices
from riskloom.operators.lookup import join_lookup
from riskloom.sources.bucketed import read_bucketed, write_bucketed
from riskloom.sources.workspace import Workspace, escape_glob

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Number of in-progress writes that have enabled shuffle cleanup, per session.
_active_write_counts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = Lock()


def text_of(col_name: str) -> Column:
    """Return the column as a string, with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(
        F.coalesce(F.col(quote(col_name)).cast("string"), F.lit(""))
    )


def select_texts(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid name collisions with other input columns."""
    return docs.select(
        F.col(quote(id_col)).cast("long").alias("doc_id"),
        text_of(text_col).alias("text"),
        *extra_cols,
    )


def map_texts(
    func: Callable[[pa.Array], Sequence], text_col: str, result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, passing the texts in slices of bounded size."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(texts[row_slice]), arrow_type)
                for row_slice in iter_row_slices(texts)
            ]
        )

    return F.arrow_udf(apply, spark_type)(text_of(text_col))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = get_unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def get_unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the lexicographically greatest text for each id.

    The duplicate check reads only the ids, so full rows are not shuffled when the ids are already unique.
    """
    doc_id = F.col(quote(id_col))
    docs = docs.where(doc_id.isNotNull())
    if docs.groupBy(doc_id.alias("id")).count().where("count > 1").isEmpty():
        return docs
    rank_col = get_unique_column_name(docs, "rank")
    window_spec = Window.partitionBy(doc_id).orderBy(
        F.col(quote(text_col)).desc(), F.to_json(F.struct("*"))
    )
    return (
        docs.withColumn(rank_col, F.row_number().over(window_spec))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


class ScratchStorage:
    """Context manager that stores intermediate tables in a new subdirectory of shared storage, deleted on exit.

    A stored table survives executor loss, so its upstream shuffle files are released immediately. A multi-step
    job then needs only enough disk for its largest step, not for all steps combined.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = Workspace.for_job(spark, f"{job}-scratch")
        self._files: int | None = None

    def __enter__(self) -> ScratchStorage:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder.root)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def in_files(self, num_files: int) -> ScratchStorage:
        """Return a view of this storage that writes ``num_files`` files per table, to avoid small files for narrow tables."""
        compact_scratch = copy(self)
        compact_scratch._files = num_files
        return compact_scratch

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet. The returned DataFrame is valid until the context exits."""
        path = self._folder.path(name)
        with _shuffle_cleanup_enabled(self._spark):
            (df.repartition(self._files) if self._files else df).write.parquet(
                path, compression="zstd"
            )
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))

    def store_bucketed(
        self, name: str, df: DataFrame, key: str, num_buckets: int
    ) -> DataFrame:
        """Like ``store``, but bucket the table so it can be grouped by ``key`` without a shuffle."""
        with _shuffle_cleanup_enabled(self._spark):
            write_bucketed(df, key, self._folder.folder(name), num_buckets)
        return read_bucketed(self._folder.folder(name))

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a checkpoint that outlives the context. Spark removes it once it is unreferenced."""
        return truncate_lineage(self.store(name, df))


def salt_skewed_groups(
    df: DataFrame,
    key: str,
    row_weight: Column,
    target_weight: int,
    hash_cols: Sequence[str],
    scratch: ScratchStorage,
) -> DataFrame:
    """Salt each group of the materialized ``df`` into parts that weigh at most roughly ``target_weight``.

    Adds ``parts``, the group's number of parts, and ``part``, the row's salt, which is a hash of ``hash_cols``.
    """
    part_counts = df.groupBy(key).agg(
        F.ceil(F.sum(row_weight) / target_weight).alias("parts")
    )
    skewed_keys = scratch.store(f"crowded-{key}", part_counts.where("parts > 1"))
    with_part_counts = join_lookup(df, skewed_keys, [key]).fillna({"parts": 1})
    return with_part_counts.withColumn(
        "part", F.pmod(F.xxhash64(*hash_cols), F.col("parts"))
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. The setting is session-wide, so concurrent writes are reference-counted."""
    with _shuffle_cleanup_lock:
        is_overridden = (
            spark in _active_write_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        )
        if is_overridden:
            _active_write_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if is_overridden:
                _active_write_counts[spark] -= 1
                if not _active_write_counts[spark]:
                    del _active_write_counts[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
