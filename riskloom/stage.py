"""Base class for using and persisting dataclasses as Spark ML pipeline stages."""

from __future__ import annotations

import dataclasses
import json

from pyspark.ml.param import Params
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from riskloom.execution import create_literal_df


class Stage(MLReadable, MLWritable):
    """Mixin for dataclasses that also extend ``Estimator``, ``Model`` or ``Transformer``.

    DataFrame fields are saved as Parquet, Spark ML model fields in their native format, and all
    other fields as JSON in the stage's metadata.
    """

    def __post_init__(self) -> None:
        Params.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        json_values = {}
        table_fields = []
        model_fields = []
        for field in dataclasses.fields(self.stage):
            value = getattr(self.stage, field.name)
            if isinstance(value, DataFrame):
                value.write.parquet(f"{path}/{field.name}")
                table_fields.append(field.name)
            elif isinstance(value, MLWritable):
                value.save(f"{path}/{field.name}")
                model_fields.append(field.name)
            else:
                json_values[field.name] = value
        # Bypass Spark ML's metadata writer, which uses one Python worker per core to write a single line.
        class_name = f"{type(self.stage).__module__}.{type(self.stage).__name__}"
        metadata = {
            "class": class_name,
            "uid": self.stage.uid,
            "values": json_values,
            "tables": table_fields,
            "models": model_fields,
        }
        create_literal_df(
            self.sparkSession, [(json.dumps(metadata),)], "value string"
        ).write.text(f"{path}/metadata")


class _StageReader(MLReader):
    def __init__(self, stage_class: type) -> None:
        super().__init__()
        self.stage_class = stage_class

    def load(self, path: str) -> Stage:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        tables = {
            name: spark.read.parquet(f"{path}/{name}") for name in metadata["tables"]
        }
        models = {
            name: DefaultParamsReader.loadParamsInstance(f"{path}/{name}", spark)
            for name in metadata["models"]
        }
        return self.stage_class(**metadata["values"], **tables, **models)
