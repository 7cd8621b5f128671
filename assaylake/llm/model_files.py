"""Keeping fitted models and indexes, so that one job trains and many others apply the result.

A model is a folder on any storage that Spark reaches. Its numbers are plain JSON and its tables
Parquet. `model.json` is written last, so a stopped job leaves nothing that could be loaded.
"""

import dataclasses
import json
from typing import Any, TypeVar

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from assaylake.sources.filesystem import Location

Model = TypeVar("Model")


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail if anything lies at `path`. No corpus job replaces earlier results."""
    if Location(spark, path).exists():
        raise FileExistsError(f"{path} exists already; name a new folder")


def save_model(spark: SparkSession, model: Any, folder: str) -> None:
    """Put a `ToxicityModel`, `PersonalDataModel`, `UrlFilter` or `VectorIndex` in a new folder."""

    def stored(value: Any, name: str) -> Any:
        if isinstance(value, np.ndarray):
            return {"dtype": value.dtype.name, "values": value.tolist()}
        if isinstance(value, DataFrame):
            value.write.parquet(f"{folder}/{name}")
            return name
        if isinstance(value, PipelineModel):
            value.save(f"{folder}/{name}")
            return name
        if dataclasses.is_dataclass(value):
            return {field: stored(part, field) for field, part in vars(value).items()}
        return value

    require_path_absent(spark, folder)
    content = {"kind": type(model).__name__, "model": stored(model, "model")}
    Location(spark, f"{folder}/model.json").create(json.dumps(content))


def load_model(spark: SparkSession, kind: type[Model], folder: str) -> Model:
    """The model that `save_model` stored. Fails if there is none, or one of another `kind`."""

    def restored(value: Any, wanted: type) -> Any:
        if wanted is np.ndarray:
            return np.array(value["values"], value["dtype"])
        if wanted is DataFrame:
            return spark.read.parquet(f"{folder}/{value}")
        if wanted is PipelineModel:
            return PipelineModel.load(f"{folder}/{value}")
        if dataclasses.is_dataclass(wanted):
            fields = dataclasses.fields(wanted)
            return wanted(
                *(restored(value[field.name], field.type) for field in fields)
            )
        return value

    description = Location(spark, f"{folder}/model.json")
    content = json.loads(description.read_text()) if description.exists() else {}
    if content.get("kind") != kind.__name__:
        raise FileNotFoundError(f"{folder} holds no {kind.__name__}")
    return restored(content["model"], kind)
