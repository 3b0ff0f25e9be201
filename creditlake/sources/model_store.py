"""Versioned storage for fitted models under `models/<name>/versions/<version>`. Versions are never overwritten."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel

from creditlake.sources.lake import Lake


class SavedModel(NamedTuple):
    """A fitted pipeline, including its preprocessing stages, and its required input columns."""

    version: str
    pipeline: PipelineModel
    inputs: list[str]


def list_model_versions(lake: Lake, name: str) -> list[str]:
    """Return the saved versions of a model, oldest first."""
    return sorted(
        lake.storage.names_in(lake.path(f"models/{name}/versions")),
        key=_parse_version_number,
    )


def save_model(
    lake: Lake, name: str, pipeline: PipelineModel, input_columns: Sequence[str]
) -> str:
    """Publish the pipeline as the next model version, starting at `v1`, and return that version."""
    version = f"v{max(map(_parse_version_number, list_model_versions(lake, name)), default=0) + 1}"
    with lake.release() as release:
        folder = release.stage(f"models/{name}/versions/{version}")
        pipeline.save(f"{folder}/pipeline")
        lake.storage.write_text(
            f"{folder}/model.json",
            json.dumps({"inputs": list(input_columns), "release": release.id}),
        )
    return version


def load_model(lake: Lake, name: str, version: str | None = None) -> SavedModel:
    """Load a model version, by default the latest. Raises `FileNotFoundError` if it does not exist."""
    versions = list_model_versions(lake, name)
    version = version or max(versions, key=_parse_version_number, default=None)
    if version not in versions:
        raise FileNotFoundError(
            f"{lake.root} holds no {version or 'version'} of the model {name}"
        )
    folder = f"models/{name}/versions/{version}"
    input_columns = lake.read_record(f"{folder}/model")["inputs"]
    return SavedModel(
        version, PipelineModel.load(lake.path(f"{folder}/pipeline")), input_columns
    )


def _parse_version_number(version: str) -> int:
    return int(version.removeprefix("v"))
