"""Registry of the models being compared, with versioned storage of fitted models for later runs."""

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from epipanel.models.forest import ForestModel, fit_forest
from epipanel.models.knn import NeighbourModel, fit_knn, fit_tuned_knn
from epipanel.models.linear import LinearModel, fit_linear
from epipanel.models.training import Fitter, Model
from epipanel.models.trees import BoostedModel, fit_boosted
from epipanel.runtime import run_concurrently
from epipanel.sources.folder import Folder

MODELS: Mapping[str, Fitter] = {
    "LM": fit_linear,
    "KNN": fit_tuned_knn,
    "RF": fit_forest,
    "GBT": fit_boosted,
}

# Models that use no randomness, so their predictions are exactly reproducible.
DETERMINISTIC_MODELS: Mapping[str, Fitter] = {"LM": fit_linear, "KNN5": fit_knn}

_MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (LinearModel, NeighbourModel, ForestModel, BoostedModel)
}


@dataclass(frozen=True)
class Release:
    """Fitted models keyed by name, trained on ``n_train`` rows at a single ``frequency``.

    ``features`` lists every candidate feature. All are required to score a row, although a model may use only a subset.
    """

    models: Mapping[str, Model]
    frequency: str
    target: str
    features: tuple[str, ...]
    n_train: int


def save_models(spark: SparkSession, release: Release, path: str) -> None:
    """Publish ``release`` as the latest version at ``path``.

    The previous version remains current until all models have been written.
    """
    releases_dir = Folder(spark, f"{path}/releases")
    fit_dir = f"fits/{uuid.uuid4().hex}"

    def save_model(name: str) -> dict[str, Any]:
        model_dir = f"{fit_dir}/{name}"
        model = release.models[name]
        document = model.save(f"{path}/{model_dir}")
        return {
            "name": name,
            "kind": type(model).__name__,
            "folder": model_dir,
            "document": document,
        }

    version, _ = releases_dir.newest_version()
    entries = run_concurrently(
        spark, [partial(save_model, name) for name in release.models]
    )
    releases_dir.publish_version(version + 1, vars(release) | {"models": entries})


def load_models(
    spark: SparkSession, path: str, frequency: str, names: Collection[str] | None = None
) -> Release:
    """Load the latest release at ``path``, optionally restricted to the models in ``names``.

    The release must match ``frequency``: a weekly model would silently produce wrong predictions on monthly data.
    """
    _, manifest = Folder(spark, f"{path}/releases").newest_version()
    if manifest is None:
        raise FileNotFoundError(f"no models have been saved at {path}")
    if manifest["frequency"] != frequency:
        raise ValueError(
            f"the models at {path} are {manifest['frequency']}, but {frequency} ones are needed"
        )

    def load_model(entry: dict[str, Any]) -> tuple[str, Model]:
        return entry["name"], _MODEL_CLASSES[entry["kind"]].load(
            spark, f"{path}/{entry['folder']}", entry["document"]
        )

    selected_entries = [
        entry for entry in manifest["models"] if names is None or entry["name"] in names
    ]
    models = dict(
        run_concurrently(
            spark, [partial(load_model, entry) for entry in selected_entries]
        )
    )
    return Release(
        models,
        frequency,
        manifest["target"],
        tuple(manifest["features"]),
        manifest["n_train"],
    )
