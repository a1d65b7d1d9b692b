"""Model registry that stores trained models in the warehouse by name and version."""

import json
from collections.abc import Mapping

from pyspark.ml import PipelineModel

from forecourt.sources.folders import Folder
from forecourt.sources.warehouse import Warehouse

_MODEL_CARD_FILE = "card.json"


class StoredModel:
    """One version of a model, with a model card that records its parameters and metrics."""

    def __init__(self, warehouse: Warehouse, name: str, version: str):
        self._editions = warehouse.editions(f"models/{name}/{version}")

    def exists(self) -> bool:
        """Return whether this version has been saved."""
        return self._editions.current() is not None

    def save(self, model: PipelineModel, model_card: Mapping) -> None:
        """Publish the model and its card atomically, so scoring jobs never see a partial write."""
        with self._editions.publish() as folder:
            model.save(f"{folder.path}/model")
            folder.write_text(_MODEL_CARD_FILE, json.dumps(model_card, indent=2))

    def load(self) -> PipelineModel:
        """Load the saved model."""
        return PipelineModel.load(f"{self._folder().path}/model")

    def card(self) -> dict:
        """Read the saved parameters and metrics from the model card."""
        return json.loads(self._folder().read_text(_MODEL_CARD_FILE))

    def _folder(self) -> Folder:
        if folder := self._editions.current():
            return folder
        raise FileNotFoundError(
            f"No model has been saved in {self._editions.home.path}"
        )
