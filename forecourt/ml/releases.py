"""Release model versions through a quality gate."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from forecourt.ml.evaluation import Gate
from forecourt.sources.warehouse import Warehouse

_RECORD_FILE = "record.json"
_COMMIT_MARKER = "_RECORDED"


@dataclass(frozen=True)
class ReleaseCandidate:
    """A candidate model version, with its training function and the parameters to record."""

    version: str
    fit: Callable[[DataFrame], PipelineModel]
    parameters: Mapping[str, object]


class ModelReleases:
    """The release history of a model, with one numbered folder per submission.

    The latest submission that passed the quality gate is live. A submission is visible only after
    its commit marker is written, so a crashed or interrupted run has no effect.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._home = warehouse.root / f"releases/{name}"

    def submit(
        self, candidate: ReleaseCandidate, train_df: DataFrame, quality_gate: Gate
    ) -> dict:
        """Fit and evaluate the candidate, save it if it passes, and return its release record."""
        model = candidate.fit(train_df)
        metrics = quality_gate.test(model)
        record = {
            "version": candidate.version,
            "parameters": candidate.parameters,
            **metrics,
            "live_version": (
                candidate.version if metrics["passed"] else self.live_version()
            ),
        }
        folder = self._home.next_subfolder(
            after=self._home.subfolders_with(_COMMIT_MARKER)
        )
        if metrics["passed"]:
            model.save(f"{folder.path}/model")
        folder.write_text(_RECORD_FILE, json.dumps(record, indent=2))
        folder.write_text(_COMMIT_MARKER)
        return record

    def records(self) -> list[dict]:
        """Return the parameters, metrics and pass/fail result of every submission, oldest first."""
        return list(self._by_folder().values())

    def live_version(self) -> str | None:
        """Return the live version, or None if no submission has passed."""
        return next(
            (record["live_version"] for record in reversed(self.records())), None
        )

    def load_live(self) -> PipelineModel:
        """Load the live model."""
        for name, record in reversed(self._by_folder().items()):
            if record["passed"]:
                return PipelineModel.load(f"{self._home.path}/{name}/model")
        raise FileNotFoundError(f"No model has been released in {self._home.path}")

    def _by_folder(self) -> dict[str, dict]:
        names = self._home.subfolders_with(_COMMIT_MARKER)
        return {
            name: json.loads((self._home / name).read_text(_RECORD_FILE))
            for name in names
        }
