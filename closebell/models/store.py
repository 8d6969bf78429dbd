"""Fitted parameters and evaluation reports, stored as versioned JSON files in the warehouse."""

import json
import logging
from collections.abc import Mapping
from typing import Any

from closebell.sources.folders import Folder
from closebell.sources.tables import Warehouse

log = logging.getLogger(__name__)


class ModelStore:
    """Stores one model's artifacts, such as ``parameters`` and ``report``, keeping all versions."""

    def __init__(self, warehouse: Warehouse, model: str):
        self.model = model
        self._folder = Folder(warehouse.spark, warehouse.path(f"models/{model}"))

    def save(self, artifact_name: str, content: Mapping[str, Any]) -> None:
        """Save and log a new version of an artifact."""
        version = len(self._folder.names(artifact_name)) + 1
        self._folder.write_text(
            f"{artifact_name}/{version:06}.json", json.dumps(content)
        )
        log.info("%s %s: %s", self.model, artifact_name, content)

    def load(self, artifact_name: str) -> dict[str, Any]:
        """Load the latest version of an artifact."""
        versions = self._folder.names(artifact_name)
        if not versions:
            raise FileNotFoundError(
                f"{self.model} has no {artifact_name} yet; train it first"
            )
        return json.loads(self._folder.read_lines(f"{artifact_name}/{versions[-1]}")[0])
