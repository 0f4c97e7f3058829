"""Load a saved model by type."""

from shelfcast.defaults import LINEAR_MODEL_TYPE, MODEL_TYPES, TREE_MODEL_TYPE
from shelfcast.models.common import ModelError
from shelfcast.models.linear import LinearModel
from shelfcast.models.trees import TreeModel
from shelfcast.sources.readers import Inputs
from shelfcast.sources.store import Snapshot
from shelfcast.sources.tables import TREE_FILL_VALUES, TREE_NODES, WEIGHTS

Model = LinearModel | TreeModel


def load_model(source: Inputs | Snapshot, model_type: str) -> Model:
    """Load a model of the given type from the job inputs or from a snapshot written by a training job."""
    if model_type == LINEAR_MODEL_TYPE:
        return LinearModel.load(source.read(WEIGHTS))
    if model_type == TREE_MODEL_TYPE:
        fill_values = (
            source.read(TREE_FILL_VALUES).collect()
            if source.has(TREE_FILL_VALUES)
            else []
        )
        return TreeModel.load(source.read(TREE_NODES), dict(fill_values))
    raise ModelError(
        f"Unknown model type {model_type!r}; use one of {', '.join(MODEL_TYPES)}"
    )
