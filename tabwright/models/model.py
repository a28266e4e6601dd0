"""A trained model and the metadata needed to score new rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

from tabwright.functions.target import TargetTransform, clip_to_safe_range
from tabwright.models.linear import LinearModel
from tabwright.models.network import Network
from tabwright.models.trees import TreeEnsemble
from tabwright.operators.preparation import TrainingSet

# Model kinds, in tie-breaking order.
TREE_KINDS = ("boosted", "forest")
CLASSIC_KINDS = (*TREE_KINDS, "linear")
NETWORK_KINDS = ("network", "network_top")
MODEL_KINDS = (*CLASSIC_KINDS, *NETWORK_KINDS)

Predictor = LinearModel | TreeEnsemble | Network


@dataclass(frozen=True, eq=False)
class Model:
    """A model whose ``predictor`` maps the imputed ``features``, in order, to the label defined by ``transform``."""

    target: str
    kind: str
    features: tuple[str, ...]
    fill_value: float
    transform: TargetTransform
    predictor: Predictor

    @classmethod
    def trained_on(cls, data: TrainingSet, kind: str, predictor: Predictor) -> Model:
        return cls(
            data.target, kind, data.features, data.fill_value, data.transform, predictor
        )

    @property
    def is_clipped(self) -> bool:
        """Whether predictions are clipped to the safe range. True for networks, which can extrapolate wildly."""
        return self.kind in NETWORK_KINDS

    def in_target_units(self, prediction: Column) -> Column:
        restored = self.transform.restore(prediction)
        return clip_to_safe_range(restored) if self.is_clipped else restored
