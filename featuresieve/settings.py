"""Settings for backward elimination and forward selection, with defaults and valid ranges."""

from dataclasses import dataclass
from decimal import Decimal
from enum import StrEnum
from math import inf

from featuresieve.errors import SelectionError

DEFAULT_SEED = 42

# Inclusive (min, max) bounds for each setting.
RANGES = {
    "num_features": (1, inf),
    "step": (0, 1),
    "num_trees": (1, inf),
    "max_depth": (0, 30),
    "max_bins": (2, inf),
    "min_instances_per_node": (1, inf),
    "subsample": (1, inf),
    "num_folds": (2, inf),
    "parallelism": (1, inf),
}


class ScorerKind(StrEnum):
    """Scoring method for candidate features in forward selection.

    ``FOREST`` fits a Spark ML random forest per candidate and fold. ``CELLS`` predicts by a vote in
    each cell of binned feature values, scoring all candidates in a single aggregation.
    """

    FOREST = "forest"
    CELLS = "cells"


class _RangeValidated:
    """Mixin that raises ``SelectionError`` if a setting is outside its bounds in ``RANGES``."""

    def __post_init__(self):
        for name, (min_value, max_value) in RANGES.items():
            value = getattr(self, name, None)
            if value is not None and not min_value <= float(value) <= max_value:
                allowed = (
                    f"at least {min_value}"
                    if max_value == inf
                    else f"from {min_value} to {max_value}"
                )
                raise SelectionError(f"{name} must be {allowed}, not {value}")


@dataclass(frozen=True)
class ForestSettings(_RangeValidated):
    """Hyperparameters of the Spark ML random forest that ranks features in backward elimination."""

    num_trees: int = 200
    max_depth: int = 7
    max_bins: int = 128
    min_instances_per_node: int = 5


@dataclass(frozen=True)
class EliminationSettings(_RangeValidated):
    """Keep ``num_features``, dropping the least important fraction ``step`` after each fit.

    A continuous label is stratified by ``bucket_edges``, or by its deciles if none are given.
    With ``skip_unusable``, features the forest cannot use are skipped instead of raising an error.
    """

    num_features: int = 1
    step: Decimal | float = Decimal("0.2")
    forest: ForestSettings = ForestSettings()
    bucket_edges: tuple[float, ...] = ()
    skip_unusable: bool = False
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        super().__post_init__()
        object.__setattr__(self, "step", Decimal(str(self.step)).normalize())


@dataclass(frozen=True)
class CrossValidationSettings(_RangeValidated):
    """Settings for cross-validating a feature set with a forest of Spark ML's maximum depth.

    ``parallelism`` is the number of forests fitted concurrently. It does not affect the scores.
    """

    num_folds: int = 5
    num_trees: int = 100
    min_instances_per_node: int = 5
    max_bins: int = 32
    parallelism: int = 8


@dataclass(frozen=True)
class ForwardSettings(_RangeValidated):
    """Select ``num_features`` using up to ``subsample`` rows, or all rows if it is None.

    If ``num_features`` is None, all candidates are ranked. With ``prune``, a candidate that scores
    exactly 0 is excluded from later iterations.
    """

    subsample: int | None
    num_features: int | None = 1
    prune: bool = False
    scorer: ScorerKind = ScorerKind.FOREST
    validation: CrossValidationSettings = CrossValidationSettings()
    seed: int = DEFAULT_SEED
