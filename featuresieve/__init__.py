"""Supervised feature selection on wide, keyed, labelled tables, as Spark jobs."""

from featuresieve.errors import SelectionError
from featuresieve.layout import LabelKind, Layout
from featuresieve.plans.comparison import compare_selections
from featuresieve.settings import (
    CrossValidationSettings,
    EliminationSettings,
    ForestSettings,
    ForwardSettings,
    ScorerKind,
)

__all__ = [
    "CrossValidationSettings",
    "EliminationSettings",
    "ForestSettings",
    "ForwardSettings",
    "LabelKind",
    "Layout",
    "ScorerKind",
    "SelectionError",
    "compare_selections",
]
