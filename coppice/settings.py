"""Tree hyperparameters, search spaces and shared constants that keep studies comparable."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from types import MappingProxyType
from typing import Any

SEED = 42
TEST_SIZE = 0.2
FOLDS = 5
RESAMPLES = 2000
CONFIDENCE = 0.95
# Candidate costs of a false negative (missed subscriber) relative to a false positive (wasted call).
MISS_COSTS = (1, 2, 3, 4, 5)

CRITERIA = ("gini", "entropy")
LIMITS = ("max_depth", "min_samples_split", "min_samples_leaf")
OFFICIAL_MODELS = ("baseline", "tuned", "pruned", "weighted")

# None (unweighted), "balanced", or the positive class weight with the negative class weight fixed at 1.
ClassWeight = None | str | float
SearchSpace = Mapping[str, Sequence[int | None]]

# Hyperparameter values to search. A max_depth of None means unlimited depth.
CLASS_WEIGHTS: tuple[ClassWeight, ...] = (None, "balanced", 1.5, 2.0, 3.0, 4.0, 5.0)
SEARCH_SPACE: SearchSpace = MappingProxyType(
    {
        "max_depth": (5, 7, 10, 15, 20, None),
        "min_samples_split": (2, 5, 10, 20, 50, 100),
        "min_samples_leaf": (1, 2, 5, 10, 20, 50),
    }
)
CURVE_SPACE: SearchSpace = MappingProxyType(
    {**SEARCH_SPACE, "max_depth": (3, 5, 7, 10, 15, 20, None)}
)

# The configuration that every stored baseline must record.
FROZEN_CONFIGURATION: Mapping[str, Any] = MappingProxyType(
    {
        "criterion": "gini",
        "splitter": "best",
        "min_samples_split": 2,
        "min_samples_leaf": 1,
        "random_state": SEED,
        "min_weight_fraction_leaf": 0.0,
        "min_impurity_decrease": 0.0,
        "ccp_alpha": 0.0,
        "max_depth": None,
        "max_features": None,
        "max_leaf_nodes": None,
        "class_weight": None,
        "monotonic_cst": None,
    }
)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for one tree. The ``min_samples_*`` limits always use unweighted row counts."""

    criterion: str = "gini"
    max_depth: int | None = None
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    ccp_alpha: float = 0.0
    class_weight: ClassWeight = None
    dropped: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.criterion not in CRITERIA:
            raise ValueError(
                f"criterion must be one of {CRITERIA}, not {self.criterion!r}"
            )
        if self.max_depth is not None and self.max_depth < 1:
            raise ValueError("max_depth must be at least 1, or None for no limit")
        if self.min_samples_split < 2 or self.min_samples_leaf < 1:
            raise ValueError(
                "min_samples_split must be at least 2 and min_samples_leaf at least 1"
            )
        if not 0 <= self.ccp_alpha < math.inf:
            raise ValueError(
                f"ccp_alpha must be finite and not negative, not {self.ccp_alpha}"
            )
        weight = self.class_weight
        if weight not in (None, "balanced") and not (
            isinstance(weight, int | float) and 0 < weight < math.inf
        ):
            raise ValueError(
                f"class_weight must be None, 'balanced' or a positive number, not {weight!r}"
            )

    @classmethod
    def from_structure(cls, params: Mapping[str, Any]) -> TreeSettings:
        """Create settings from the baseline, overriding only the three growth limits and ``ccp_alpha``."""
        unsupported_keys = sorted(set(params) - {*LIMITS, "ccp_alpha"})
        if unsupported_keys:
            raise ValueError(f"Not structural settings: {unsupported_keys}")
        return cls(**params)

    @classmethod
    def from_configuration(cls, configuration: Mapping[str, Any]) -> TreeSettings:
        """Deserialize settings from the output of ``configuration``."""
        weight = configuration["class_weight"]
        return cls(
            **{
                name: configuration[name]
                for name in ("criterion", "ccp_alpha", *LIMITS)
            },
            class_weight=(
                weight["1"] / weight["0"] if isinstance(weight, Mapping) else weight
            ),
        )

    @property
    def limits(self) -> dict[str, int | None]:
        return {name: getattr(self, name) for name in LIMITS}

    @property
    def fixed_yes_weight(self) -> float | None:
        """The positive class weight, or None if it depends on the class counts."""
        return (
            None if self.class_weight == "balanced" else float(self.class_weight or 1)
        )

    @property
    def weight_label(self) -> str:
        is_preset = self.class_weight in (None, "balanced")
        return (
            str(self.class_weight) if is_preset else f"no=1, yes={self.class_weight:g}"
        )

    def configuration(self) -> dict[str, Any]:
        """Serialize these settings to the format used in stored results."""
        is_preset = self.class_weight in (None, "balanced")
        return {
            **FROZEN_CONFIGURATION,
            **self.limits,
            "criterion": self.criterion,
            "ccp_alpha": self.ccp_alpha,
            "class_weight": (
                self.class_weight
                if is_preset
                else {"0": 1.0, "1": self.fixed_yes_weight}
            ),
        }


BASELINE = TreeSettings()
TUNED = TreeSettings(max_depth=20, min_samples_split=100, min_samples_leaf=10)
WEIGHTED = replace(TUNED, class_weight=3.0)
PRUNED = TreeSettings(criterion="entropy", ccp_alpha=0.00021687)
PRECALL_TUNED = TreeSettings(min_samples_split=50, min_samples_leaf=10)


def grid_candidates(
    space: SearchSpace = SEARCH_SPACE, base: TreeSettings = BASELINE
) -> list[TreeSettings]:
    """Return the Cartesian product of the three growth limits, nested alphabetically by parameter name."""
    param_names = sorted(space)
    if param_names != sorted(LIMITS) or not all(space.values()):
        raise ValueError(
            f"A search space gives values for exactly {LIMITS}, not {dict(space)}"
        )
    combinations = itertools.product(*(space[name] for name in param_names))
    return [replace(base, **dict(zip(param_names, values))) for values in combinations]


def curve_candidates(space: SearchSpace = CURVE_SPACE) -> list[TreeSettings]:
    """Return candidates that vary one growth limit at a time from the baseline."""
    return [
        TreeSettings.from_structure({name: value})
        for name, values in space.items()
        for value in values
    ]


def alpha_grid(
    size: int = 40, min_alpha: float = 1e-6, max_alpha: float = 5e-3
) -> list[float]:
    """Return zero followed by log-spaced ``ccp_alpha`` values. The grid is independent of the labels."""
    if size < 2:
        raise ValueError("An alpha grid needs at least two candidates")
    n_steps = max(size - 2, 1)
    return [0.0] + [
        min_alpha * (max_alpha / min_alpha) ** (step / n_steps)
        for step in range(size - 1)
    ]


ALPHAS = tuple(alpha_grid())


def pruning_candidates(alphas: Sequence[float] = ALPHAS) -> list[TreeSettings]:
    """Return one candidate for each combination of criterion and ``ccp_alpha``."""
    return [
        TreeSettings(criterion=criterion, ccp_alpha=alpha)
        for criterion in CRITERIA
        for alpha in alphas
    ]


def weight_candidates(
    base: TreeSettings = TUNED, weights: Sequence[ClassWeight] = CLASS_WEIGHTS
) -> list[TreeSettings]:
    """Return a copy of the ``base`` settings for each class weight."""
    if not weights:
        raise ValueError("Give at least one class weight")
    return [replace(base, class_weight=weight) for weight in weights]
