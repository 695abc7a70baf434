"""Catalog of the built-in classifier families."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from modelframes.models.base import ModelFamily
from modelframes.models.boosting import BoostingFamily
from modelframes.models.forest import TreeFamily
from modelframes.models.logistic import LogisticFamily
from modelframes.models.naive_bayes import NaiveBayesFamily
from modelframes.models.nearest import NeighborFamily
from modelframes.models.svm import SvmFamily

logger = logging.getLogger(__name__)

# Each family's name, default parameters and search grid.
RANDOM_FOREST = TreeFamily(
    "RandomForest",
    defaults={
        "n_estimators": 100,
        "max_depth": None,
        "min_samples_split": 2,
        "min_samples_leaf": 1,
        "max_features": "sqrt",
    },
    grid={
        "n_estimators": (50, 100, 200, 300),
        "max_depth": (None, 5, 10, 15, 20),
        "min_samples_split": (2, 5, 10),
        "min_samples_leaf": (1, 2, 4),
        "max_features": ("auto", "sqrt", "log2"),
    },
)
SVM_RBF = SvmFamily(
    "SVM_RBF",
    defaults={
        "kernel": "rbf",
        "C": 1.0,
        "gamma": "scale",
        "n_frequencies": None,
        "max_iter": 100,
    },
    grid={"C": (0.1, 1, 10, 100), "gamma": ("scale", "auto", 0.001, 0.01, 0.1, 1)},
)
SVM_LINEAR = SvmFamily(
    "SVM_Linear",
    defaults={"kernel": "linear", "C": 1.0, "max_iter": 100},
    grid={"C": (0.1, 1, 10, 100, 1000)},
)
LOGISTIC_REGRESSION = LogisticFamily(
    "LogisticRegression",
    defaults={"C": 1.0, "penalty": "l2", "solver": "newton", "max_iter": 1000},
    grid={
        "C": (0.01, 0.1, 1, 10, 100),
        "penalty": ("l1", "l2", "elasticnet"),
        "max_iter": (1000, 2000),
    },
)
DECISION_TREE = TreeFamily(
    "DecisionTree",
    defaults={
        "max_depth": None,
        "min_samples_split": 2,
        "min_samples_leaf": 1,
        "criterion": "gini",
    },
    grid={
        "max_depth": (None, 5, 10, 15, 20, 25),
        "min_samples_split": (2, 5, 10, 20),
        "min_samples_leaf": (1, 2, 4, 8),
        "criterion": ("gini", "entropy"),
    },
)
KNN = NeighborFamily(
    "KNN",
    defaults={
        "n_neighbors": 5,
        "weights": "uniform",
        "metric": "euclidean",
        "p": 2,
        "search_recall": 1.0,
    },
    grid={
        "n_neighbors": (3, 5, 7, 9, 11, 15),
        "weights": ("uniform", "distance"),
        "metric": ("euclidean", "manhattan", "minkowski"),
        "p": (1, 2),
    },
)
NAIVE_BAYES = NaiveBayesFamily("NaiveBayes", defaults={})
GRADIENT_BOOSTING = BoostingFamily(
    "GradientBoosting",
    defaults={
        "n_estimators": 100,
        "learning_rate": 0.1,
        "max_depth": 3,
        "min_samples_split": 2,
        "min_samples_leaf": 1,
    },
    grid={
        "n_estimators": (50, 100, 200),
        "learning_rate": (0.01, 0.1, 0.2, 0.3),
        "max_depth": (3, 5, 7, 9),
        "min_samples_split": (2, 5, 10),
        "min_samples_leaf": (1, 2, 4),
    },
)

FAMILIES = {
    family.name: family
    for family in (
        RANDOM_FOREST,
        SVM_RBF,
        SVM_LINEAR,
        LOGISTIC_REGRESSION,
        DECISION_TREE,
        KNN,
        NAIVE_BAYES,
        GRADIENT_BOOSTING,
    )
}


def choose_families(models: Iterable[str | ModelFamily] | None) -> list[ModelFamily]:
    """Resolve names or instances to families, deduplicated by name in input order.

    ``None`` selects all families. Unknown names are skipped with a warning.
    """
    selected = {}
    for model in FAMILIES if models is None else models:
        family = FAMILIES.get(model) if isinstance(model, str) else model
        if family is None:
            logger.warning("Ignoring unknown model %r", model)
        else:
            selected[family.name] = family
    if not selected:
        raise ValueError(f"None of the models is known. Available: {list(FAMILIES)}")
    return list(selected.values())
