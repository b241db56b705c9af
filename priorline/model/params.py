"""Parameter sets of the repayment model, under the usual gradient-boosting names, and seeded draws of them."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Search space of the parameter search: (low, high) per parameter.
SEARCH_SPACE = {
    "n_estimators": (100, 1000, 50),
    "learning_rate": (1e-3, 0.1),
    "num_leaves": (20, 80),
    "max_depth": (3, 10),
    "subsample": (0.6, 1.0),
    "colsample_bytree": (0.6, 1.0),
    "reg_alpha": (1e-8, 10.0),
    "reg_lambda": (1e-8, 10.0),
}
PARAM_NAMES = tuple(SEARCH_SPACE)
SEED = 42


@dataclass(frozen=True)
class ParamSet:
    n_estimators: int
    learning_rate: float
    num_leaves: int
    max_depth: int
    subsample: float
    colsample_bytree: float
    reg_alpha: float
    reg_lambda: float

    def as_dict(self) -> dict:
        return asdict(self)


def newest_params(saved: DataFrame) -> tuple[int, ParamSet]:
    """The current saved set: latest ``saved_at``, then highest ``param_set_id``."""
    row = saved.orderBy(F.col("saved_at").desc_nulls_last(), F.col("param_set_id").desc()).limit(1).collect()
    if not row:
        raise ValueError("no saved parameter set")
    r = row[0]
    return int(r["param_set_id"]), ParamSet(**{name: r[name] for name in PARAM_NAMES})


def draw_params(rng: np.random.RandomState, space: dict = SEARCH_SPACE) -> ParamSet:
    """One candidate: steps for integers, log-uniform rates and penalties."""
    lo, hi, step = space["n_estimators"]
    n_estimators = int(lo + step * rng.randint(0, (hi - lo) // step + 1))

    def log_uniform(lo_hi):
        lo_, hi_ = lo_hi
        return float(math.exp(rng.uniform(math.log(lo_), math.log(hi_))))

    return ParamSet(
        n_estimators=n_estimators,
        learning_rate=log_uniform(space["learning_rate"]),
        num_leaves=int(rng.randint(space["num_leaves"][0], space["num_leaves"][1] + 1)),
        max_depth=int(rng.randint(space["max_depth"][0], space["max_depth"][1] + 1)),
        subsample=float(rng.uniform(*space["subsample"])),
        colsample_bytree=float(rng.uniform(*space["colsample_bytree"])),
        reg_alpha=log_uniform(space["reg_alpha"]),
        reg_lambda=log_uniform(space["reg_lambda"]),
    )


def draw_trials(n_trials: int, seed: int = SEED, space: dict = SEARCH_SPACE) -> list[ParamSet]:
    """The candidates of a search: the same seed and space give the same list."""
    rng = np.random.RandomState(seed)
    return [draw_params(rng, space) for _ in range(n_trials)]
