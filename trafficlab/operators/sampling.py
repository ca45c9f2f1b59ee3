"""Row sampling.

* ``bernoulli_sample`` keeps each row independently with probability ``f``.
* ``poisson_sample`` repeats each row a Poisson(``f``) number of times, the
  bootstrap-style sample with replacement.
* ``repeatable_sample`` keeps a row when a hash of the seed and the row's key
  falls under ``f``: the same rows on every run and under any partitioning.

All are narrow (no shuffle): each task samples its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trafficlab.functions.hashing import uniform_from_key


def bernoulli_sample(df: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def poisson_sample(df: DataFrame, mean: float = 0.5, seed: int | None = None) -> DataFrame:
    return df.sample(withReplacement=True, fraction=mean, seed=seed)


def repeatable_sample(df: DataFrame, key: Sequence[str], fraction: float = 0.01,
                      seed: int = 42) -> DataFrame:
    """Rows with ``uniform_from_key(seed, *key) < fraction``; ``key`` must be unique."""
    return df.where(uniform_from_key(seed, *key) < fraction)
