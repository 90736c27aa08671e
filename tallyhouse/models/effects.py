"""Hierarchical model of a global mean plus group effects, fitted from coarse to fine levels.

Each effect is its group's mean residual, shrunk toward zero for groups with few observations.
Effects are stored as DataFrames, so the model scales to any number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.storage.scratch import stage


@dataclass(frozen=True, eq=False)
class Effects:
    """A global ``mean`` and one DataFrame per level with its key columns and ``effect``."""

    mean: float
    levels: Sequence[DataFrame] = ()

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add an ``estimate`` column. Unseen groups have an effect of zero."""
        result_df = df.withColumn("estimate", F.lit(self.mean))
        for level_df in self.levels:
            joined_df = join_lookup(
                result_df, level_df, level_df.drop("effect").columns
            )
            adjusted_estimate = F.col("estimate") + F.ifnull("effect", F.lit(0))
            result_df = joined_df.withColumn("estimate", adjusted_estimate).drop(
                "effect"
            )
        return result_df


def fit_effects(
    groups_df: DataFrame, levels: Sequence[Sequence[str]], shrinkage: float
) -> Effects:
    """Fit each level in order, given the ``observations`` and ``value`` of the finest groups.

    Each effect is regularized by adding ``shrinkage`` pseudo-observations with zero residual.
    """
    weight = F.col("observations")
    mean = groups_df.agg(F.sum(weight * F.col("value")) / F.sum(weight)).first()[0]
    model = Effects(mean or 0.0)
    effect = F.sum(weight * (F.col("value") - F.col("estimate"))) / (
        F.sum(weight) + shrinkage
    )
    for keys in levels:
        level_df = model.estimate(groups_df).groupBy(*keys).agg(effect.alias("effect"))
        model = Effects(model.mean, [*model.levels, stage(level_df, "effects")])
    return model
