"""A simple additive model with one effect per factor level, fitted with grouped aggregations."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from carereach.operators.lookup import lookup_join
from carereach.runtime import CheckpointResult, checkpoint_with_stats


class Factor(NamedTuple):
    """Non-null columns that define a factor. Each level's effect is shrunk towards zero by `prior` pseudo-observations."""

    columns: Sequence[str]
    prior: float


class AdditiveEffects(NamedTuple):
    """Factor effects fitted sequentially, each on the residuals of the preceding factors."""

    tables: Sequence[tuple[Factor, CheckpointResult]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, target_col: str, factors: Sequence[Factor]
    ) -> "AdditiveEffects":
        """Fit the model with one pass over `train_df` per factor. Order `factors` from coarse to fine."""
        model = cls(())
        for factor in factors:
            # Round to remove the dependence on summation order, so the same input gives the same predictions.
            effect = expr(
                f"round(sum({target_col} - _fitted) / (count(*) + {factor.prior}D), 8) AS _effect"
            )
            effects = (
                model.predict(train_df, "_fitted").groupBy(*factor.columns).agg(effect)
            )
            model = cls((*model.tables, (factor, checkpoint_with_stats(effects))))
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the sum of each row's effects as `output_col`. Unseen levels contribute zero."""
        df = df.withColumn(output_col, lit(0.0))
        for factor, effects in self.tables:
            df = lookup_join(df, effects.rows, factor.columns, size=effects.size)
            df = df.withColumn(
                output_col, expr(f"{output_col} + coalesce(_effect, 0)")
            ).drop("_effect")
        return df
