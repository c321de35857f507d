"""Regression on target-encoded categorical factors with up to billions of levels, such as prompts.

One-hot coefficients for that many levels would not fit on one machine. Instead, each level is
encoded as its smoothed target mean, stored in a lookup table and joined to the rows, and MLlib
learns one weight per factor on the encodings. The weights are fitted on all rows using
out-of-fold means to prevent target leakage.
"""

import json
import math
import operator
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from scoreloom.functions.columns import column
from scoreloom.operators.salting import join_lookup
from scoreloom.schemas import DOUBLE, LONG, build_schema
from scoreloom.sources import storage

_TARGET_STATS_SCHEMA = build_schema(rows=LONG, sum=DOUBLE)
_LEVEL_STATS_SCHEMA = build_schema(
    level=LONG, all_rows=_TARGET_STATS_SCHEMA, folds=ArrayType(_TARGET_STATS_SCHEMA)
)
_NUM_FOLDS = 5

# Pseudo-count used to shrink each level's mean towards the global mean.
_SMOOTHING_ROWS = 5
_MAX_LOG_ODDS = 20.0


@dataclass(frozen=True)
class EffectModel:
    """A fitted target-encoding model stored in ``folder``. ``binary`` targets are 0 or 1.

    ``limits`` clip the linear predictor. For non-binary targets they are the training range.
    """

    folder: str
    factors: Sequence[str]
    binary: bool
    mean: float
    limits: Sequence[float]
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        factors: Sequence[str],
        target: Column,
        folder: str,
        binary: bool = False,
    ) -> "EffectModel":
        """Fit and save a model. Null is its own level. Put the highest-cardinality factor last."""
        row_hash = F.xxhash64(*map(column, train_df.columns))
        fold = F.pmod(row_hash, F.lit(_NUM_FOLDS)).cast("int")
        df = train_df.withColumns(
            {"_row": row_hash, "_target": target.cast("double"), "_fold": fold}
        )
        _aggregate_level_stats(df, factors).write.partitionBy("factor").parquet(
            f"{folder}/levels"
        )
        stats = df.agg(
            F.count("*").alias("rows"),
            F.zeroifnull(F.avg("_target")).alias("mean"),
            F.array(
                F.zeroifnull(F.min("_target")), F.zeroifnull(F.max("_target"))
            ).alias("range"),
        ).first()
        mean = stats.mean
        intercept = stats.mean
        limits = stats.range
        if binary:
            mean = (stats.mean * stats.rows + 1) / (stats.rows + 2)
            intercept = math.log(mean / (1 - mean))
            limits = [-_MAX_LOG_ODDS, _MAX_LOG_ODDS]
        model = cls(
            folder, list(factors), binary, mean, limits, [0.0] * len(factors), intercept
        )
        # A constant target is best fitted by the intercept alone, so leave the weights at zero.
        if stats.range[0] < stats.range[1]:
            model = model._with_fitted_weights(df, stats.rows)
        params = {
            name: value for name, value in asdict(model).items() if name != "folder"
        }
        storage.create_text_file(
            train_df.sparkSession, f"{folder}/model.json", json.dumps(params)
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EffectModel":
        """Load a model saved by ``fit``."""
        return cls(
            folder, **json.loads(storage.read_text(spark, f"{folder}/model.json"))
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction. Unseen levels have no effect, and probabilities are never 0 or 1."""
        joined_df, effects = self._effects(df, df.columns)
        linear = sum(map(operator.mul, effects, self.weights), F.lit(self.intercept))
        lower_bound, upper_bound = map(F.lit, self.limits)
        clipped = F.least(F.greatest(linear, lower_bound), upper_bound)
        prediction = 1 / (1 + F.exp(-clipped)) if self.binary else clipped
        return joined_df.select(*map(column, df.columns), prediction.alias(output_col))

    def _link(self, mean: Column) -> Column:
        return F.log(mean / (1 - mean)) if self.binary else mean

    def _effects(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        excluded_fold: Column | None = None,
    ) -> tuple[DataFrame, list[Column]]:
        """Join each factor's level statistics and compute its effect, omitting ``excluded_fold``.

        Statistics are reduced to an effect right after each join so that later joins do not
        shuffle them. Input columns not in ``keep_cols`` are dropped once no longer needed.
        """
        spark, effects = df.sparkSession, []
        for i, factor in enumerate(self.factors):
            # Read each factor's partition directly so Spark can tell it is small and broadcast it.
            folder, level_col, stats_col = (
                f"{self.folder}/levels/factor={i}",
                f"_level{i}",
                f"_seen{i}",
            )
            paths = [folder] if storage.exists(spark, folder) else []
            stats = (
                F.struct("all_rows")
                if excluded_fold is None
                else F.struct("all_rows", "folds")
            )
            lookup_df = storage.read_folders(spark, paths, _LEVEL_STATS_SCHEMA).select(
                "level", stats
            )
            required_cols = map(
                column, dict.fromkeys([*keep_cols, *self.factors[i + 1 :]])
            )
            keyed_df = df.select(
                *required_cols, *effects, _level(factor).alias(level_col)
            )
            df = join_lookup(keyed_df, lookup_df.toDF(level_col, stats_col), level_col)
            count, total = (
                F.zeroifnull(f"{stats_col}.all_rows.{name}")
                for name in _TARGET_STATS_SCHEMA.names
            )
            if excluded_fold is not None:
                fold_stats = F.col(f"{stats_col}.folds")[excluded_fold]
                count = count - fold_stats["rows"]
                total = total - F.zeroifnull(fold_stats["sum"])
            smoothed_mean = (total + _SMOOTHING_ROWS * self.mean) / (
                count + _SMOOTHING_ROWS
            )
            effect = self._link(smoothed_mean) - self._link(F.lit(self.mean))
            df = df.withColumn(f"_effect{i}", effect)
            effects.append(F.col(f"_effect{i}"))
        return df, effects

    def _with_fitted_weights(self, df: DataFrame, row_count: int) -> "EffectModel":
        # Keep the row hash so that the join can salt skewed levels.
        joined_df, effects = self._effects(
            df, ["_row", "_target", "_fold"], F.col("_fold")
        )
        feature_cols = [f"effect{i}" for i in range(len(effects))]
        assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        # Standardization would let a low-variance effect take a huge weight without penalty.
        estimator_cls = LogisticRegression if self.binary else LinearRegression
        estimator = estimator_cls(
            regParam=1 / row_count, standardization=False, tol=1e-5
        )
        with storage.scratch_tables(df.sparkSession) as save_scratch:
            train_df = save_scratch(
                joined_df.select(*effects, "_target").toDF(*feature_cols, "label")
            )
            fitted_model = estimator.fit(assembler.transform(train_df))
        weights = fitted_model.coefficients.toArray().tolist()
        return replace(self, weights=weights, intercept=fitted_model.intercept)


def _aggregate_level_stats(df: DataFrame, factors: Sequence[str]) -> DataFrame:
    def count_and_sum(target: Column) -> Column:
        return F.struct(F.count(target).alias("rows"), F.sum(target).alias("sum"))

    levels = F.posexplode(F.array(*map(_level, factors))).alias("factor", "level")
    fold_stats = [
        count_and_sum(F.when(F.col("_fold") == fold, F.col("_target")))
        for fold in range(_NUM_FOLDS)
    ]
    return (
        df.select(levels, "_target", "_fold")
        .groupBy("factor", "level")
        .agg(
            count_and_sum(F.col("_target")).alias("all_rows"),
            F.array(*fold_stats).alias("folds"),
        )
    )


def _level(factor: str) -> Column:
    return F.xxhash64(column(factor).cast("string"))
