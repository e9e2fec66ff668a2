"""Tree-ensemble training on MLlib, plus the feature recipes models are trained on.

A recipe (saved in the model bundle's manifest) says how raw measurements
become model features: which sensors, which row statistics, which station
means, and how missing cells are filled.  ``recipe_features`` applies it to
any table, so training, batch scoring, streaming and reloaded bundles all
compute identical features.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesight.functions import rowstats
from linesight.functions.columns import finite_sql, lit, q
from linesight.operators import features as feat
from linesight.schema import ID_COL, LABEL_COL

MODEL_TYPES = ("gbt", "random_forest")
PARTITION_BYTES = 256 << 20
LEAST_ROWS = 16_384
SPREAD_OVER = 32


def bounded_sql(expr: str) -> str:
    """The value with infinities as the largest finite value of their sign; NULL for NaN."""
    big = "CAST(1.7976931348623157E308 AS DOUBLE)"
    return f"CASE WHEN NOT isnan({expr}) THEN greatest(least({expr}, {big}), -{big}) END"


@dataclass
class Recipe:
    """How a model's features are derived from raw sensor columns."""

    sensors: list[str]
    stats: str | None = None  # None, "independent", "chained" or "chained_no_nonzero"
    stations: int = 0  # mean of the first n stations
    lines: bool = False  # per-line mean / std / missing / non-zero
    fill: str = "constant"  # "constant" or "median"
    fill_value: float = 0.0
    fill_infinite: bool = False
    medians: dict[str, float] = field(default_factory=dict)

    def to_json(self) -> dict:
        return dict(self.__dict__)

    @staticmethod
    def from_json(d: dict) -> "Recipe":
        return Recipe(**d)

    def features(self) -> list[str]:
        out = list(self.sensors)
        if self.stats == "independent":
            out += ["row_mean", "row_std", "row_min", "row_max", "row_range", "row_nonzero", "missing_count", "missing_ratio"]
        elif self.stats == "independent_basic":
            out += feat.ROW_STATS
        elif self.stats == "chained":
            out += feat.ROW_STATS
        elif self.stats == "chained_no_nonzero":
            out += feat.ROW_STATS[:5]
        if self.lines:
            for line, cols in feat.line_groups(self.sensors).items():
                if len(cols) > 1:
                    out += [f"{line}_mean", f"{line}_std", f"{line}_missing", f"{line}_nonzero"]
        if self.stations:
            out += [f"l{ln}_s{st}_mean" for (ln, st) in feat.station_groups(self.sensors, self.stations)]
        return out


def _unfilled(df: DataFrame, recipe: Recipe, keys: Sequence[str], absent: str = "NULL") -> DataFrame:
    """A recipe's sensors (absent ones as ``absent``) and statistics, missing cells as they are."""
    sensors = recipe.sensors
    out = df.selectExpr(*feat.align_steps(df.columns, sensors, keys, absent)[0])
    if recipe.stats:
        out = feat.apply_steps(out, feat.row_statistics_steps(sensors, [*keys, *sensors], recipe.stats))
    extra = []
    if recipe.lines:
        for line, cols in feat.line_groups(sensors).items():
            if len(cols) > 1:
                extra += rowstats.group_stats_sql(cols, line)
    if recipe.stations:
        extra += feat.station_means_steps(sensors, [], recipe.stations)[0]
    if extra:
        out = out.selectExpr("*", *extra)
    return out


def recipe_features(df: DataFrame, recipe: Recipe, keys: Sequence[str] = (ID_COL,), absent: str = "NULL") -> DataFrame:
    """Apply a recipe: align sensors (absent ones as ``absent``), add statistics, fill missing cells."""
    keys = [k for k in keys if k in df.columns]
    out, cols = _unfilled(df, recipe, keys, absent), recipe.features()
    if recipe.fill == "median":
        keep = (lambda c: finite_sql(q(c))) if recipe.fill_infinite else (lambda c: f"CASE WHEN NOT isnan({q(c)}) THEN {q(c)} END")
        filled = [f"coalesce({keep(c)}, {lit(float(recipe.medians.get(c, 0.0)))}) AS {q(c)}" for c in cols]
    else:
        # Learners reject infinities: they become the fill value, or the largest finite
        # value of their sign, which keeps their order for tree splits.
        base = (lambda c: finite_sql(q(c))) if recipe.fill_infinite else (lambda c: bounded_sql(q(c)))
        filled = [f"coalesce(CAST({base(c)} AS DOUBLE), {lit(float(recipe.fill_value))}) AS {q(c)}" for c in cols]
    return out.selectExpr(*[q(k) for k in keys], *filled)


def recipe_vectors(df: DataFrame, recipe: Recipe, keys: Sequence[str] = (ID_COL, LABEL_COL)) -> DataFrame:
    """``keys`` and ``features``: the numbers of ``recipe_features`` as one vector per row.

    All cells are filled by one array expression.  An expression for each of a thousand columns
    would become generated code too long for the JVM to compile.
    """
    cols = recipe.features()
    cells = "array(" + ", ".join(f"CAST({q(c)} AS DOUBLE)" for c in cols) + ")"
    if recipe.fill == "median":
        kept = finite_sql("x") if recipe.fill_infinite else "CASE WHEN NOT isnan(x) THEN x END"
        medians = ", ".join(lit(float(recipe.medians.get(c, 0.0))) for c in cols)
        filled = f"transform({cells}, (x, i) -> coalesce({kept}, array({medians})[i]))"
    else:
        kept = finite_sql("x") if recipe.fill_infinite else bounded_sql("x")
        filled = f"transform({cells}, x -> coalesce({kept}, {lit(float(recipe.fill_value))}))"
    rows = _unfilled(df, recipe, keys).selectExpr(*[q(k) for k in keys], f"{filled} AS x")
    return rows.select(*keys, array_to_vector("x").alias("features"))


def assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def weight_column(label: Column, positive_weight: float | None) -> Column:
    """Defective rows weighted ``positive_weight`` (1 if there are none to weight), good rows 1."""
    w = 1.0 if positive_weight is None else float(positive_weight)
    return F.when(label == 1, F.lit(w)).otherwise(F.lit(1.0))


def gbt(
    trees: int = 100,
    depth: int = 6,
    rate: float = 0.1,
    min_child: int = 1,
    subsample: float = 1.0,
    colsample: float = 1.0,
    seed: int = 42,
) -> GBTClassifier:
    """Boosted trees with logistic loss; XGBoost-style settings mapped to MLlib's."""
    return GBTClassifier(
        featuresCol="features",
        labelCol=LABEL_COL,
        weightCol="weight",
        lossType="logistic",
        maxIter=trees,
        maxDepth=depth,
        stepSize=rate,
        minInstancesPerNode=min_child,
        subsamplingRate=subsample,
        featureSubsetStrategy="all" if colsample >= 1.0 else str(colsample),
        seed=seed,
        cacheNodeIds=False,  # one shallow tree a round is cheaper to send than node ids are to store
        checkpointInterval=10,
    )


def forest(trees: int = 100, depth: int = 10, seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features",
        labelCol=LABEL_COL,
        weightCol="weight",
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="sqrt",
        seed=seed,
        cacheNodeIds=True,
    )


def learner(model_type: str, **params):
    if model_type == "gbt":
        return gbt(**params)
    if model_type == "random_forest":
        return forest(**params)
    raise ValueError(f"unknown model type {model_type!r}; expected one of {MODEL_TYPES}")


def assembled(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(id, response, features)``: each row's features as one vector."""
    return assembler(features).transform(df).select(ID_COL, LABEL_COL, "features")


def fit_partitions(rows: int, width: int) -> int:
    """Partitions for ``rows`` vectors of ``width`` numbers: the data's size decides, not the cluster's.

    A fit passes over the rows thousands of times, so up to ``SPREAD_OVER`` tasks share them as
    soon as each has ``LEAST_ROWS``.  Each task sends histograms for every tree node, which would
    outweigh fewer rows.
    """
    by_size = math.ceil(rows * width * 8 / PARTITION_BYTES)
    return max(1, by_size, min(SPREAD_OVER, math.ceil(rows / LEAST_ROWS)))


def training_rows(vectors: DataFrame, partitions: int) -> DataFrame:
    """One row per part, laid out for a fit's many passes.

    Row sampling depends on partitions and row order.  Both follow from the data alone, so equal
    data and seed give an equal model on any cluster.  One shuffle by id serves the removal of
    repeated rows and the fit.
    """
    return vectors.repartition(partitions, ID_COL).dropDuplicates([ID_COL]).sortWithinPartitions(ID_COL)


def fit(rows: DataFrame, features: Sequence[str], model, weight: Column) -> PipelineModel:
    """Fit on assembled rows; the result takes feature columns, so that it can score any table."""
    return PipelineModel(stages=[assembler(features), model.fit(rows.withColumn("weight", weight))])


def failure_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col)).getItem(1)


def first_trees(model, n: int):
    """The boosted model made of ``model``'s first ``n`` trees.

    MLlib seeds each boosting round from the round number and fits it to the
    residuals of the rounds before, so these trees are the ones a fresh fit
    with ``n`` rounds and the same settings would grow: early stopping can
    keep them instead of fitting again.  Accepts a fitted pipeline (the last
    stage is truncated) or a bare boosted-tree model.
    """
    from pyspark import SparkContext
    from pyspark.ml.wrapper import JavaParams

    if isinstance(model, PipelineModel):
        return PipelineModel(stages=[*model.stages[:-1], first_trees(model.stages[-1], n)])
    jm = model._java_obj
    if n >= jm.getNumTrees():
        return model
    sc = SparkContext._active_spark_context
    gw = sc._gateway
    trees, weights = jm.trees(), jm.treeWeights()
    arr = gw.new_array(sc._jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, n)
    w = gw.new_array(gw.jvm.double, n)
    for i in range(n):
        arr[i] = trees[i]
        w[i] = weights[i]
    fresh = sc._jvm.org.apache.spark.ml.classification.GBTClassificationModel(jm.uid(), arr, w, jm.numFeatures(), jm.numClasses())
    return JavaParams._from_java(fresh.copy(jm.extractParamMap()))
