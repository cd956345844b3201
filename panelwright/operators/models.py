"""Per-entity regression forests on Spark.

Rows are grouped by (entity[, fit]) and each group is fitted in a Python
worker with the NumPy kernel of :mod:`panelwright.operators.forest`; groups
travel over Arrow.  A group is one entity's training rows -- bounded by the
number of periods -- so it always fits a task, and the work spreads over as
many tasks as there are groups.

Outputs are DataFrames:

* the **model table** -- one row per (group, tree) with the tree's nodes as
  arrays (``feature`` is -1 at leaves; ``gain`` is each split's weighted
  squared-error decrease) -- which can be written, read back and scored;
* **predictions** ``(keys..., period, actual, prediction)``;
* **importances**, computed from the model table with native aggregates.

Inside a group rows are sorted by period before fitting, and every tree's
bootstrap draw comes from the fixed seed, so results never depend on how
Spark ordered or partitioned the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwright.operators import forest as kernel

from panelwright.shipping import ship_by_value

ship_by_value(__name__)

N_TREES = 300
SEED = 42
#: Forests over more rows than this grow one by one; their size alone keeps a core busy.
ROWS_TOGETHER = 1000

_NODE_FIELDS = [
    T.StructField("tree", T.IntegerType()),
    T.StructField("feature", T.ArrayType(T.IntegerType())),
    T.StructField("threshold", T.ArrayType(T.DoubleType())),
    T.StructField("left", T.ArrayType(T.IntegerType())),
    T.StructField("right", T.ArrayType(T.IntegerType())),
    T.StructField("value", T.ArrayType(T.DoubleType())),
    T.StructField("gain", T.ArrayType(T.DoubleType())),
]


#: What a prediction needs of the nodes; split gains only serve the importances.
_SCORING = ["feature", "threshold", "left", "right", "value"]


def _spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows by the group keys into a fixed number of tasks.

    Fitting is CPU-bound while the shuffled bytes are tiny, so adaptive
    execution would otherwise coalesce all groups into one or two tasks.  An
    explicit partition count keeps every core busy; the grouped operator
    then reuses this partitioning without another shuffle.  The count differs
    from the session's own: rows that an earlier step dealt by the same keys
    into as many partitions would stay there, and be coalesced after all.
    """
    spark = df.sparkSession
    n = max(int(spark.sparkContext.defaultParallelism) * 4, int(spark.conf.get("spark.sql.shuffle.partitions")) + 1)
    return df.repartition(n, *keys)


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def _numbers(table: pa.Table, column: str) -> np.ndarray:
    return table[column].to_numpy().astype(np.float64)


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(table.num_rows, -1) if table.num_rows else np.zeros((0, 0))


def _by(table: pa.Table, column: str) -> pa.Table:
    """The rows in the order of a number column; equal ones keep their order."""
    return table.take(pa.array(np.argsort(table[column].to_numpy(), kind="stable")))


def _parts(table: pa.Table, key: str) -> list[pa.Table]:
    """The rows of each value of a column, nulls together."""
    codes = table[key].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    return [table.filter(pa.array(codes == code)) for code in np.unique(codes)]


def _scored(rows: pa.Table, names: Sequence[str], prediction: np.ndarray) -> pa.Table:
    """The columns ``names`` of ``rows`` with ``actual`` and ``prediction``; not-a-number becomes null."""
    out = rows.select(list(names)).append_column("actual", pa.array(_numbers(rows, "label"), from_pandas=True))
    return out.append_column("prediction", pa.array(prediction, pa.float64(), from_pandas=True))


def fit_models(
    train: DataFrame,
    keys: Sequence[str] = ("entity",),
    n_trees: int = N_TREES,
    seed: int = SEED,
    period: str = "period",
) -> DataFrame:
    """Fit one forest per group of training rows (``features`` array, ``label``).

    Returns the model table: ``keys..., tree, feature, threshold, left, right, value, gain``.
    """
    keys = list(keys)
    schema = T.StructType([*_key_fields(train, keys), *_NODE_FIELDS])

    def fit_group(rows: pa.Table) -> pa.Table:
        rows = _by(rows, period)
        f = kernel.fit_forest(_matrix(rows), _numbers(rows, "label"), n_trees, seed)
        out = rows.select(keys).take(pa.array(np.zeros(f.n_trees, np.int64)))
        out = out.append_column("tree", pa.array(np.arange(f.n_trees, dtype=np.int32)))
        for field in _NODE_FIELDS[1:]:
            kind = pa.int32() if field.dataType.elementType == T.IntegerType() else pa.float64()
            nodes = pa.array(getattr(f, field.name), kind, from_pandas=True)
            out = out.append_column(field.name, pa.ListArray.from_arrays(pa.array(f.tree_offsets, pa.int32()), nodes))
        return out

    cols = [*keys, period, "features", "label"]
    return _spread(train.select(*cols), keys).groupBy(*keys).applyInArrow(fit_group, schema)


def _forest_from_rows(models: pa.Table) -> kernel.Forest:
    models = _by(models, "tree")
    nodes = {name: models[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in _SCORING}
    sizes = pc.list_value_length(models["value"]).to_numpy()
    return kernel.Forest(np.concatenate(([0], np.cumsum(sizes))), **nodes, gain=np.zeros(len(nodes["value"])))


def predict_with_models(
    models: DataFrame,
    rows: DataFrame,
    keys: Sequence[str] = ("entity",),
    period: str = "period",
) -> DataFrame:
    """Score ``rows`` (``features``, ``label``) with their group's forest.

    Models and rows are co-grouped by the keys, so each task receives one
    group's trees and rows together.  Output: ``keys..., period, actual, prediction``.
    """
    keys = list(keys)
    schema = T.StructType([*_key_fields(rows, keys), rows.schema[period],
                           T.StructField("actual", T.DoubleType()), T.StructField("prediction", T.DoubleType())])

    def score(m: pa.Table, r: pa.Table) -> pa.Table:
        found = kernel.predict(_forest_from_rows(m), _matrix(r)) if m.num_rows and r.num_rows else np.full(r.num_rows, np.nan)
        return _scored(r, [*keys, period], found)

    m = _spread(models.select(*keys, "tree", *_SCORING), keys).groupBy(*keys)
    r = _spread(rows.select(*keys, period, "features", "label"), keys).groupBy(*keys)
    return m.cogroup(r).applyInArrow(score, schema)


def fit_and_predict(
    rows: DataFrame,
    keys: Sequence[str] = ("entity", "fold"),
    n_trees: int = N_TREES,
    seed: int = SEED,
    period: str = "period",
    role: str = "role",
) -> DataFrame:
    """Fit on each group's 'train' rows and score its 'test' rows in one pass.

    Used for cross-validation, where the fold models are not kept.  Groups that share
    the first key, such as an entity's folds, meet in one task and grow their forests together.
    Output: ``keys..., period, actual, prediction, n_train`` for the test rows.
    """
    keys = list(keys)
    schema = T.StructType([*_key_fields(rows, keys), rows.schema[period],
                           T.StructField("actual", T.DoubleType()), T.StructField("prediction", T.DoubleType()),
                           T.StructField("n_train", T.IntegerType())])

    def run(rows: pa.Table) -> pa.Table:
        groups = [_by(rows, period)]
        for key in keys[1:]:
            groups = [part for group in groups for part in _parts(group, key)]
        halves = [[group.filter(pc.equal(group[role], part)) for part in ("train", "test")] for group in groups]
        fits = [(_matrix(train), _numbers(train, "label")) for train, test in halves if train.num_rows and test.num_rows]
        together = [fits] if rows.num_rows <= ROWS_TOGETHER else [[fit] for fit in fits]
        forests = (forest for part in together if part for forest in kernel.fit_forests(part, n_trees, seed))
        out = []
        for train, test in halves:
            scored = train.num_rows and test.num_rows
            found = kernel.predict(next(forests), _matrix(test)) if scored else np.full(test.num_rows, np.nan)
            n_train = pa.array(np.full(test.num_rows, train.num_rows, np.int32))
            out.append(_scored(test, [*keys, period], found).append_column("n_train", n_train))
        return pa.concat_tables(out)

    return _spread(rows.select(*keys, period, role, "features", "label"), keys[:1]).groupBy(keys[0]).applyInArrow(run, schema)


def feature_importances(models: DataFrame, feature_names: Sequence[str], keys: Sequence[str] = ("entity",)) -> DataFrame:
    """Each feature's share of the squared-error reduction of its group's forest.

    Per tree the split gains of a feature are summed and divided by the tree's
    total; those shares are averaged over all trees (a tree without splits
    adds zeros) and normalised again.  All zero when no tree splits.
    Output: ``keys..., feature, feature_index, importance``.
    """
    keys = list(keys)
    nodes = models.select(*keys, "tree", F.explode(F.arrays_zip("feature", "gain")).alias("n")).where(
        F.col("n.feature") >= 0
    )
    per_tree = nodes.groupBy(*keys, "tree", F.col("n.feature").alias("feature_index")).agg(F.sum("n.gain").alias("g"))
    per_tree = per_tree.withColumn("share", F.col("g") / F.sum("g").over(Window.partitionBy(*keys, "tree")))
    n_trees = models.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_trees"))
    summed = per_tree.groupBy(*keys, "feature_index").agg(F.sum(F.coalesce(F.col("share"), F.lit(0.0))).alias("s"))
    names = F.array(*[F.struct(F.lit(i).alias("feature_index"), F.lit(n).alias("feature")) for i, n in enumerate(feature_names)])
    grid = n_trees.select(*keys, "n_trees", F.explode(names).alias("f")).select(*keys, "n_trees", "f.feature_index", "f.feature")
    avg = grid.join(summed, [*keys, "feature_index"], "left").withColumn(
        "avg", F.coalesce(F.col("s"), F.lit(0.0)) / F.col("n_trees")
    )
    tot = F.sum("avg").over(Window.partitionBy(*keys))
    return avg.select(
        *keys, "feature", F.col("feature_index").cast("int"),
        F.when(tot > 0, F.col("avg") / tot).otherwise(F.lit(0.0)).alias("importance"),
    )


def rank_importances(importances: DataFrame, keys: Sequence[str] = ("entity",)) -> DataFrame:
    """1-based rank by falling importance; equal importances put the higher feature index first."""
    w = Window.partitionBy(*keys).orderBy(F.col("importance").desc(), F.col("feature_index").desc())
    return importances.withColumn("rank", F.row_number().over(w).cast("int"))
