"""The bagged-tree kernel and the per-entity forests fitted on Spark."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelwright.operators import forest, models


def data(seed: int, n: int = 40, f: int = 3):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, f))
    y = 2.0 * X[:, 0] - X[:, 1] ** 2 + rng.normal(scale=0.1, size=n)
    return X, y


def test_single_unbootstrapped_tree_interpolates_training_rows():
    X, y = data(1)
    f = forest.fit_forest(X, y, n_trees=1, bootstrap=False)
    assert np.allclose(forest.predict(f, X), y)


def test_same_seed_same_forest_other_seed_differs():
    X, y = data(2)
    a = forest.predict(forest.fit_forest(X, y, 20, seed=7), X)
    b = forest.predict(forest.fit_forest(X, y, 20, seed=7), X)
    c = forest.predict(forest.fit_forest(X, y, 20, seed=8), X)
    assert np.array_equal(a, b)
    assert not np.array_equal(a, c)


def test_constant_label_gives_a_single_leaf():
    X, _ = data(3)
    f = forest.fit_forest(X, np.full(len(X), 4.5), 5)
    assert np.all(f.feature == -1)
    assert np.allclose(forest.predict(f, X), 4.5)
    assert np.all(forest.importances(f, X.shape[1]) == 0)


def test_importances_favour_the_informative_feature():
    rng = np.random.default_rng(4)
    X = rng.normal(size=(80, 4))
    y = 3.0 * X[:, 2] + rng.normal(scale=0.01, size=80)
    imp = forest.importances(forest.fit_forest(X, y, 30), 4)
    assert np.isclose(imp.sum(), 1.0)
    assert np.all(imp >= 0)
    assert imp.argmax() == 2


def test_predictions_lie_within_label_range():
    X, y = data(5)
    p = forest.predict(forest.fit_forest(X, y, 25), np.random.default_rng(0).normal(size=(50, 3)) * 10)
    assert p.min() >= y.min() - 1e-12 and p.max() <= y.max() + 1e-12


def per_entity_rows(spark):
    rows = []
    for e, seed in (("A", 10), ("B", 11), ("C", 12)):
        X, y = data(seed, n=25)
        for i in range(len(y)):
            rows.append((e, 2000 + i, [float(v) for v in X[i]], float(y[i]), "train" if i < 20 else "test"))
    return rows, spark.createDataFrame(rows, "entity string, period int, features array<double>, label double, role string")


def test_spark_fit_and_predict_equals_kernel(spark, scratch):
    rows, df = per_entity_rows(spark)
    # Shuffle the input rows: each group is sorted by period before fitting.
    train = df.where("role = 'train'").repartition(5).orderBy("label")
    test = df.where("role = 'test'")
    model_table = models.fit_models(train, n_trees=15)
    path = os.path.join(scratch, "model_table")
    model_table.write.parquet(path)
    got = {(r.entity, r.period): r.prediction for r in models.predict_with_models(spark.read.parquet(path), test).collect()}
    for e in ("A", "B", "C"):
        tr = sorted((r for r in rows if r[0] == e and r[4] == "train"), key=lambda r: r[1])
        te = sorted((r for r in rows if r[0] == e and r[4] == "test"), key=lambda r: r[1])
        f = forest.fit_forest(np.array([r[2] for r in tr]), np.array([r[3] for r in tr]), 15, models.SEED)
        want = forest.predict(f, np.array([r[2] for r in te]))
        assert [got[(e, r[1])] for r in te] == pytest.approx(list(want), rel=1e-12, abs=1e-12)


def test_fits_are_spread_over_tasks_although_rows_already_lie_by_entity(spark):
    _, df = per_entity_rows(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    # As many partitions as a fit asks for at least, so that both ways to deal the rows could be taken for the same.
    spark.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism * 4))
    try:
        counted = df.where("role = 'train'").withColumn("n", F.count("*").over(Window.partitionBy("entity"))).where("n > 1")
        fitted = models.fit_models(counted, n_trees=2).select("entity", F.spark_partition_id().alias("task")).distinct().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len({r.task for r in fitted}) > 1


def test_predictions_need_no_split_gains(spark):
    _, df = per_entity_rows(spark)
    fitted, test = models.fit_models(df.where("role = 'train'"), n_trees=5), df.where("role = 'test'")
    found = [sorted(models.predict_with_models(m, test).collect()) for m in (fitted, fitted.drop("gain"))]
    assert found[0] == found[1] and len(found[0]) == 15


def test_fit_and_predict_in_one_pass_equals_two_steps(spark):
    _, df = per_entity_rows(spark)
    one = {(r.entity, r.period): r.prediction for r in models.fit_and_predict(df, keys=["entity"], n_trees=10).collect()}
    two = {
        (r.entity, r.period): r.prediction
        for r in models.predict_with_models(models.fit_models(df.where("role = 'train'"), n_trees=10), df.where("role = 'test'")).collect()
    }
    assert one.keys() == two.keys()
    assert all(one[k] == pytest.approx(two[k], rel=1e-12) for k in one)


def test_importance_table_sums_to_one_per_entity(spark):
    _, df = per_entity_rows(spark)
    imp = models.feature_importances(models.fit_models(df.where("role = 'train'"), n_trees=10), ["x0", "x1", "x2"])
    sums = {r[0]: r[1] for r in imp.groupBy("entity").sum("importance").collect()}
    assert sums.keys() == {"A", "B", "C"}
    assert all(v == pytest.approx(1.0) for v in sums.values())


def test_equal_features_share_the_importance():
    X, y = data(6, n=30, f=2)
    both = forest.importances(forest.fit_forest(np.column_stack([X[:, 0], X[:, 0], X[:, 1]]), y, 200), 3)
    assert abs(both[0] - both[1]) < 0.15 * (both[0] + both[1])


def test_adding_a_constant_to_the_labels_shifts_the_predictions():
    X, y = data(7)
    low = forest.predict(forest.fit_forest(X, y, 30), X)
    high = forest.predict(forest.fit_forest(X, y + 10_000, 30), X)
    assert np.allclose(high - low, 10_000, atol=1e-6)


def test_samples_are_sorted_once_however_deep_the_trees(monkeypatch):
    sort, calls = np.argsort, []
    monkeypatch.setattr(forest.np, "argsort", lambda *args, **kw: calls.append(1) or sort(*args, **kw))
    counts = []
    for n in (4, 150):
        calls.clear()
        forest.fit_forest(*data(8, n), 10)
        counts.append(len(calls))
    assert counts[0] == counts[1]


def test_masked_values_come_flat_and_in_order():
    values = np.arange(12).reshape(3, 4)
    mask = values % 3 == 1
    assert np.array_equal(forest._where(values, mask), values[mask])


def test_no_split_beside_a_missing_value():
    X = np.array([[1.0], [2.0], [np.nan]])
    f = forest.fit_forest(X, np.array([0.0, 0.0, 1.0]), 1, bootstrap=False)
    assert forest.predict(f, X) == pytest.approx([0.0, 0.5, 0.5])


def test_forests_grown_together_equal_those_grown_alone():
    rng = np.random.default_rng(9)
    many = [data(n, n, 4) for n in (1, 2, 3, 7, 19, 30)]
    many += [(rng.integers(0, 3, (n, 4)).astype(float), rng.integers(0, 4, n).astype(float)) for n in (2, 8, 25)]
    for (X, y), found in zip(many, forest.fit_forests(many, 40), strict=True):
        alone = forest.fit_forest(X, y, 40)
        for name in ("tree_offsets", "feature", "threshold", "left", "right"):
            assert np.array_equal(getattr(found, name), getattr(alone, name))
        assert np.allclose(found.value, alone.value, rtol=1e-12) and np.allclose(found.gain, alone.gain)


def test_numbers_for_ties_are_the_same_whether_kept_or_drawn_anew(monkeypatch):
    X, y = np.random.default_rng(10).integers(0, 3, (30, 3)).astype(float), data(10, 30)[1]
    kept = forest.fit_forest(X, y, 30)
    monkeypatch.setattr(forest, "KEPT_NUMBERS", 100)
    assert np.array_equal(forest.fit_forest(X, y, 30).threshold, kept.threshold)


@pytest.mark.parametrize("limit", [models.ROWS_TOGETHER, 10])
def test_folds_of_an_entity_meet_in_one_task_and_keep_their_own_forests(spark, monkeypatch, limit):
    monkeypatch.setattr(models, "ROWS_TOGETHER", limit)
    rows, _ = per_entity_rows(spark)
    folds = [(*r[:4], "train" if i % 25 < 10 + 5 * (fold or 0) else "test", fold) for fold in (None, 1) for i, r in enumerate(rows)]
    df = spark.createDataFrame(folds, "entity string, period int, features array<double>, label double, role string, fold int")
    found = models.fit_and_predict(df, ("entity", "fold"), 10).withColumn("task", F.spark_partition_id()).collect()
    assert len({(r.entity, r.task) for r in found}) == 3
    for entity, fold in {(r.entity, r.fold) for r in found}:
        own = [r for r in folds if r[0] == entity and r[5] == fold]
        train, test = ([r for r in own if r[4] == part] for part in ("train", "test"))
        fitted = forest.fit_forest(np.array([r[2] for r in train]), np.array([r[3] for r in train]), 10, models.SEED)
        got = {r.period: (r.prediction, r.n_train) for r in found if (r.entity, r.fold) == (entity, fold)}
        assert [got[r[1]][0] for r in test] == pytest.approx(list(forest.predict(fitted, np.array([r[2] for r in test]))))
        assert len(got) == len(test) and {n for _, n in got.values()} == {len(train)}
