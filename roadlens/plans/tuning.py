"""Choosing a model's settings by cross-validation over accidents."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import keyed_uniform
from roadlens.operators import models as ml
from roadlens.operators.evaluation import confusion_counts
from roadlens.plans.learning import assembled_parts
from roadlens.plans.modelling import SEED
from roadlens.schemas import KEY, LABEL

IMPURITIES, DEPTHS, FOLDS = ("entropy", "gini"), (3, 5, 8, 10), 5
RESULT = "impurity string, max_depth int, tp long, tn long, fp long, fn long, f_one_score double, chosen boolean"


def choose_tree_settings(
    train: DataFrame, folds: int = FOLDS, seed: int = SEED, at_once: int = 4
) -> tuple[DataFrame, DecisionTreeClassificationModel | None]:
    """Compare decision trees by impurity and depth, and fit the best setting on all rows.

    ``train`` has the accident key, the label and a ``features`` vector. All rows of an accident
    are in one fold, so no tree is judged on accidents it learned from. Each tree is fitted on
    the other folds and counted on its own; only four counts per tree reach the driver.
    ``at_once`` fits share the cluster. Returns one row per setting (the chosen one has the
    largest F1 score; ties go to the smaller depth, then to entropy) and the model, which is
    None without training rows. A fold whose complement is empty adds nothing.
    """
    fold = F.floor(folds * keyed_uniform("fold", seed, KEY)).cast("int")
    rows = train.select(LABEL, "features", fold.alias("fold")).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = dict(rows.groupBy("fold").count().collect())

    def counts(task: tuple[str, int, int]) -> tuple[int, ...]:
        impurity, depth, held_out = task
        model = ml.fit_decision_tree(rows.filter(F.col("fold") != held_out), impurity=impurity, max_depth=depth)
        return tuple(confusion_counts(ml.score(model, rows.filter(F.col("fold") == held_out), [LABEL])).first())

    settings = list(product(IMPURITIES, DEPTHS))
    usable = [held_out for held_out in sizes if sum(sizes.values()) > sizes[held_out]]
    tasks = [(*setting, held_out) for setting in settings for held_out in usable]
    totals = {setting: [0, 0, 0, 0] for setting in settings}
    with ThreadPoolExecutor(at_once) as pool:
        for (impurity, depth, _), found in zip(tasks, pool.map(counts, tasks)):
            totals[impurity, depth] = [a + b for a, b in zip(totals[impurity, depth], found)]

    def f_one(setting: tuple[str, int]) -> float | None:
        tp, _, fp, fn = totals[setting]
        return 2 * tp / (2 * tp + fp + fn) if tp + fp + fn else None

    best = min(settings, key=lambda s: (-(f_one(s) or 0.0), s[1], s[0]))
    report = [(*setting, *totals[setting], f_one(setting), setting == best) for setting in settings]
    model = ml.fit_decision_tree(rows, impurity=best[0], max_depth=best[1]) if sizes else None
    rows.unpersist()
    return train.sparkSession.createDataFrame(report, RESULT), model


def tree_settings_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and F1 score of eight tree settings over the training accidents."""
    return choose_tree_settings(assembled_parts(spark, data_dir)[0])[0]
