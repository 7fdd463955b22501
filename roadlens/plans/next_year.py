"""One saved model with its category dictionaries, for scoring deliveries in later runs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.cleaning import drop_incomplete
from roadlens.operators.models import DEFAULT_SEED
from roadlens.plans.modelling import build_modelling_table, modelling_rows, rebalanced
from roadlens.plans.yearly import year_of
from roadlens.schemas import ACCIDENTS, AREA_CODES, FEATURES, LABEL, ROW_ID, TABLES
from roadlens.session import fresh_path
from roadlens.sources import read_table, read_tables


def train_severity_model(rows: DataFrame, path: str) -> PipelineModel:
    """Fit dictionaries, feature order and severity tree on modelling rows and save them as one model.

    The area codes' dictionaries number values by frequency, then by text; a value that training
    never saw gets the dictionary's size. There are some ten thousand areas, so MLlib can hold them.
    """
    columns = dict.fromkeys([*AREA_CODES, *FEATURES, LABEL])
    kept = rows.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    stages = [
        StringIndexer(inputCols=list(AREA_CODES), outputCols=list(AREA_CODES.values()), stringOrderType="frequencyDesc", handleInvalid="keep"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        DecisionTreeClassifier(labelCol=LABEL, impurity="entropy", maxDepth=5, seed=DEFAULT_SEED),
    ]
    model = Pipeline(stages=stages).fit(kept)
    model.save(path)
    kept.unpersist()
    return model


def score_delivery(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Category numbers and predicted severity of every joined row of a raw delivery.

    Needs only the saved model, not the training data. Each row is scored by itself.
    """
    rows = modelling_rows({name: drop_incomplete(tables[name]) for name in TABLES})
    return PipelineModel.load(path).transform(rows).select(*ROW_ID, *AREA_CODES.values(), "prediction")


def next_year_severity_scoring(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Train on all years but the last, save the model to the new folder ``path``, and score the last year with it."""
    path = path or fresh_path(spark, "severity_model")
    last = read_table(spark, data_dir, ACCIDENTS).agg(F.max(year_of())).first()[0]
    train_severity_model(rebalanced(build_modelling_table(spark, data_dir)).filter(year_of() < last), path)
    return score_delivery({name: df.filter(year_of() == last) for name, df in read_tables(spark, data_dir, TABLES).items()}, path)
