"""Category dictionaries fitted on the training rows and applied to the test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.categories import decode, dictionary_sizes, encode, fit_frequency_index
from roadlens.plans.modelling import build_modelling_table, rebalanced, split, train_test
from roadlens.schemas import AREA_CODES, KEY, ROW_ID

#: The text columns of the modelling table and the names of their category numbers.
CATEGORY_INDEXES = {KEY: "Id_num", **AREA_CODES}


def index_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency dictionaries of the two area-code columns over T (LAH_num, LoAL_num)."""
    train, _ = train_test(spark, data_dir)
    return fit_frequency_index(train, AREA_CODES)


def index_accident_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of the accident key itself over T: a very large category domain."""
    train, _ = train_test(spark, data_dir)
    dictionary = fit_frequency_index(train, {KEY: "Id_num"})
    return dictionary.select(F.col("value").alias(KEY), F.col("idx").alias("Id_num"), "row_count")


def encode_parts(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add the category numbers of all text columns to training and test rows.

    ``parts`` has a ``part`` column ('train' or 'test'). The dictionaries are fitted on the
    training rows and applied to both parts, so equal text has equal numbers everywhere; a
    value that no training row has gets the dictionary's size. Returns the encoded rows, text
    included, and the dictionaries. :func:`without_text` drops the text columns.
    """
    dictionary = fit_frequency_index(parts.filter(F.col("part") == "train"), CATEGORY_INDEXES)
    sizes = dictionary_sizes(dictionary)
    for column, name in CATEGORY_INDEXES.items():
        parts = encode(parts, dictionary, column, name, index_name=name, size=sizes.get(name, 0))
    return parts, dictionary


def without_text(encoded: DataFrame) -> DataFrame:
    """Encoded rows without the text columns that their category numbers stand for."""
    return encoded.drop(*CATEGORY_INDEXES)


def encoded_train_test_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category numbers of every training and test row."""
    encoded, _ = encode_parts(split(rebalanced(build_modelling_table(spark, data_dir))))
    return encoded.select(*ROW_ID, "part", *CATEGORY_INDEXES.values())


def decode_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """E's small-area codes encoded with T's dictionary and decoded back ('__unknown' if unseen)."""
    train, test = train_test(spark, data_dir)
    dictionary = fit_frequency_index(train, AREA_CODES)
    column = "LSOA_of_Accident_Location"
    encoded = encode(test.select(*ROW_ID, column), dictionary, column, "LoAL_num", index_name="LoAL_num")
    decoded = decode(encoded, dictionary, "LoAL_num", "originalCategory", index_name="LoAL_num")
    return decoded.select(*ROW_ID, column, "LoAL_num", "originalCategory")
