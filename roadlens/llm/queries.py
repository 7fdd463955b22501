"""The operators applied to the tables of a data folder, with production settings.

Each function reads whole tables and returns a digest of the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (
    clustering, collocations, decontamination, edit_fingerprints, licences, packing, page_text, pseudonyms, quality_model, quality_rules, simhash, token_store, urls,
)
from roadlens.llm.encoding import read_model
from roadlens.session import fresh_path

#: Texts scored at least this are good.
GOOD_SCORE = 0.7
END_ID = 2
#: Hosts and paths that are decided by hand.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Used where ``spark.roadlens.pseudonymKey`` isn't set. Set a secret key for real data.
EXAMPLE_KEY = "example key"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_tokenizer(name: str) -> str:
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], name))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the pseudonyms, from the session's settings."""
    return spark.conf.get("spark.roadlens.pseudonymKey", EXAMPLE_KEY)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by format-preserving pseudonyms."""
    return pseudonyms.with_pseudonyms(read_table(spark, folder, "documents"), pseudonym_key(spark))


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(~held_out("doc_id"))
    model = quality_model.fit_on(docs, labels)
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_model.score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from a token store."""
    path = fresh_path(spark, "tokens")
    token_store.write_tokens(read_table(spark, folder, "documents"), path, read_tokenizer("byte_bpe_50k.json"), END_ID)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document, with its place in a training sequence of up to 4096 ids."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), read_tokenizer("word_bpe_49k.json"), END_ID)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return page_text.main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address, by rule or by a model trained on hosts with telling names."""
    pages = read_table(spark, folder, "pages")
    url = F.col("url")
    labelled = pages.select("url", urls.url_host(url).alias("host"), urls.url_path(url).alias("path"))
    model = urls.fit(labelled.withColumn("bad", urls.has_unwanted_word(F.col("host"))))
    return urls.judge_urls(pages, URL_RULES, model)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and of how many items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.with_passages(docs, read_table(spark, folder, "benchmark"), "found")
    return found.select("doc_id", "found.*").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    rules = quality_rules.order_rules(quality_rules.sample_texts(docs))
    return docs.select("doc_id", quality_rules.judge(F.col("text"), rules).alias("judged")).select("doc_id", "judged.*")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document."""
    return licences.scan_licences(read_table(spark, folder, "documents"), licences.licence_templates(spark))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every 64-dimensional embedding after ten rounds of k-means with eight centroids."""
    return clustering.cluster_vectors(read_table(spark, folder, "embeddings"), dimensions=64, clusters=8, rounds=10, seed=3)


def edited_document_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return edit_fingerprints.compare_with_next(read_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language, of phrases that occur at least 100 times."""
    best = collocations.best_collocations(read_table(spark, folder, "documents"), top=2000, min_count=100)
    return best.withColumnRenamed("language", "lang")
