"""Each operator applied to whole tables, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketlens.llm.chat import rotate_perspectives
from marketlens.llm.decontamination import benchmark_spans
from marketlens.llm.exact_duplicates import exact_duplicates
from marketlens.llm.filter_audit import audit_filters, failures
from marketlens.llm.languages import fit_languages, identify_languages
from marketlens.llm.license_texts import LICENSE_NOTICES
from marketlens.llm.licenses import find_licenses
from marketlens.llm.markov import score_texts
from marketlens.llm.mixing import mix_sources, tempered_weights
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.personal_data import PLAIN_KINDS, find_personal_data
from marketlens.llm.resampling import resample
from marketlens.llm.token_store import read_token_store, write_token_store
from marketlens.llm.word_pieces import count_word_pieces
from marketlens.session import work_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A lasting split of documents into folds by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices quoted in documents."""
    return find_licenses(_table(spark, folder, "documents"), LICENSE_NOTICES)


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each participant as the assistant."""
    return rotate_perspectives(_table(spark, folder, "conversations"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Store every document's token ids and read them back: place, length and checksum of each."""
    store = work_root(spark, "token-store")
    write_token_store(_table(spark, folder, "documents"), store, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_store(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays of each group of documents with the same text."""
    return exact_duplicates(_table(spark, folder, "documents"))


def sequence_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance under a language model learned from nine tenths of them."""
    docs = _table(spark, folder, "documents").withColumn("learn", _fold(10) != 0)
    columns = ("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
    return score_texts(docs).select(*columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the labels of three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(4) == 2
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = benchmark_spans(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many word pieces each document takes."""
    return count_word_pieces(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their places, so that sources keep to weights by the square root of their size."""
    docs = _table(spark, folder, "documents")
    return mix_sources(docs, tempered_weights(docs))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word sequences."""
    return near_duplicates(_table(spark, folder, "documents"), n=3, threshold="0.9")


def target_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the longer documents, drawn by how much their words are like those of the benchmark."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), longest=1)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data, with numbers and a checksum of what its form alone gives away."""
    found = find_personal_data(_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s["kind"].isin(*PLAIN_KINDS))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, PLAIN_KINDS), F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    failed = failures(_table(spark, folder, "documents").select("doc_id", "text", "lang")).join(labels, "doc_id", "left")
    return audit_filters(failed, F.col("lang"), losses={"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})
