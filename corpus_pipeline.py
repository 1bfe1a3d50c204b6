"""From raw documents to a store of token ids, in five stages.

Each stage takes the documents that the one before kept, as a table read from
storage, and all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm.decontamination import remove_benchmark_spans
from marketlens.llm.languages import fit_languages, keep_known_languages
from marketlens.llm.mixing import mix_sources, tempered_weights
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.queries import tokenizer_file
from marketlens.llm.storage import stored
from marketlens.llm.token_store import read_token_store, write_token_store
from marketlens.session import work_root


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is found: those without text or letters."""
    return keep_known_languages(docs, fit_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    extra = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(stored(extra, "near-copies"), "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the documents that hold them."""
    clean = remove_benchmark_spans(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into an order in which every source keeps to its weight."""
    return mix_sources(docs, tempered_weights(docs)).orderBy("position").select(*docs.columns)


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the documents' token ids in the order of the table, and list what is stored."""
    # Files are numbered in the order of the table; as text, file 100000 would come before file 99999.
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("int")
    order = (file, F.col("_metadata.file_name"), F.col("_metadata.row_index")) if docs.inputFiles() else ("doc_id",)
    store = work_root(spark, "corpus")
    write_token_store(docs, store, tokenizer_file("word_bpe_49k.json"), end_id=2, order=order)
    return read_token_store(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("source mix", mix_by_weight),
    ("token store", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing what each returns for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
