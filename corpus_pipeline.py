"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes the documents that the stage before kept and returns documents
with the same columns; the last returns the index of the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.llm import decontamination, mixing, near_duplicates, quality, token_files
from salestar.plans.storage import new_table_path, write_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = quality.score_documents(docs, labels)
    return scored.filter(F.col("quality_score") >= quality.KEEP_SCORE).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near duplicates; rows without an id are kept."""
    classes = near_duplicates.duplicate_classes(docs)
    firsts = classes.filter("doc_id = class_id").groupBy("doc_id").count()
    once = docs.join(firsts.filter("count = 1"), "doc_id", "left_semi")
    repeated = docs.join(firsts.filter("count > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).unionByName(docs.filter("doc_id IS NULL")).select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_text(docs, benchmark)
    return docs.join(found.filter(decontamination.is_contaminated()), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample of the documents with balanced sources, languages and topics."""
    return mixing.mix_documents(docs).select(*docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents; returns their index."""
    return token_files.write_tokens(docs, new_table_path(spark, "token_shards"))


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark copies", drop_benchmark_copies),
    ("mixture", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_table_path(spark, name.replace(" ", "_")))
    return docs
