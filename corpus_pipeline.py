"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input data directory.
All stages but the last preserve the input columns, including any extra ones. See `tillhouse.llm`
for the handling of null ids, null or empty text, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import PACKING_TOKENIZER, train_toxicity_model
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.runtime import save_step, text_or_empty
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.tables import read_corpus_table, get_tokenizer_path
from tillhouse.llm.toxicity import drop_toxic


def filter_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `data_dir`. Keep empty texts."""
    return drop_toxic(docs, train_toxicity_model(spark, data_dir))


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and low-likelihood documents, including null and empty ones."""
    return drop_low_quality(docs)


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group, even if that row is duplicated."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicated 200-byte spans, drop documents left empty, and recompute `n_chars`."""
    return remove_repeats(docs).withColumn(
        "n_chars", F.length(text_or_empty()).cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences. Empty text yields only the EOS token."""
    packed_df = pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


PIPELINE_STAGES = [
    ("toxicity", filter_toxicity),
    ("quality", filter_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each stage on the documents in `data_dir`, writing its output to Parquet for the next."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = save_step(stage(spark, docs, data_dir))
    return docs
