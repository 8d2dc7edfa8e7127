"""Queries that run each corpus operator on a table in a folder, returning long values as digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.fingerprints import amend, fingerprint, likeness
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.ordering import with_neighbours
from tillhouse.llm.packing import tokenize_and_split, pack_pieces
from tillhouse.llm.page_differences import extract_main_text
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.repeats import cut_repeated_spans
from tillhouse.llm.resharding import document_size, reshard
from tillhouse.llm.runtime import select_texts, text_or_empty
from tillhouse.llm.sentence_pieces import encode_documents
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.tables import read_corpus_table, get_tokenizer_path
from tillhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tillhouse.session import new_folder_path

PACKING_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint before and after its last quarter is replaced.

    The replacement is the start of the next document by id, wrapping around to the first. The
    fingerprint is updated incrementally by deleting and inserting the changed paragraphs.
    """
    texts = select_texts(read_corpus_table(spark, data_dir, "documents"))
    keyed = texts.select(F.struct("doc_id", "text_key").alias("key"), "text")
    first_text = keyed.orderBy("key").limit(1).select("text").scalar()
    pairs = with_neighbours(keyed, keyed.select("key"), F.col("text"), [1]).select(
        "key.doc_id",
        "text",
        F.length("text").alias("n"),
        F.coalesce(F.col("neighbours")[0], first_text).alias("next_text"),
    )
    head = F.expr("left(text, int(n - n DIV 4))")
    tail = F.expr("right(text, int(n DIV 4))")
    new_tail = F.expr("left(next_text, int(n DIV 4))")
    partial_paragraph = F.substring_index(head, "\n", -1)
    fingerprinted = pairs.select(
        "doc_id",
        F.col("n").cast("long").alias("n_chars"),
        F.sha2(F.concat(head, new_tail), 256).alias("edited_sha256"),
        F.concat(partial_paragraph, tail).alias("deleted"),
        F.concat(partial_paragraph, new_tail).alias("inserted"),
        fingerprint("text").alias("own"),
        fingerprint("next_text").alias("next"),
    )
    return fingerprinted.withColumn(
        "edited", amend("own", "deleted", "inserted")
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.hex("own").alias("fingerprint"),
        F.hex("edited").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"),
        likeness("own", "next").alias("near_next"),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Reshard the table into shards of equal byte size and return each document's shard and slot."""
    layout = reshard(
        spark,
        f"{data_dir}/documents.parquet",
        num_shards,
        new_folder_path(spark, "shards"),
    )
    return layout.read(spark).select(
        "doc.doc_id",
        document_size("doc.text").alias("size"),
        F.crc32(text_or_empty("doc.text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text licence match and the licences declared in its lines."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "partner_ids",
        "n_shared_lines",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, perplexity and quality filter result."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_key"
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_documents(
        docs, get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir), round_trip=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 200-byte substrings and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return cut_repeated_spans(docs).select(
        "doc.doc_id",
        F.octet_length(text_or_empty("doc.text")).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set's labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest document id in its connected component."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the classifier on the labelled documents in `data_dir`, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def held_out() -> Column:
    """Return whether a document belongs to the 20% holdout set used to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
