"""Schemas and reader for the corpus tables, each stored as `<base_dir>/<name>.parquet`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.runtime import prepare_session

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return (
        prepare_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{base_dir}/{name}.parquet")
    )


def get_tokenizer_path(name: str, base_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `base_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(base_dir or os.environ["TOKENIZER_DIR"], name)
