"""Detect licenses by hashing their normalized text, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import license_texts as known
from tillhouse.llm.runtime import select_texts

# Match copyright notices, but not wrapped sentences that happen to start with "copyright".
COPYRIGHT_MARKER = r"(?:copyright\h*+:?\h*+(?:\(c\)|©|\d|[\[<{]y)|©|\(c\)\h*+\d)"
COPYRIGHT_LINE = rf"\n[^\p{{L}}\p{{N}}\n©(]*+{COPYRIGHT_MARKER}.*"
# List markers must start a paragraph or clause, so "section 7." keeps its number even if wrapped.
ITEM_GAP = r"(?:(?<!\n)|[^\p{L}\p{N}\n]*+\n)[^\p{L}\p{N}(]{0,200}+(?<=\s)"
LIST_MARKER = rf"[.:;\n]({ITEM_GAP})\(?(?:\d\d?|[a-z]|[ivx]{{2,4}})(?=[.)]\s)"
# Match any run of punctuation and spaces except a single space, which needs no replacement.
PUNCTUATION = r" ?[^\p{L}\p{N}\n ][^\p{L}\p{N}\n]*+|  [^\p{L}\p{N}\n]*+"
RIGHTS_RESERVED = "all rights reserved"


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each document's full text and individual lines against known license texts.

    Returns `doc_id`, `digest` (hex SHA-256 of the normalized text), `license` (the full-text match,
    or null) and `notices` (the sorted licenses matched by individual lines). Matching is exact
    after normalization: changing a single word makes it a different license.

    `catalog` has `license` and `text` columns, as returned by `read_catalog`; if omitted,
    `standard_digests` is used. When licenses share the same text, the first by name is reported.
    Null or empty text never matches, and rows are deduplicated on ID and text.
    """
    if catalog is None:
        digests = F.broadcast(standard_digests(docs.sparkSession))
    else:
        digests = catalog_digests(catalog)
    # Prepend the full text so that it is at position 0.
    candidates = F.array_prepend("lines", _join_lines(F.col("lines")))
    matches = (
        select_texts(docs)
        .select("doc_id", "text_key", normalize_lines(F.col("text")).alias("lines"))
        .select(
            "doc_id",
            "text_key",
            F.posexplode_outer(candidates).alias("position", "wording"),
        )
        .withColumn("digest", F.sha2("wording", 256))
        .join(digests, "digest", "left")
        .filter("position = 0 OR license IS NOT NULL")
    )
    doc_licenses = matches.groupBy("doc_id", "text_key").agg(
        F.expr("max(digest) FILTER (WHERE position = 0) AS digest"),
        F.expr("max(license) FILTER (WHERE position = 0) AS license"),
        F.expr(
            "sort_array(collect_set(license) FILTER (WHERE position > 0)) AS notices"
        ),
    )
    return doc_licenses.drop("text_key")


def normalize_lines(text: Column) -> Column:
    """Split text into lowercase lines with canonical spelling.

    Copyright notices, list markers and punctuation are removed.
    """
    text = F.regexp_replace(
        F.concat(F.lit("\n\n"), F.lower(text)), COPYRIGHT_LINE, "\n"
    )
    text = F.regexp_replace(text, LIST_MARKER, "$1")
    text = F.regexp_replace(
        F.replace(text, F.lit(" & "), F.lit(" and ")), PUNCTUATION, " "
    )
    for variant, canonical in known.EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.array_remove(
        F.transform(F.split(text, "\n"), lambda line: F.trim(line)), ""
    )


def read_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Read a directory of license files, such as SPDX's, named `<license>.txt` or `<license>`."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    files = spark.read.text(catalog_dir, wholetext=True)
    return files.select(license_id.alias("license"), F.col("value").alias("text"))


def standard_digests(spark: SparkSession) -> DataFrame:
    """Return `digest` and `license` for the standard catalog and the precomputed long licenses."""
    digests, license_ids = (
        F.lit(list(values))
        for values in (known.LICENSE_DIGESTS.values(), known.LICENSE_DIGESTS)
    )
    entries = F.explode(F.map_from_arrays(digests, license_ids)).alias(
        "digest", "license"
    )
    return catalog_digests(standard_catalog(spark)).union(
        spark.sql("SELECT 1").select(entries)
    )


def standard_catalog(spark: SparkSession) -> DataFrame:
    """Build a catalog of common licenses, titled and untitled, and a few thousand one-line notices."""

    def explode_literals(values: list[str]) -> Column:
        return F.explode(F.lit(values))

    alias_pairs = [
        [spdx_id, name]
        for spdx_id, aliases in known.LICENSE_NAMES.items()
        for name in (spdx_id, f"{spdx_id} License", *aliases)
    ]
    aliases_df = spark.sql(
        "SELECT explode(:names) AS pair", {"names": F.lit(alias_pairs)}
    ).selectExpr("pair[0] AS license", "pair[1] AS name")
    notices = (
        aliases_df.withColumn("subject", explode_literals(known.NOTICE_SUBJECTS))
        .withColumn("verb", explode_literals(known.NOTICE_VERBS))
        .withColumn("article", explode_literals(known.NOTICE_ARTICLES))
        .selectExpr(
            "license", "concat_ws(' ', subject, verb, 'under', article, name) AS text"
        )
    )
    text_map = F.map_from_arrays(
        F.lit(list(known.LICENSE_TEXTS)), F.lit(list(known.LICENSE_TEXTS.values()))
    )
    full_texts = aliases_df.withColumn(
        "title", F.expr("explode(array('', name, 'The ' || name))")
    ).select("license", F.concat("title", F.try_element_at(text_map, "license")))
    spdx_tags = aliases_df.selectExpr(
        "license", "'SPDX-License-Identifier: ' || license"
    )
    rights_reserved = spark.sql(
        "SELECT ?, ?", [known.ALL_RIGHTS_RESERVED_ID, RIGHTS_RESERVED]
    )
    return notices.union(full_texts).union(spdx_tags).union(rights_reserved).dropna()


def catalog_digests(catalog: DataFrame) -> DataFrame:
    """Return each distinct `digest` in a catalog with the first matching `license` by name."""
    normalized_df = catalog.select(
        "license", normalize_lines(F.col("text")).alias("lines")
    )
    normalized_text = F.nullif(_join_lines(F.col("lines")), F.lit(""))
    digest = F.sha2(normalized_text, 256).alias("digest")
    return normalized_df.groupBy(digest).agg(F.min("license").alias("license"))


def _join_lines(lines: Column) -> Column:
    """Join normalized lines into a single string.

    "All rights reserved" is dropped as part of the copyright notice unless it is the only line.
    """
    body_lines = F.when(
        F.size(lines) > 1, F.array_remove(lines, RIGHTS_RESERVED)
    ).otherwise(lines)
    text = F.array_join(body_lines, " ")
    # Normalize two-word variants again, since they may have been split by a line break.
    for variant, canonical in known.EQUIVALENT_SPELLINGS.items():
        text = (
            F.replace(text, F.lit(variant), F.lit(canonical))
            if " " in variant
            else text
        )
    return text
