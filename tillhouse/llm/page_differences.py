"""Extract the main text of web pages by diffing them against the pages with the nearest URLs.

Pages of a host that are adjacent when sorted by path usually share a template. The longest common
subsequence (LCS) of their lines is that template, and the remainder is each page's own content.

Diffing cannot detect boilerplate that changes from page to page, such as rotating adverts and
reader comments, so anything the markup identifies as boilerplate is removed as well.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.html_lines import ARTICLE_PROSE, IN_ARTICLE, PLAIN, PageLineParser
from tillhouse.llm.ordering import with_neighbours
from tillhouse.llm.runtime import prepare_session, text_key, text_or_empty

# Captures the host (without user info, "www." or port) and the path with its query string.
URL_PATTERN = (
    r"(?is)^\s*(?:[a-z][\w+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*([^#]*)"
)
# Two articles may share a paragraph, so article prose needs this many partner matches to be removed.
PROSE_MATCH_THRESHOLD = 4

PARSED_SCHEMA = "url string, title string, lines string, roles binary"
EXTRACTED_SCHEMA = "page_id bigint, url string, text string, partner_ids array<bigint>, n_shared_lines int"


def extract_main_text(pages: DataFrame, reach: int = 2) -> DataFrame:
    """Extract the main text of each page, given `page_id`, `url` and `html`.

    Output columns are `page_id`, `url`, `text` (newline-separated blocks), `partner_ids` (the pages
    it was diffed against) and `n_shared_lines` (the number of lines removed for matching them).
    Partners are the `reach` pages on either side within the host, excluding duplicates of the page.

    Null or empty HTML gives an empty text. A page without a host, or alone on its host, has no
    partner. Equal URLs are ordered by `page_id`. Duplicate rows are preserved, and other columns are
    ignored. A large host is spread over many tasks, and only extracted lines are shuffled.
    """
    prepare_session(pages.sparkSession)
    keyed = pages.select(
        _url_sort_key().alias("key"), "url", text_or_empty("html").alias("html")
    )
    key_type = keyed.schema["key"].dataType.simpleString()
    parsed = keyed.mapInArrow(_parse, f"key {key_type}, {PARSED_SCHEMA}")
    parsed = parsed.withColumn(
        "title", F.when(F.col("title") != "", F.xxhash64("title"))
    )

    page_signature = F.struct(
        "key.host",
        "key.page_id",
        "title",
        F.expr(
            "transform(array_remove(split(lines, '\n'), ''), line -> xxhash64(line)) AS hashes"
        ),
    )
    offsets = [offset for offset in range(-reach, reach + 1) if offset]
    paired = with_neighbours(
        parsed, keyed.select("key"), page_signature, offsets
    ).select(
        page_signature.alias("page"),
        "url",
        "lines",
        "roles",
        F.expr(
            "filter(neighbours, other -> other.host = key.host AND key.host != '') AS others"
        ),
    )
    return paired.mapInArrow(_remove_boilerplate, EXTRACTED_SCHEMA)


def lcs_indices(left: Sequence, right: Sequence) -> list[int]:
    """Return the indices in `left` of a longest common subsequence, using Hirschberg's algorithm."""
    shared = set(left).intersection(right)
    indices = [index for index, line in enumerate(left) if line in shared]
    left, right = (
        [line for line in lines if line in shared] for lines in (left, right)
    )
    right_iter = iter(right)
    if all(line in right_iter for line in left):
        return indices
    mid = len(left) // 2
    prefix_lengths = _lcs_lengths(left[:mid], right)
    suffix_lengths = _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    split = int(np.argmax(prefix_lengths + suffix_lengths))
    first = lcs_indices(left[:mid], right[:split])
    second = lcs_indices(left[mid:], right[split:])
    return [indices[n] for n in first] + [indices[mid + n] for n in second]


def _lcs_lengths(left: Sequence, right: Sequence, strip: int = 8192) -> np.ndarray:
    """Return the LCS length of `left` with each prefix of `right`.

    Each row of the dynamic programming table is a bit vector whose zero bits mark where the length
    increases. The table is filled in strips, propagating each row's carry, to keep memory linear.
    """
    carries, increments = [0] * len(left), []
    for start in range(0, len(right), strip):
        columns = right[start : start + strip]
        match_masks = defaultdict(int)
        for column, line in enumerate(columns):
            match_masks[line] |= 1 << column
        row = ones = (1 << len(columns)) - 1
        for index, line in enumerate(left):
            matched = row & match_masks.get(line, 0)
            total = row + matched + carries[index]
            carries[index], row = total >> len(columns), (total | row - matched) & ones
        increments += [bit == "0" for bit in reversed(f"{row:0{len(columns)}b}")]
    return lengths_to_offsets(np.array(increments))


def _url_sort_key() -> Column:
    host, path = (
        F.regexp_extract(text_or_empty("url"), URL_PATTERN, group) for group in (1, 2)
    )
    return F.struct(
        F.lower(host).alias("host"),
        path.alias("path"),
        F.col("page_id").cast("long").alias("page_id"),
        text_key("html").alias("content"),
    )


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [PageLineParser(html) for html in batch["html"].to_pylist()]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "url": batch["url"].cast(pa.string()),
                "title": pa.array([page.title for page in pages], pa.string()),
                "lines": pa.array(
                    ["\n".join(page.lines) for page in pages], pa.string()
                ),
                "roles": pa.array([bytes(page.roles) for page in pages], pa.binary()),
            }
        )


def _remove_boilerplate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "page_id": pa.int64(),
            "url": pa.string(),
            "text": pa.string(),
            "partner_ids": pa.list_(pa.int64()),
            "n_shared_lines": pa.int32(),
        }
    )
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_extract_page_text(**row) for row in batch.to_pylist()], schema
        )


def _extract_page_text(
    page: dict, url: str | None, lines: str, roles: bytes, others: list[dict]
) -> dict:
    blocks = lines.split("\n")
    # If the markup identifies an article, nothing outside it counts as main text.
    min_role = IN_ARTICLE if ARTICLE_PROSE in roles else PLAIN
    weights = [
        len(block) if role >= min_role else 0 for block, role in zip(blocks, roles)
    ]

    match_counts, partner_ids = Counter(), []
    for other in others:
        common = lcs_indices(page["hashes"], other["hashes"])
        overlap = sum(weights[index] for index in common) / max(sum(weights), 1)
        same_title = page["title"] is not None and page["title"] == other["title"]
        is_duplicate = overlap == 1 or (same_title and overlap > 0.5)
        if not is_duplicate:
            match_counts.update(common)
            partner_ids.append(other["page_id"])

    shared_indices = {
        index
        for index, count in match_counts.items()
        if roles[index] != ARTICLE_PROSE
        or count >= max(PROSE_MATCH_THRESHOLD, len(partner_ids))
    }
    keep_mask = (
        weight and index not in shared_indices for index, weight in enumerate(weights)
    )
    return {
        "page_id": page["page_id"],
        "url": url,
        "text": "\n".join(compress(blocks, keep_mask)),
        "partner_ids": partner_ids,
        "n_shared_lines": len(shared_indices),
    }
