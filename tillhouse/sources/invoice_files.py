"""Read and write folders of invoice XML files, each with one or more `<document>` elements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds.stock import INVOICES
from tillhouse.files import HadoopPath
from tillhouse.session import configure_session
from tillhouse.sources import xml_bodies
from tillhouse.sources.records import parse_fields

# Each file is read as a single value, so this limit bounds memory usage per task.
DOCUMENTS_PER_FILE = 2000

_DOCUMENT = INVOICES.records


def write_invoice_files(responses: DataFrame, folder: str) -> None:
    """Append the documents of valid invoice responses that are not yet archived in `folder`.

    Invalid documents are included and raw values are preserved. Line items are written under
    `<items>` regardless of their original wrapper, and `<payloadId>` identifies each document's
    source response.
    """
    spark = responses.sparkSession
    if HadoopPath(spark, folder).exists():
        archived_ids = spark.read.xml(
            folder, rowTag="document", schema="payloadId bigint"
        )
        responses = responses.join(
            archived_ids.toDF("payload_id"), "payload_id", "left_anti"
        )
    items_expr = xml_bodies.children("document", _DOCUMENT)
    (
        responses.selectExpr(
            "payload_id", f"explode({xml_bodies.records('body', _DOCUMENT)})"
        )
        .toDF("payloadId", "document")
        .selectExpr(
            "payloadId",
            "document.fields.*",
            f"struct({items_expr}.fields AS item) AS items",
        )
        .write.option("maxRecordsPerFile", DOCUMENTS_PER_FILE)
        .xml(folder, rootTag="documents", rowTag="document", mode="append")
    )


def read_invoice_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the XML documents in `folder` as invoice records, with line items in `children`.

    Uses the same parser as the feed's responses, so line items can be under any wrapper element.
    """
    documents_expr = xml_bodies.outermost_elements(
        xml_bodies.resolved("value"), "document", with_root=True
    )
    documents = (
        configure_session(spark)
        .read.text(folder, wholetext=True)
        .selectExpr(f"explode({documents_expr}) AS body")
        .selectExpr(f"explode({xml_bodies.records('body', _DOCUMENT)}) AS record")
    )
    field_exprs = {
        field: xml_bodies.field_text("record", _DOCUMENT, field)
        for field in _DOCUMENT.fields
    }
    children_expr = f"{xml_bodies.children('record', _DOCUMENT)} AS children"
    return parse_fields(documents, [children_expr], _DOCUMENT, field_exprs)
