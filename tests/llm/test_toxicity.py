"""Held-out accuracy tests for the compression-based classifier. The insults are synthetic."""

from zlib import crc32

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_documents_df,
    insulting,
    make_labelled_rows,
    make_edge_case_rows,
    prose,
    stored,
    make_documents_table,
    write_corpus,
)
from tests.support import assert_rows, collect_rows, values
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_labelled_rows()
    edge_case_labels = spark.sql(
        "VALUES (1, 0), (8, 0), (8, 0), (NULL, 1), (4, NULL), (5, 7), (99, 1)"
    )
    labels = spark.createDataFrame(labels).union(edge_case_labels)
    return train_toxicity(
        make_documents_df(spark, rows + make_edge_case_rows()), labels, sample_rows=150
    )


def test_drops_unseen_toxic_texts_and_preserves_other_rows(spark, model):
    clean = make_edge_case_rows() + [(n, prose(n, 40 * n)) for n in range(20, 60)]
    toxic = [(n, insulting(n, n).upper()) for n in range(60, 100)]
    toxic.append((None, f"{prose(1, 3000)} {insulting(2, 3000)}"))
    assert_rows(
        drop_toxic(make_documents_df(spark, toxic + clean), model),
        make_documents_table(clean).to_pylist(),
    )


def test_score_depends_only_on_text(spark, model):
    rows = [
        (1, None, "xx"),
        (2, "", None),
        (3, insulting(1), "xx"),
        (4, insulting(1), "yy"),
    ]
    (_, null_score), (_, empty_score), (_, toxic_score), (_, duplicate_score) = values(
        score_toxicity(make_documents_df(spark, rows), model), "doc_id", "score"
    )
    assert (
        0
        <= null_score
        == empty_score
        < 0.5
        < toxic_score
        == pytest.approx(duplicate_score)
        and toxic_score <= 1
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("condition", ["false", "toxic = 0"])
def test_drops_nothing_when_trained_without_toxic_examples(spark, condition):
    rows, labels = make_labelled_rows(20)
    docs_df = make_documents_df(spark, rows)
    model = train_toxicity(docs_df, spark.createDataFrame(labels).filter(condition))
    assert drop_toxic(docs_df, model).count() == 20


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    def is_held_out(row):
        return crc32(str(row["doc_id"]).encode()) % 5 == 0

    scores = collect_rows(toxicity_scores(spark, sample_dir))
    assert all(row["held_out"] == is_held_out(row) for row in scores)
    predicted = {row["doc_id"]: row["predicted"] for row in scores}
    labels = stored(sample_dir, "labels")
    for label, min_recall in (0, 0.97), (1, 0.8):
        held_out_rows = [
            row for row in labels if is_held_out(row) and row["toxic"] == label
        ]
        correct = [predicted[row["doc_id"]] == label for row in held_out_rows]
        assert sum(correct) >= min_recall * len(correct) > 0

    flipped_labels = pa.table(
        {
            "doc_id": [row["doc_id"] for row in labels],
            "toxic": pa.array(
                [row["toxic"] ^ is_held_out(row) for row in labels], pa.int32()
            ),
        }
    )
    docs = pa.Table.from_pylist(stored(sample_dir))
    corpus_dir = write_corpus(tmp_path, documents=docs, labels=flipped_labels)
    assert_rows(toxicity_scores(spark, corpus_dir), scores)
