"""Small test corpora. All text, including the toxic and low-quality examples, is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba de ki lo mu na pe ri so tu ver gön".split()
INSULTS = ["dolt", "nitwit", "blockhead", "numbskull"]

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    anchor bucket cell count doc fingerprint kept key lang_key length lot offset path pool position
    rest row score shard spans start text_key _metadata""".split()


def prose(seed, words=120):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)

    def make_word():
        return "".join(rng.choices(SYLLABLES, range(12, 0, -1), k=rng.randint(1, 4)))

    text = "".join(
        make_word() + rng.choices([" ", ", ", ".\n"], [12, 1, 1])[0]
        for _ in range(words)
    )
    return text.rstrip()


def insulting(seed, words=120):
    rng = random.Random(seed)
    tokens = prose(seed, words).split(" ")
    for _ in range(2 + words // 60):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def make_edge_case_rows():
    """Return null, empty, blank, long and Unicode texts, null and duplicate ids, and a duplicate row."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (
            5,
            "Ünï  CÖDE no-break ▁mark 漢字 🙂 ΟΔΟΣ é \x00 it's <|endoftext|> \x1c 42\n\nend ",
        ),
        (6, prose(6, 40_000)),
        (7, "a" * 3000),
        (8, prose(8)),
        (8, prose(8)),
        (8, prose(9)),
        (None, prose(10)),
        (None, None),
        (-(2**63), prose(11)),
        (2**63 - 1, prose(11)),
    ]


def make_documents_table(rows, add_conflicting_columns=True):
    """Build a table from (doc_id, text[, lang]) tuples, adding conflicting columns by default."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array([(*row, "xx")[2] for row in rows], pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
    }
    placeholders = pa.array(["extra"] * len(rows), pa.string())
    return pa.table(
        columns
        | dict.fromkeys(CONFLICTING_COLUMNS * add_conflicting_columns, placeholders)
    )


def make_documents_df(spark, rows):
    return spark.createDataFrame(make_documents_table(rows)).coalesce(3)


def write_corpus(data_dir, **tables):
    for name, table in tables.items():
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def stored(data_dir, name="documents"):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def make_labelled_rows(count=300):
    """Return document rows and their toxicity labels; every fifth row is toxic."""
    ids = range(1000, 1000 + count)
    rows = [(n, (prose if n % 5 else insulting)(n, 60 + n % 200)) for n in ids]
    toxic = pa.array([int(n % 5 == 0) for n in ids], pa.int32())
    return rows, pa.table({"doc_id": list(ids), "toxic": toxic})
