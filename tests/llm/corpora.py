"""Small test corpora and related helpers. All texts, names and numbers are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = (
    *(
        "key",
        "row",
        "digest",
        "kept",
        "keep_id",
        "fingerprint",
        "component_id",
        "root",
        "verdict",
        "n_words",
        "score",
    ),
    *(
        "word",
        "count",
        "ids",
        "length",
        "offset",
        "piece",
        "task",
        "start",
        "new",
        "spans",
        "matches",
        "a.dotted name",
    ),
)
SYLLABLES = "ka lo mi ren sto pa vel dor an chi mü ré".split()


def generate_text(seed, num_words=120):
    """Generate lines of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word():
        pseudo_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        return (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.25
            else pseudo_word
        )

    return "".join(
        generate_word() + rng.choice([" "] * 12 + [", ", ".\n"])
        for _ in range(num_words)
    ).strip()


EDGE_CASE_TEXTS = [
    *(None, "", " \t\r\n\x0b\x0c", "one", "Two words", "TWO WORDS", "É é", "é é"),
    *("a\u00a0b\u2003c\x1cd\x85e", "nul\x00byte"),
    *(
        "a a a a",
        "a b c a b c d",
        "x\n\nx\n \n \nx\r\ny",
        "#*$ %&| <> 🙂🙂",
        "漢字かな交じり文。",
        " lead and trail  ",
    ),
    *(
        "It's we'll   they'd\n\nQuote's, end. ",
        "x" * 3000,
        generate_text(1),
        generate_text(1),
        generate_text(1).upper(),
        generate_text(2, 20_000),
    ),
]
# Each text with a unique ID, then duplicate rows, one ID with two texts, null IDs, and int64 boundary IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, generate_text(3))] * 3,
    *[(51, generate_text(4)), (51, generate_text(5))],
    *[
        (None, generate_text(3)),
        (None, generate_text(6)),
        (None, generate_text(6)),
        (None, None),
    ],
    *[(2**63 - 1, generate_text(7)), (-(2**63), generate_text(7))],
]


def make_document_table(rows):
    """Build an Arrow table from (doc_id, text) pairs, adding partly null metadata and CLASHING_COLUMNS."""
    texts = [text for _, text in rows]
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            "source": pa.array(["made-up"] * len(rows), pa.string()),
            "n_chars": pa.array(
                [None if text is None else len(text) for text in texts], pa.int64()
            ),
            **{
                name: pa.array(["extra"] * len(rows), pa.string())
                for name in CLASHING_COLUMNS
            },
        }
    )


def corpus(spark, rows):
    return spark.createDataFrame(make_document_table(list(rows))).coalesce(2)


def write_corpus(data_dir, rows):
    """Write the rows as a two-file `documents` Parquet table and return its parent directory."""
    (data_dir / "documents.parquet").mkdir()
    for part in range(2):
        pq.write_table(
            make_document_table(rows[part::2]),
            data_dir / "documents.parquet" / f"{part}.parquet",
        )
    return str(data_dir)


def read_sample_rows(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def collect_row_counts(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))
