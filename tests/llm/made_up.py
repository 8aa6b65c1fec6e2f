"""Small test corpora. All text is synthetic, including the toxic and low-quality samples."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.made_up import make_arrow_table, table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
PAGES_SCHEMA = "page_id bigint, url string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

SYLLABLES = {
    "north": "ka kor rik tak vo sk den gr ul".split(),
    "south": "ma mi lé na sa io lu ñe pe".split(),
    "east": "жа ни ко ру да ве ты шо".split(),
}
INSULTS = ["fopdoodle", "zounderkite", "gobermouch"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 34 !!",
    "a",
    "😀",
    "x\x00y",
    "a\u00a0b\u2003c",
    "one\r\none\r\n\n \none",
]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = "id row record digest score ids decoded size words key before part item word copies class_id rank".split()


def generate_text(seed: int, num_words: int = 120, lang: str = "north") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ".\n"]) for word in words
    ).strip()


def with_insult(text: str, seed: int) -> str:
    """Insert one insult at a random position in the text."""
    words = text.split(" ")
    words.insert(
        random.Random(seed).randrange(len(words) + 1), INSULTS[seed % len(INSULTS)]
    )
    return " ".join(words)


def as_junk(text: str, seed: int) -> str:
    """Degrade the text by appending symbols, uppercasing or repeating words."""
    corrupt = [
        lambda word: f"{word}$$$",
        lambda word: f"{word.upper()}!!",
        lambda word: " ".join([word] * 9),
    ][seed % 3]
    return " ".join(map(corrupt, text.split()))


def labelled_corpus(
    num_docs: int, first_id: int = 0
) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and their labels. Every fourth document is toxic, and every fifth is low quality."""
    docs, labels = [], []
    for doc_id in range(first_id, first_id + num_docs):
        lang = list(SYLLABLES)[doc_id // 7 % 3]
        is_toxic = doc_id % 4 == 0
        is_low_quality = doc_id % 5 == 0
        text = generate_text(doc_id, 60 + doc_id % 50, lang)
        text = as_junk(text, doc_id) if is_low_quality else text
        docs.append(
            (
                doc_id,
                with_insult(text, doc_id) if is_toxic else text,
                lang,
                f"source{doc_id % 3}",
            )
        )
        labels.append((doc_id, int(not is_low_quality), int(is_toxic)))
    return docs, labels


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows, with extra columns to test name collisions."""
    return add_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with those used by the operators."""
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "pages": PAGES_SCHEMA,
        "conversations": TURNS_SCHEMA,
    }.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    vectors = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in tables.get("embeddings", [])
    ]
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    pq.write_table(
        pa.Table.from_pylist(vectors, schema), data_dir / "embeddings.parquet"
    )
    return str(data_dir)


def assert_agrees_with_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same rows as the SQL result, comparing only the columns the query returns."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        expected = connection.execute(sql)
        assert_same_rows(
            df.select(*(name for name, *_ in expected.description)), expected.fetchall()
        )
