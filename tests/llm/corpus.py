"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from hearthroll.llm import queries

SYLLABLES = {
    "en": "th er in on an re he at ed nd ing tion ly wh".split(),
    "de": "sch ein ung ich au ü ß keit ver ge lich zu ä tz".split(),
    "ru": "про ст ни ко ва ра то ль ый ще за по ми ду".split(),
}
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def words(num_words, seed, language="en"):
    rng = random.Random(f"{language} {seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words, seed, language="en"):
    return " ".join(words(num_words, seed, language))


def make_documents_df(spark, texts, num_partitions=2):
    """Create a documents DataFrame from ``(doc_id, text)`` tuples or plain texts, which use their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(
        num_partitions
    )


def collect_by_doc_id(df, column):
    return {row.doc_id: row[column] for row in df.select("doc_id", column).collect()}


def write_corpus(data_dir, documents=(), benchmark=(), pages=(), embeddings=()):
    """Write the corpus tables as Parquet and return the directory path.

    Document rows are ``(doc_id, text, lang)``; rows of the other tables are ``(id, value)``.
    """
    tables = {
        "documents": (
            [(*row, "test", row[1] and len(row[1]) or 0) for row in documents],
            DOCUMENTS_SCHEMA,
        ),
        "benchmark": (
            benchmark,
            pa.schema({"item_id": pa.int64(), "text": pa.string()}),
        ),
        "pages": (pages, pa.schema({"page_id": pa.int64(), "url": pa.string()})),
        "embeddings": (
            embeddings,
            pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}),
        ),
    }
    for name, (rows, schema) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_reference_sql(query, data_dir):
    """Run the query's reference SQL file in DuckDB and return the result as an Arrow table."""
    sql = Path(queries.__file__).with_name(f"{query.__name__}.sql").read_text("utf-8")
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()
