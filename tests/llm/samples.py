"""Small synthetic corpora for the tests."""

import hashlib
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playrank.llm.statements import load_sql
from playrank.sources.tables import create_literal_df

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "count",
    "term",
    "score",
    "n_words",
    "ids",
    "votes",
    "digest",
    "spans",
    "odd.name",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\t\n\r\x0b\x0c",
    "one",
    "  Two   spaced\twords \n",
    "NUL\x00inside and no\xa0break\x1fhere \x85 too",
    "Straße ÉCOLE İstanbul ﬁ ① 日本語のテキスト 🙂🙂 é",
    "<s> </s> <|endoftext|> ▁marked▁▁words▁",
    "line\nline\n\nline\r\n \n \nline",
    "x" * 30_000,
    "again " * 300,
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate text from uniformly sampled words. With the default vocabulary size, every word is rare."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def odd_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return rows covering ``EDGE_CASE_TEXTS``, a very long text, a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, long_text_words)]))
    duplicate_row = (100, generate_text(2, 40))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (101, generate_text(3, 40)),
        (101, generate_text(4, 50)),
        (None, generate_text(5, 60)),
        (None, None),
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the ``CONFLICTING_COLUMNS``."""
    return add_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))).coalesce(3)


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_statement(data_dir: str, name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(load_sql(name)).to_arrow_table()


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
