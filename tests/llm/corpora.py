"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, get_sample_data_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "identity",
    "digest",
    "key",
    "_salt",
    "_hash",
    "file",
    "a.b",
    "back`tick",
)
SYLLABLES = ("ta", "ren", "mo", "li", "sha")


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate random text with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, num_words, 12)
    )


# Exceeds the chunk size that Python workers use to process text.
VERY_LONG_TEXT = generate_text(0, 180_000)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "one", None, "a"),
    (5, "Two  WORDS", "en", "b"),
    (6, "Ünï 字 🙂\xa0x\x00\x1c\u0085 \ufeffÉ", "fr", "b"),
    (7, "a repeated row", "en", "a"),
    (7, "a repeated row", "en", "a"),
    (7, "the same id with another text", "en", "a"),
    (None, "a row without an id", "en", "b"),
    (None, "one", "en", "b"),
    (-8, "a repeated\trow", "en", "c"),
    (9, VERY_LONG_TEXT, "en", "c"),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows. Omitted fields are null."""
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` as map columns, which Spark can neither compare nor hash."""
    return docs_df.select(
        "*",
        *[
            F.create_map(F.lit(1), F.lit(name)).alias(name)
            for name in CONFLICTING_COLUMNS
        ],
    )


def load_sample_rows(scale: str, table: str = "documents") -> list[dict]:
    """Load the rows of a sample table as dicts."""
    return pq.read_table(f"{get_sample_data_dir(scale)}/{table}.parquet").to_pylist()
