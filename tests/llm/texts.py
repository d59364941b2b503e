"""Test documents and helpers. All text, including edge cases and malformed text, is synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "north": ["skar", "vind", "ul", "brø", "ek", "tjå", "nor", "hus"],
    "south": ["ma", "li", "to", "ña", "pe", "ri", "so", "que"],
    "east": ["zhu", "wei", "xi", "ong", "ji", "fa", "yu", "gao"],
}


def prose(seed: object, words: int, lang: str = "south") -> str:
    """Generate text in a synthetic language, averaging about twelve words per line."""
    rng = Random(str(seed))
    random_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words)
    )
    return "".join(
        word + (".\n" if rng.random() < 1 / 12 else " ") for word in random_words
    ).strip()


def shouting(seed: object, words: int) -> str:
    """Generate low-quality, all-uppercase text."""
    return prose(seed, words).upper()


def cluttered(seed: object, words: int) -> str:
    """Generate low-quality, symbol-heavy text."""
    return prose(seed, words).replace(" ", " |$| ")


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = enumerate(text.split())
    return " ".join(f"edit{i}x{mark}" if i in positions else word for i, word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 34 -- !!",
    "  Two  spaces,\ta\u00a0no-break space\u2003and\x1fmore\x85 ",
    "ΟΔΟΣ İstanbul J\u030c e\u0301 \u0301 ﬁ ß 霧の港 \U0001fae0 \x00 \ufffd ▁mark",
    "It's <|endoftext|> <|ENDOFTEXT|> <s> we'LL see.'s #1 *2* $3 %4 &5 |6| <7>",
    "same line\nsame line\n\n\n \n \nsame line\r\nsame line",
    "la " * 40,
    "a" * 3_000 + " " * 300 + "thenthere" * 200,
    prose("long", 30_000),
]

# All edge-case texts, a duplicate row, a duplicate id with other text, tied texts and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(100, prose("twice", 40))] * 2,
    (100, prose("other", 40)),
    (-(2**63), prose("tie", 40)),
    (2**63 - 1, prose("tie", 40)),
    (None, prose("tie", 40)),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples in schema order. Omitted columns are null."""
    return create_df(spark, DOCUMENT_COLUMNS, list(rows))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names need escaping or collide with operator internal or output columns."""
    conflicting_names = ("row", "new", "id", "value", "_salt", "a.b `c`", *names)
    return df.select("*", *(lit("extra").alias(name) for name in conflicting_names))


def unpack_ids(packed: bytes) -> list[int]:
    """Decode little-endian uint32 token ids into a list."""
    return np.frombuffer(packed, "<u4").tolist()


def write_tables(data_dir: Path, **tables: DataFrame) -> str:
    """Write the input tables as Parquet files and return their directory."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)
