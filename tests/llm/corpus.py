"""Small test corpora with synthetic text generated from syllables."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = "an ber con de el for gen hat in ker lo men not or per qui re sta tion un ver was".split()
STOP_WORDS = "the of and to a in is that for it with as".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate one line of text. Texts from different seeds share no long word n-grams."""
    rng = random.Random(str(seed))
    make_word = lambda: "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
    return " ".join(
        rng.choice(STOP_WORDS) if rng.random() < 0.3 else make_word()
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"other{mark}x{index}" if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def make_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples, using defaults for omitted trailing `lang` and `source` fields."""
    return spark.createDataFrame(
        [(*row, *("en", "web")[len(row) - 2 :]) for row in rows], SCHEMA
    ).coalesce(3)


def make_docs_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_docs_df(spark, list(enumerate(texts)))


def with_conflicting_columns(docs_df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal ones, plus a dotted-name map and duplicate column names."""
    edge_case_cols = [
        create_map(lit("k"), lit(1)).alias("a.map"),
        lit(1).alias("twice"),
        lit(2).alias("twice"),
    ]
    return docs_df.select(
        "*",
        *[lit("mine").alias(name) for name in (*names, "_carried_0", "_lane")],
        *edge_case_cols,
    )


def connected_components(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Label each node in `range(num_nodes)` with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\n\x0b\x0c\r", "en", None),
    (4, "One", "en", ""),
    (5, "ÉTÉ  Straße İ 漢字 😀\r\ńe\x1c <|endoftext|> a^b ^ it's\x00", "fr", "Ünï"),
    (6, generate_text("repeated row", 80), "en", "books"),
    (6, generate_text("repeated row", 80), "en", "books"),
    (7, generate_text("shared id", 70), "en", "books"),
    (7, generate_text("shared id again", 90), "en", "books"),
    (None, generate_text("no id", 60), "en", "web"),
    (None, generate_text("no id again", 60), None, None),
    (None, None, None, None),
    (-8, "x" * 30_000, "en", "web"),
    (2**62, generate_text("very long", 400_000), "en", "books"),
]
