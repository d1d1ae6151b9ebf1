"""Small test corpora. All texts are synthetic."""

import hashlib
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 + 34 = 46 !!!",
    "İstanbul ÉCOLE Straße  no-break space",
    "日本語のテキスト 😀👍🏽 \x00 é",
    "x" * 5000,
]

# Fragments that exercise token boundary handling when concatenated.
EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'!aZ7éΣж\u00a0\u0085\u2003\u0301\x1c",
    *["  ", "'s", "word", "<|endoftext|>"],
]


def prose(
    rng: random.Random, words: int, syllables: str = "ka lo mi ne su ta ver on el ri"
) -> str:
    """Generate sentences of random words built from `syllables`."""
    syllable_pool = syllables.split()
    tokens = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, words, 9)
    )


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame with up to three partitions, using each text's index as its `doc_id`."""
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def collect_column(df: DataFrame, column: str, order_by: str = "doc_id") -> list:
    """Collect the values of `column`, sorted by `order_by`."""
    return [
        row[1]
        for row in sorted(df.select(order_by, column).collect(), key=lambda row: row[0])
    ]


def find_component_roots(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
