"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5

from tests.helpers import create_df

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "owner version spans marks computed bucket node label count score n_tokens topic draw probability simhash "
    "component_id digest weight features changed_text rows row is_first"
).split()


def prose(
    rng: random.Random,
    num_words: int,
    alphabet: str = "abcdeé",
    max_word_length: int = 6,
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, max_word_length)))
        for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 1000, long_words: int = 40_000) -> list[Row]:
    """Return rows with null, empty, blank and very long texts; duplicates; and null, non-unique and extreme IDs."""
    rng = random.Random(7)
    duplicate_text = prose(rng, 60)
    other_text = prose(rng, 60)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "a\x00b \x00",
        " naïve 日本語 🙂\x1c",
        prose(rng, long_words),
    ]
    rows = list(enumerate(texts, first_id))
    rows += [(first_id + 20, duplicate_text)] * 2 + [(first_id + 20, prose(rng, 60))]
    return [
        *rows,
        (None, other_text),
        (None, prose(rng, 50)),
        (None, None),
        (-(2**63), other_text),
        (2**62, "Two words"),
    ]


def find_hash_collision(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """Return a text starting with ``prefix`` and a one-word text that have the same 32-bit Spark hash."""
    word = md5(col("id").cast("string"))
    texts_df = spark.range(300_000).select(
        concat(lit(f"{prefix} "), word).alias("long"), word.alias("short")
    )
    return tuple(
        texts_df.select("long")
        .join(texts_df.select("short"), F.hash("long") == F.hash("short"))
        .first()
    )


def corpus(
    spark: SparkSession, rows: list[Row], add_conflicting_columns: bool = True
) -> DataFrame:
    """Create a multi-partition document DataFrame, optionally with columns named like the operators' internal ones."""
    docs_df = create_df(spark, "doc_id bigint, text string", rows).coalesce(3)
    return (
        docs_df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})
        if add_conflicting_columns
        else docs_df
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of rows for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of the graph defined by ``edges``."""
    component_by_node: dict[object, frozenset] = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())
