"""Test helpers for generating synthetic text and small document DataFrames."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

_SYLLABLES = "ba co de fi gu ha ke lo mi nu pa re si to va we ñu çé öl".split()
_COMMON_WORDS = "the of and to in a is".split()

# Column names that the operators use internally.
_CLASHING_NAMES = (
    """anchor at bytes copies count digest epochs failures first group host item kept
    key keys lane line node path removed root rule score size sketch spans start toxic verdict
    weight words""".split()
)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate `n_words` random words, about a third of which are stop words."""

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Return the text with `n_replacements` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_replacements):
        words[position] = generate_text(rng, 1)
    return " ".join(words)


def make_documents(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[tuple[int | None, str | None]],
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with internal names."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return with_clashing_columns(make_df(spark, "doc_id long, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with colliding or dotted names that operators must neither read nor fail on."""
    return df.withColumns({name: lit("extra") for name in [*_CLASHING_NAMES, "a.b"]})


def load_sample_texts(spark: SparkSession, data_dir: str) -> dict[int, str | None]:
    """Load the document texts in `data_dir`, keyed by document ID."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return dict(docs.select("doc_id", "text").collect())


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def find_connected_components[T](
    nodes: Iterable[T], edges: Iterable[tuple[T, T]]
) -> dict[T, T]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
