"""Five-stage pipeline that turns raw documents into a training mix.

Each stage reads the previous stage's output and is written to shared storage before the next one
starts, so losing an executor recomputes at most one stage. All but the last preserve their input
columns.

Documents with null or empty text pass every filter and have size 0 in the mix. From the second
stage on, `doc_id` is non-null and unique. Extra columns are passed through regardless of their
names, and an empty input produces an empty mix.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from daybook.llm import (
    decontamination,
    mixing,
    near_duplicates,
    queries,
    repeated_lines,
    toxicity,
)
from daybook.llm.corpus import WORD, temp_column_name
from daybook.storage import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on `docs` and the labels in `sf_dir`, and drop flagged documents."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines, drop documents this leaves without words, and update `n_chars`."""
    removed_col = temp_column_name()
    cleaned_df = repeated_lines.remove_repeated_lines(docs, report_as=removed_col)
    is_unchanged = size(removed_col) == 0
    return (
        cleaned_df.filter(is_unchanged | col("text").rlike(WORD))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .drop(removed_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap)."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the benchmark in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, queries.load_benchmark_items(spark, sf_dir)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the weighted mix, with one row per sampled document and `epoch`."""
    return mixing.apply_mix_plan(docs, queries.build_mix_plan(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the stored mix."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
