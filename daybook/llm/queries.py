"""A `query(spark, data_dir)` entry point for each operator, using the corpus preparation settings."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from daybook.llm import (
    decontamination,
    main_text,
    mixing,
    near_duplicates,
    pii,
    quality,
    repeated_lines,
    repeated_passages,
    toxicity,
    urls,
)
from daybook.operators.skew import SkewAwareGroups
from daybook.storage import checkpoint, new_scratch_path

# Source weights (assigned round-robin), relative size of the mix, and maximum epochs per source.
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# PII types that are reported regardless of context.
BASE_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`: documents, labels, benchmark or pages."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items that must not leak into the training data."""
    return decontamination.split_benchmark_items(
        read_table(spark, data_dir, "benchmark")
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on `docs`, holding out a third of the labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.ToxicityModel.train(docs, labels.filter(~_is_held_out()))


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Build the mix plan, assigning `SOURCE_WEIGHTS` to the sources round-robin.

    Sources are ordered by code point, with nulls last.
    """
    sizes = mixing.compute_document_sizes(docs)
    sources = checkpoint(
        sizes.selectExpr("source", "source IS NULL AS is_unnamed").distinct()
    )
    ranked = SkewAwareGroups(
        sources, key=[], order=["is_unnamed", "source"]
    ).in_sequence(sources)
    weight_index = ((col("position") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    weights = ranked.select(
        "source", lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight")
    )
    return mixing.plan_mix(sizes, weights, BUDGET_SHARE, MAX_EPOCHS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the weighted mix, including repeats."""
    return build_mix_plan(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contaminated documents, each with the leaked benchmark item and the overlap."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.find_leaks(docs, load_benchmark_items(spark, data_dir))


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of those in `BASE_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity of 3-word shingles."""
    similarity = near_duplicates.SimilarityConfig(
        shingle_words=3, threshold=Fraction(85, 100)
    )
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(docs, similarity)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` and return the verdict for each page."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(inline(rule_array).alias("host", "path", "verdict"))
    return urls.apply_url_rules(read_table(spark, data_dir, "pages"), rules).drop("url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines from each text, and report the first occurrence each one matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    origin_expr = (
        "concat(line.line_no, '=', line.first_doc_id, ':', line.first_line_no)"
    )
    return repeated_lines.remove_repeated_lines(docs, report_as="removed").selectExpr(
        "doc_id",
        "bigint(size(removed)) AS n_removed",
        "bigint(size(filter(removed, line -> NOT line.is_exact))) AS n_edited",
        f"array_join(transform(removed, line -> {origin_expr}), ',') AS removed_lines",
        "text",
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 100 bytes.

    Returns each document's removal counts and a digest of its remaining text.
    """
    docs = read_table(spark, data_dir, "documents")
    return repeated_passages.remove_repeated_passages(docs, min_bytes=100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality metrics of all documents, then apply the base and current policies."""
    docs = read_table(spark, data_dir, "documents")
    metrics = quality.write_quality_metrics(
        docs, new_scratch_path(spark, "quality-ledger")
    )
    base_failed = ~quality.BASE_POLICY.keeps(col("failures"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    policy_columns = [
        base_failed.alias("base_failed"),
        "kept",
        "policy",
        "failures",
        "failed_rules",
    ]
    return quality.apply_policy(metrics).select(
        "doc_id", *metric_columns, *policy_columns
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
