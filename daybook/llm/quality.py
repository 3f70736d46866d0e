"""Quality rules with a ledger: measure each text once, and decide as often as needed.

`build_ledger` is the only step that reads texts. It gives each document its measurements and one
bit per failed rule. Policies and ablations are bit operations on the stored ledger, so trying a
new policy on a large corpus reads a few bytes per document. Everything is built-in functions.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from daybook.llm.corpus import WORD, let, sanitize_text

WINDOW_WORDS = 5

# When each rule fails. A rule's bit is its position here, so new rules go at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * word_chars",
    "words_without_letters": "100 * n_letterless_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}

# What is counted by a pattern alone.
_COUNTED_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_letterless_words": r"(?<!\S)[^\s\p{L}]++(?!\S)",
}
_LINE_PATTERNS = {
    "n_bullet_lines": r"^\s*+[-*•‣◦]\s",
    "n_ellipsis_lines": r"(\.\.\.|…)\s*+$",
}


def rule_mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """A document stays if it fails no `fatal` rule and at most `tolerated` of the `minor` ones."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """The verdict on a document's failure bits."""
        minor_failures = bit_count(failures.bitwiseAND(rule_mask(self.minor)))
        is_fatal = failures.bitwiseAND(rule_mask(self.fatal)) != 0
        return ~is_fatal & (minor_failures <= self.tolerated)


BASE_POLICY = Policy("v1", fatal=("too_few_words", "repeated_windows"))
CURRENT_POLICY = Policy(
    "v2",
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "mostly_capitals",
        "words_without_letters",
    ),
    minor=("repeated_lines", "odd_word_length", "mostly_bullets", "cut_off_lines"),
    tolerated=1,
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Per row of `docs` its `doc_id`, its measurements and the bits of its `failures`.

    A null or empty text measures zero throughout and has too few words. Texts of any length are
    measured whole, without a shuffle. Repeated rows and null ids get a row each, like any other;
    further columns are ignored.
    """
    measured = docs.select(
        "doc_id", inline(transform(array(sanitize_text()), _compute_text_metrics))
    )
    bits = (
        when(expr(fails), rule_mask([rule])).otherwise(0)
        for rule, fails in RULES.items()
    )
    return measured.withColumn("failures", sum(bits).cast("long"))


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write the ledger of `docs` to a new folder, and return it as read from there."""
    ledger = compute_quality_metrics(docs)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the verdict `kept`, the `policy` that gave it, and the names of all `failed_rules`."""
    failures = col("failures")
    names = (when(failures.bitwiseAND(rule_mask([rule])) != 0, rule) for rule in RULES)
    return ledger.withColumns(
        {
            "kept": policy.keeps(failures),
            "policy": lit(policy.version),
            "failed_rules": concat_ws(",", *names),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Per rule, how many documents fail it, and how much the policy would regain without it.

    `always_with` has the bits of the other rules that all those documents fail too; a rule that
    always comes with a fatal one is redundant. An empty ledger gives no rows.
    """
    bits = (struct(lit(rule), lit(rule_mask([rule])).cast("long")) for rule in RULES)
    per_rule = _aggregate_by_failures(ledger).select(
        "*", inline(array(*bits)).alias("rule", "bit")
    )
    failures = col("failures")
    others = failures.bitwiseAND(bitwise_not("bit"))
    fails = others != failures
    regained = policy.keeps(others) & ~policy.keeps(failures)
    return per_rule.groupBy("rule").agg(
        _sum_if("documents", fails).alias("failing_documents"),
        _sum_if("documents", regained).alias("regained_documents"),
        _sum_if("words", regained).alias("regained_words"),
        bit_and(when(fails, others)).alias("always_with"),
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """The `documents` and `words` for each pair of verdicts, `kept_before` and `kept_after`."""
    failures = col("failures")
    return (
        _aggregate_by_failures(ledger)
        .groupBy(
            old.keeps(failures).alias("kept_before"),
            new.keeps(failures).alias("kept_after"),
        )
        .agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    )


def _aggregate_by_failures(ledger: DataFrame) -> DataFrame:
    """The ledger reduced to one row per combination of failures."""
    return ledger.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _sum_if(column: str, condition: Column) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def _compute_text_metrics(text: Column) -> Column:
    def count_lines(lines: Column, pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    def measurements(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_repeat_words": let(_word_windows(words), _count_repeated_window_words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            **{
                name: regexp_count(text, lit(rule))
                for name, rule in _COUNTED_PATTERNS.items()
            },
            **{name: count_lines(lines, rule) for name, rule in _LINE_PATTERNS.items()},
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words,
        lambda words: let(worded_lines, lambda lines: measurements(words, lines)),
    )


def _word_windows(words: Column) -> Column:
    """Every run of `WINDOW_WORDS` words, as one string each."""
    first_words = F.slice(words, 1, greatest(size(words) - (WINDOW_WORDS - 1), lit(0)))
    return transform(
        first_words,
        lambda word, at: concat_ws(
            " ", word, *(words[at + n] for n in range(1, WINDOW_WORDS))
        ),
    )


def _count_repeated_window_words(windows: Column) -> Column:
    """Equal windows are neighbours once sorted. Most texts have none, and skip the sort."""

    def covered(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            before = get(ordered, at - 1)
            after = get(ordered, at + 1)
            return (entry["text"] == before["text"]) | (entry["text"] == after["text"])

        positions = transform(
            F.filter(ordered, has_twin),
            lambda entry: sequence(entry["start"], entry["start"] + (WINDOW_WORDS - 1)),
        )
        return size(array_distinct(flatten(positions)))

    placed = transform(
        windows, lambda text, at: struct(text.alias("text"), at.alias("start"))
    )
    all_differ = size(array_distinct(windows)) == size(windows)
    return when(all_differ, 0).otherwise(let(sort_array(placed), covered))
