"""Test quality metrics against a Python reference, and policies and ablations against known values."""

import random
import re
from collections import Counter

from daybook.llm import quality, queries
from daybook.llm.corpus import WORD
from tests.helpers import row_multiset, get_physical_plan, make_df, values
from tests.llm.texts import collect_by_id, make_documents, generate_text

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_reference_metrics(text: str | None) -> tuple[int, ...]:
    words = re.findall(WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_python_reference_on_edge_cases_and_long_texts(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "a a a a a a",
        "a\u00a0b 😀\x0bc",
        "x\n\nx\n \n \nx\r\nx",
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "\n", "#", " "], k=80)) for _ in range(40)
    ]
    texts += [f"{generate_text(rng, 60_000)} {generate_text(rng, 20) * 3}"]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    metrics_df = quality.compute_quality_metrics(make_documents(spark, rows))
    assert values(metrics_df, "doc_id", *METRIC_COLUMNS) == row_multiset(
        *((n, *compute_reference_metrics(t)) for n, t in rows)
    )


def test_each_rule_flags_only_its_target_defect(spark):
    rng = random.Random(1)
    phrase = generate_text(rng, 5)
    line = generate_text(rng, 3)
    cases = {
        "": generate_text(rng, 10),
        "too_few_words": generate_text(rng, 9),
        "repeated_windows": f"{phrase} {generate_text(rng, 39)} {phrase}",
        "many_symbols": generate_text(rng, 20).replace(" ", "$$ "),
        "mostly_capitals": generate_text(rng, 20).upper(),
        "words_without_letters": f"{generate_text(rng, 9)} 1 2 3 4",
        "repeated_lines": f"{line}\n{generate_text(rng, 20)}\n{line}",
        "odd_word_length": " ".join("abcdefghijkl"),
        "mostly_bullets": "\n".join(f"- {generate_text(rng, 8)}" for _ in range(3)),
        "cut_off_lines": f"{generate_text(rng, 12)}...",
    }
    texts = {
        **dict(enumerate(cases.values())),
        99: f"{phrase} {generate_text(rng, 40)} {phrase}",
    }
    results = collect_by_id(
        quality.apply_policy(
            quality.compute_quality_metrics(make_documents(spark, texts))
        )
    )
    assert [results[n].failed_rules for n in texts] == [*cases, ""]
    assert [n for n in texts if not results[n].kept] == [1, 2, 3, 4, 5]


def test_ablations_and_policy_comparisons_are_derived_from_failure_bitmask(spark):
    failed_rules = [
        [],
        ["many_symbols"],
        ["many_symbols", "too_few_words"],
        ["mostly_bullets"],
        ["mostly_bullets", "cut_off_lines"],
    ]
    rows = [(quality.rule_mask(rules), 10**n) for n, rules in enumerate(failed_rules)]
    metrics_df = make_df(spark, "failures long, n_words long", rows)

    ablations = collect_by_id(quality.compute_rule_ablations(metrics_df))
    assert ablations["many_symbols"][1:] == (2, 1, 10, 0)
    assert ablations["too_few_words"][1:] == (
        1,
        0,
        0,
        quality.rule_mask(["many_symbols"]),
    )
    assert ablations["mostly_bullets"][1:] == (2, 1, 10_000, 0)
    assert ablations["repeated_lines"][1:] == (0, 0, 0, None)
    comparison_df = quality.compare_policies(
        metrics_df, quality.BASE_POLICY, quality.CURRENT_POLICY
    )
    assert values(comparison_df) == row_multiset(
        (True, True, 2, 1001), (True, False, 2, 10_010), (False, False, 1, 100)
    )


def test_empty_input_writes_empty_metrics_table(spark, tmp_path):
    metrics_df = quality.write_quality_metrics(
        make_documents(spark, {}), f"{tmp_path}/ledger"
    )
    assert (
        quality.apply_policy(metrics_df).isEmpty()
        and quality.compute_rule_ablations(metrics_df).isEmpty()
    )


def test_plan_splits_text_once_without_shuffles_or_python_udfs(spark, data_root):
    docs = queries.read_table(spark, str(data_root / "sf0.001"), "documents")
    plan = get_physical_plan(
        quality.apply_policy(quality.compute_quality_metrics(docs)).filter("kept")
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("split(") == 1


def test_verdicts_agree_with_quality_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    verdicts = queries.quality_verdicts(spark, data_dir)
    assert verdicts.columns[:8] == ["doc_id", *METRIC_COLUMNS, "base_failed", "kept"]
    labelled_df = verdicts.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    confusion_matrix = values(labelled_df.filter("NOT base_failed"), "quality", "kept")
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 3 * confusion_matrix[0, True]
