"""Tests for block-max WAND against exhaustive scoring, and leak detection on synthetic data."""

import random

import numpy as np
import pytest

from daybook.llm import queries, wand
from daybook.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    split_benchmark_items,
)
from daybook.llm.wand import BlockMaxIndex
from tests.helpers import row_multiset, make_df, values
from tests.llm.texts import (
    make_documents,
    generate_text,
    replace_random_words,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.1, 0.9, 1.8])
@pytest.mark.parametrize("work_per_pass", [1, 500, wand.WORK_PER_PASS])
def test_retrieval_matches_exhaustive_scoring(monkeypatch, threshold, work_per_pass):
    monkeypatch.setattr(wand, "WORK_PER_PASS", work_per_pass)
    rng = np.random.default_rng(0)
    impacts = rng.random((150, 100)) * (
        rng.random((150, 100)) < 1 / np.arange(2, 152)[:, None]
    )
    query_matrix = rng.random((60, 150)) < 0.2
    index = BlockMaxIndex(*impacts.nonzero(), impacts[impacts.nonzero()])

    query_ids, terms = query_matrix.nonzero()
    is_indexed, term_ids = index.term_numbers(terms)
    actual = {
        (q, item): score
        for q, item, score in index.search(query_ids[is_indexed], term_ids, threshold)
    }
    scores = query_matrix @ impacts
    expected = {pair: scores[pair] for pair in zip(*(scores >= threshold).nonzero())}
    assert actual and actual == pytest.approx(expected)
    first_query = term_ids[query_ids[is_indexed] == 0]
    assert [index.score(first_query, item) for item in range(100)] == pytest.approx(
        scores[0]
    )


@pytest.mark.parametrize("rules", [LeakRules(), LeakRules(max_index_words=600)])
def test_detects_injected_leaks_at_any_offset_without_false_positives(spark, rules):
    rng = random.Random(0)
    items = [
        (n, generate_text(rng, rng.randint(25, 40)), generate_text(rng, 10))
        for n in range(40)
    ]
    injected = {n: (n % 40, " ".join(items[n % 40][1:]), "both") for n in range(110)}
    injected |= {
        200: (
            1,
            f"Q: {items[1][1].upper()}?\nAnswer: {items[1][2].replace(' ', ', ')}",
            "both",
        ),
        201: (2, f"{replace_random_words(rng, items[2][1], 2)} {items[2][2]}", "both"),
        202: (3, items[3][1], "question"),
        203: (7, " ".join(items[7][1].split()[2:16]), "excerpt"),
        90_000: (4, " ".join(items[4][1:]), "both"),
    }
    texts = {
        n: f"{generate_text(rng, n)} {injected[n][1]} {generate_text(rng, n % 3)}"
        for n in injected
    }
    shuffled = " ".join(sorted(" ".join(items[5][1:]).split()))
    texts |= {300: shuffled, 301: None, 302: "", 303: " ".join(items[6][1].split()[:6])}
    texts |= {n: generate_text(rng, 400) for n in range(400, 450)}

    leaks_df = find_leaks(
        make_documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items), rules
    )
    expected = row_multiset(
        *((n, item_id, part) for n, (item_id, _, part) in injected.items())
    )
    assert values(leaks_df, "doc_id", "item_id", "leaked") == expected


def test_detects_partial_leaks_of_long_items_and_ignores_shared_preamble(spark):
    rng = random.Random(1)
    preamble = generate_text(rng, 30)
    items = [
        (n, f"{preamble} {generate_text(rng, 400)}", generate_text(rng, 12))
        for n in range(30)
    ]
    quotes = {1: items[1][2], 2: " ".join(items[2][1].split()[200:213]), 3: preamble}
    texts = {
        n: f"{generate_text(rng, 500)} {quote} {generate_text(rng, 500)}"
        for n, quote in quotes.items()
    }
    leaks_df = find_leaks(
        make_documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items)
    )
    assert values(leaks_df, "doc_id", "item_id", "leaked") == row_multiset(
        (1, 1, "answer"), (2, 2, "excerpt")
    )


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(min_lone_words=4, min_quote_score=0)]
)
def test_detects_minimum_length_answer_of_long_item(spark, rules):
    rng = random.Random(2)
    items = [
        (n, generate_text(rng, 60), generate_text(rng, rules.min_lone_words))
        for n in range(20)
    ]
    texts = {n: f"{generate_text(rng, 100)} Answer: {answer}" for n, _, answer in items}
    texts |= {100 + n: text.rpartition(" ")[0] for n, text in texts.items()}
    leaks_df = find_leaks(
        make_documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items), rules
    )
    expected = row_multiset(*((n, n, "answer") for n, *_ in items))
    assert values(leaks_df, "doc_id", "item_id", "leaked") == expected


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    question = "which river flows through the old town"
    rows = [(1, question, "the Elbe"), (None, "name the five great lakes", None)]
    rows += [(3, None, None), (4, "yes", "")]
    items_df = with_clashing_columns(make_df(spark, ITEMS_SCHEMA, rows))
    texts = [
        (1, f"{question}? The Elbe."),
        (2, f"{question}, I wonder, yes"),
        (3, "on the Elbe"),
    ]
    docs_df = make_documents(
        spark, [*texts, texts[0], texts[2], (None, "Name the five Great Lakes")]
    )

    leaks_df = find_leaks(docs_df, items_df).drop("leaked", "score")
    assert values(leaks_df) == row_multiset(
        (1, 1, 1.0, 1.0), (1, 1, 1.0, 1.0), (None, None, 1.0, None)
    )
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and values(
        clean_df, "doc_id"
    ) == row_multiset(2, 3, 3)
    assert (
        find_leaks(docs_df, items_df.limit(0)).isEmpty()
        and find_leaks(docs_df.limit(0), items_df).isEmpty()
    )


def test_split_benchmark_items_uses_trailing_words_as_answer(spark):
    benchmark_df = make_df(
        spark, "item_id long, text string", [(1, "a b c d\ne f g"), (2, None)]
    )
    assert values(split_benchmark_items(benchmark_df)) == row_multiset(
        (1, "a b c d e", "f g"), (2, "", "")
    )


def test_query_matches_substring_search_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = queries.read_table(spark, data_dir, "documents").collect()
    items = queries.read_table(spark, data_dir, "benchmark").collect()
    expected = [
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    ]
    assert values(
        queries.benchmark_leaks(spark, data_dir), "doc_id", "item_id"
    ) == row_multiset(*expected)
