"""Tests for each corpus pipeline stage, using synthetic documents with one injected defect each."""

import random

import pytest

import corpus_pipeline
from daybook.llm import bloom, corpus
from daybook.operators import joins
from tests.helpers import row_multiset, settings, make_df, values
from tests.llm.texts import (
    collect_by_id,
    generate_text,
    replace_random_words,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Subscribe to our weekly newsletter, issue"


def write_tables(spark, data_dir, texts, toxic, items):
    rows = [
        (n, text, None, f"site{len(text or '') % 3}", len(text or ""))
        for n, text in texts
    ]
    labels = [(n, int(n in toxic)) for n, _ in texts]
    tables = {
        "documents": with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)),
        "labels": make_df(spark, "doc_id long, toxic int", labels),
        "benchmark": make_df(spark, "item_id long, text string", enumerate(items)),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize("joins_by", ["broadcast", "shuffle"])
def test_each_stage_removes_only_its_target_defect(
    spark, tmp_path, monkeypatch, joins_by
):
    rng = random.Random(0)
    item = generate_text(rng, 30)
    texts = {n: generate_text(rng, 150) for n in range(120)}
    # The insult is synthetic test data; the last toxic document has an obfuscated version.
    toxic = {
        n: f"{generate_text(rng, 40)} you idiot {generate_text(rng, 40)}"
        for n in range(200, 260)
    }
    texts |= toxic | {260: f"{generate_text(rng, 80)} you 1 d i 0 t"}
    texts |= {
        300: texts[0],
        301: f"{generate_text(rng, 20)}\n{FOOTER} 7",
        302: f"Short.\n{FOOTER} 81",
    }
    texts |= {
        303: replace_random_words(rng, texts[1], 2),
        304: f"{generate_text(rng, 90)} {item}",
    }
    texts |= {305: None, 306: ""}
    write_tables(spark, tmp_path, texts.items(), {*toxic, 260}, [item])
    removed_ids = {
        "toxicity": {*toxic, 260},
        "line_dedup": {300},
        "near_dedup": {303},
        "decontamination": {304},
    }

    overrides = {}
    if joins_by == "shuffle":
        overrides["spark.sql.autoBroadcastJoinThreshold"] = "-1"
        overrides["spark.sql.adaptive.enabled"] = "false"
        for module in (joins, corpus, bloom):
            monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 1)
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    expected_ids = set(texts)
    with settings(spark, overrides):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
            docs_df, expected_ids = (
                spark.read.parquet(f"{tmp_path}/{name}"),
                expected_ids - removed_ids[name],
            )
            assert (
                docs_df.dtypes == expected_dtypes
                and set(collect_by_id(docs_df)) == expected_ids
            )
        mix = corpus_pipeline.mix_sources(spark, docs_df, str(tmp_path)).collect()

    clean_docs = collect_by_id(docs_df)
    assert (clean_docs[302].text, clean_docs[302].n_chars) == ("Short.", 6)
    assert all(row.text == texts[n] for n, row in clean_docs.items() if n != 302)
    clean_word_count, mix_word_count = (
        sum(len((r.text or "").split()) for r in rows)
        for rows in (clean_docs.values(), mix)
    )
    assert mix_word_count == pytest.approx(1.5 * clean_word_count, rel=0.01)


def test_dedup_stages_remove_exact_duplicate_with_short_line(spark, tmp_path):
    text = f"{generate_text(random.Random(0), 60)}\nThanks."
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(n, text, None, "site", len(text)) for n in (1, 2)]
    )
    for stage in (
        corpus_pipeline.drop_repeated_lines,
        corpus_pipeline.drop_near_duplicates,
    ):
        docs_df = stage(spark, docs_df, str(tmp_path))
    assert values(docs_df, "doc_id", "text") == row_multiset((1, text))


@pytest.mark.parametrize(
    "texts", [[], [(1, "a b c"), (1, "a b c"), (None, "d"), (2, None)]]
)
def test_pipeline_handles_empty_input_and_edge_case_rows(spark, tmp_path, texts):
    write_tables(spark, tmp_path, texts, toxic=(), items=[])
    mix_df = corpus_pipeline.run(spark, str(tmp_path)).filter("text IS NOT NULL")
    assert list(values(mix_df, "doc_id", "epoch").elements()) == (
        [(1, 1)] if texts else []
    )
