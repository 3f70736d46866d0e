"""Test suffix arrays and repeated-passage removal against brute-force implementations."""

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from daybook.llm import arrays, queries, repeated_passages
from daybook.llm.repeated_passages import remove_repeated_passages
from daybook.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.helpers import row_multiset, settings, values
from tests.llm.texts import (
    collect_by_id,
    make_documents,
    generate_text,
    replace_random_words,
    load_sample_texts,
)


def brute_force_removals(texts: dict[int, str | None], width: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (len(data), spans, retained_bytes)
    return results


def collect_removals(
    spark, texts: dict[int, str | None], width: int
) -> dict[int, tuple]:
    rows_by_id = collect_by_id(
        remove_repeated_passages(make_documents(spark, texts).repartition(3), width)
    )
    return {
        doc_id: (row.n_bytes, row.removed, row.kept)
        for doc_id, row in rows_by_id.items()
    }


@hypothesis_settings(max_examples=600)
@given(st.lists(st.lists(st.integers(1, 3), max_size=9), max_size=4), st.integers(1, 9))
def test_suffix_array_and_lcp_match_naive_suffix_sort(motifs, repeats):
    text = [symbol for motif in motifs for symbol in motif * repeats] + [0]
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [0] + [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected_order, expected_order[1:])
    ]
    suffixes = build_suffix_array(np.array(text))
    assert suffixes.tolist() == expected_order
    assert (
        compute_permuted_lcp(np.array(text), suffixes)[suffixes].tolist()
        == expected_lcp
    )


@pytest.mark.parametrize(("width", "batch_rows"), [(100, 10_000), (12, 7)])
def test_passage_removal_matches_brute_force(spark, width, batch_rows):
    rng = random.Random(0)
    original = generate_text(rng, 300)
    passage = "".join(rng.choices("0123456789", k=width))
    texts = [
        None,
        "",
        "short",
        "a" * 5000,
        "ab" * 400,
        "é😀" * 90,
        "echo " * 23,
        original * 2,
    ]
    texts += [
        passage,
        f"<{passage}>",
        f"[{passage[:-1]}]",
        passage[: width // 2],
        passage[width // 2 :],
    ]
    texts += [
        replace_random_words(rng, original, rng.randint(0, 12)) for _ in range(20)
    ]
    texts += [
        generate_text(rng, 30) + original[start : start + 150]
        for start in range(0, 900, 70)
    ]
    texts = dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        assert collect_removals(spark, texts, width) == brute_force_removals(
            texts, width
        )


def test_frequent_line_triggers_skew_handling_without_changing_results(spark):
    rng = random.Random(1)
    line = generate_text(rng, 14)
    endings = [generate_text(rng, 9) for _ in range(400)]
    texts = {
        n: f"{generate_text(rng, 9)} {line} {rng.choice(endings)}" for n in range(1200)
    }
    docs = make_documents(spark, texts).select("doc_id", "text")
    assert len(repeated_passages._find_skewed_anchors(docs, width=100))
    assert collect_removals(spark, texts, 100) == brute_force_removals(texts, 100)


def test_handles_edge_case_rows_and_very_long_text(spark):
    long_text = generate_text(random.Random(2), 200_000)
    rows = [
        (1, long_text),
        (1, long_text),
        (None, long_text),
        (2, f"©{long_text[-200:]}!"),
    ]
    rows += [(3, "é" + "0" * 99), (4, "©" + "0" * 99)]
    result_df = remove_repeated_passages(make_documents(spark, rows))
    assert values(result_df, "doc_id", "text") == row_multiset(
        rows[0], (2, "©!"), rows[4], (4, "\ufffd")
    )
    assert remove_repeated_passages(make_documents(spark, {})).isEmpty()


def test_detects_repeats_across_slice_boundaries(spark):
    rng = random.Random(3)
    slice_bytes = arrays.SLICE_BYTES
    noise = rng.randbytes(slice_bytes + 50).hex()
    texts = {0: noise[slice_bytes - 1 : slice_bytes + 99], 1: "short", 2: noise}
    texts |= {
        3 + n: noise[start : start + 100]
        for n, start in enumerate([slice_bytes - 99, slice_bytes, 2 * slice_bytes])
    }
    texts[9] = f"{rng.randbytes(slice_bytes // 2 - 60).hex()}{'ab' * 120}"
    assert collect_removals(spark, texts, 100) == brute_force_removals(texts, 100)


def test_passage_dedup_query_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = load_sample_texts(spark, data_dir)
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in brute_force_removals(
            texts, 100
        ).items()
    ]
    assert values(queries.passage_dedup(spark, data_dir)) == row_multiset(*expected)
