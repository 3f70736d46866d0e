"""Tests that chunking long texts preserves results and bounds peak memory relative to input."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import (
    arrays,
    character_model,
    decontamination,
    deobfuscation,
    near_duplicates,
    repeated_passages,
)
from tests.llm.texts import generate_text

UNTRAINED_MODEL = character_model.CharacterModel(np.zeros(1 << 22, np.float32))


@pytest.fixture(scope="module")
def texts() -> pa.Array:
    """Generate texts of mostly letter-spaced words, which naive chunking would split mid-word."""
    rng = random.Random(0)
    passage = "".join(
        f"{' '.join(generate_text(rng, 9))} {generate_text(rng, 1)}\n"
        for _ in range(99)
    )
    return pa.array(["", "short one", passage * 600, " ", "語" * 200_000, ""])


def test_chunks_concatenate_to_original_texts(texts):
    chunks_per_text = arrays.chunk_texts(texts).to_pylist()
    assert ["".join(chunks) for chunks in chunks_per_text] == texts.to_pylist()
    assert max(map(len, chunks_per_text[2])) < arrays.SLICE_BYTES + 1000


@pytest.mark.parametrize("module", [decontamination, near_duplicates])
def test_chunking_does_not_affect_tokenization(texts, module):
    words, offsets = arrays.tokenize_in_chunks(module._word_lists, texts)
    assert arrays.list_array(offsets, words).equals(module._word_lists(texts))


def test_chunking_does_not_affect_deobfuscation(texts):
    unchunked = deobfuscation._deobfuscate_chunks(texts, UNTRAINED_MODEL)
    assert deobfuscation.deobfuscate(texts, UNTRAINED_MODEL).equals(unchunked)


def cut_pieces(batch: pa.RecordBatch) -> list:
    chunks = repeated_passages._iter_overlapping_chunks(batch, 100)
    return [
        repeated_passages._split_into_pieces(chunk, 100, np.empty(0, np.int64))
        for chunk in chunks
    ]


@pytest.mark.parametrize(
    "work",
    [
        cut_pieces,
        lambda batch: list(character_model._count_ngrams([batch])),
        lambda batch: deobfuscation.deobfuscate(batch["text"], UNTRAINED_MODEL),
        lambda batch: list(near_duplicates.shingle_sets(batch["text"], 5)),
    ],
)
def test_peak_memory_is_small_multiple_of_input_size(work):
    batch = pa.record_batch(
        {"doc_id": [1], "text": [f"{generate_text(random.Random(1), 5000)} " * 300]}
    )
    arrays.folded_alphanumerics()
    tracemalloc.start()
    try:
        work(batch)
        assert tracemalloc.get_traced_memory()[1] < 12 * batch.nbytes
    finally:
        tracemalloc.stop()
