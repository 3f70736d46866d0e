"""Test deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import deobfuscation, queries
from daybook.llm.character_model import WORD_BREAK
from daybook.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic, score_toxicity
from tests.helpers import row_multiset, make_df, values
from tests.llm.texts import make_documents, generate_text

INSULTS = ["idiot", "loser", "stupid", "worthless"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Train on a corpus with an insult in every fourth text, plus near-duplicates of one toxic text."""
    rng = random.Random(0)
    texts = {
        n: f"{generate_text(rng, 40)}, good food. {generate_text(rng, 20)}"
        for n in range(400)
    }
    texts |= {
        n: f"{texts[n]} {rng.choice(INSULTS)} {generate_text(rng, 5)}"
        for n in range(0, 400, 4)
    }
    texts |= {
        n: f"bystander {texts[0]} {generate_text(rng, 2)}" for n in range(400, 480, 4)
    }
    labels = [(n, int(n % 4 == 0)) for n in texts] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return ToxicityModel.train(
        make_documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels)
    )


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1d10t", "idiot"),
        ("The L0$3R!!!", "the loser"),
        ("w0rth1e55", "worthless"),
        ("stuuuuuupiiid", "stupid"),
        ("iiddiioott", "idiot"),
        ("the s t u p i d, loser", "the stupid loser"),
        ("is a l o s e r", "is a loser"),
        ("i.d.i.o.t and l-0-s-3-r", "idiot and loser"),
        ("id*ot stu\u200bpid ｌｏｓｅｒ", "idiot stupid loser"),
        ("Good food, gooooood.food", "good food good food"),
        ("in 2026 --- the\nend", "in the end"),
        ("", ""),
    ],
)
def test_deobfuscates_text_and_preserves_plain_words(model, disguised, plain):
    texts = pa.array(["a b", disguised, "c d"])
    assert deobfuscation.deobfuscate(texts, model.characters.value).to_pylist() == [
        "a b",
        plain,
        "c d",
    ]


@settings(deadline=None)
@given(st.text("id1ot0.!", min_size=1, max_size=5))
def test_viterbi_finds_minimum_cost_path(model, word):
    observed = np.array([*map(ord, word), WORD_BREAK])
    offsets = np.array([0, len(word) + 1])
    arc_offsets, symbols, costs = deobfuscation._build_lattice(observed, offsets)

    def compute_path_cost(arcs: tuple[int, ...]) -> float:
        state = np.array([WORD_BREAK])
        total = costs[list(arcs)].sum()
        for symbol in filter(None, symbols[list(arcs)]):
            if not symbol == state[0] == WORD_BREAK:
                state, surprisal = model.characters.value.advance(
                    state, np.array([symbol])
                )
                total += surprisal[0]
        return total

    paths = product(*map(range, arc_offsets[:-1], arc_offsets[1:]))
    paths_by_cost_desc = sorted(
        ((compute_path_cost(arcs), arcs) for arcs in paths), reverse=True
    )
    min_cost_by_decoding = {
        tuple(symbols[list(arcs)]): total for total, arcs in paths_by_cost_desc
    }
    decoded = deobfuscation._viterbi(observed, offsets, model.characters.value)
    assert min_cost_by_decoding[tuple(decoded)] == pytest.approx(
        min(min_cost_by_decoding.values())
    )


@settings(deadline=None)
@given(st.lists(st.text("ab1*!. \n語\0", max_size=9), max_size=6))
def test_deobfuscation_is_independent_of_other_texts_in_batch(model, texts):
    def deobfuscate_batch(batch_texts: list[str]) -> list[str]:
        batch = pa.array(batch_texts, pa.string())
        return deobfuscation.deobfuscate(batch, model.characters.value).to_pylist()

    assert deobfuscate_batch(texts) == [deobfuscate_batch([text])[0] for text in texts]


def test_lexicon_contains_exactly_the_insults(model):
    assert sorted(model.lexicon.weights) == INSULTS


def test_scoring_and_filtering_handle_obfuscation_and_edge_case_rows(spark, model):
    clean_text = generate_text(random.Random(1), 60)
    texts = {
        1: f"{clean_text} stupid loser",
        2: f"{clean_text} 5 t u p 1 d l0000ser",
        3: clean_text,
    }
    texts |= {4: None, 5: " !"}
    texts[6] = (
        f"{generate_text(random.Random(2), 100_000)} {'x1' * 50_000} you 1d10t and l0ser"
    )
    scores = dict(score_toxicity(make_documents(spark, texts), model).collect())
    assert 1 >= scores[1] == scores[2] >= THRESHOLD and scores[6] >= THRESHOLD
    assert 0.1 > scores[3] > scores[4] == scores[5] == 0

    docs = make_documents(
        spark, [(1, texts[1]), (3, clean_text), (3, clean_text), (None, None)]
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and values(
        filtered_df, "doc_id"
    ) == row_multiset(3, 3, None)


@pytest.mark.parametrize("texts", [{}, {1: "you 1d10t", 2: None}])
def test_model_trained_without_labels_drops_no_rows(spark, texts):
    docs = make_documents(spark, texts)
    model_without_labels = ToxicityModel.train(docs, make_df(spark, LABELS_SCHEMA, []))
    assert drop_toxic(docs, model_without_labels).count() == len(texts)


def test_padding_does_not_change_toxicity_score(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rng = random.Random(3)
    trained_model = queries.train_toxicity_model(
        queries.read_table(spark, data_dir, "documents"), data_dir
    )
    texts = {
        n_words: f"{generate_text(rng, n_words)} stupid loser"
        for n_words in (1000, 50_000)
    }
    [score] = values(
        score_toxicity(make_documents(spark, texts), trained_model), "score"
    )
    assert score >= THRESHOLD


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion_matrix = values(held_out_df, "toxic", "predicted")
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.75
    )
