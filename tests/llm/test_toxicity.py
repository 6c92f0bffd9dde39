"""The insults and threats in this module are synthetic test data."""

import pytest

from placesieve.llm.toxicity import ToxicityModel, drop_toxic
from placesieve.llm.toxicity_grammar import INSULT_WEIGHTS
from placesieve.llm.toxicity_lexicon import train_toxicity_model
from placesieve.llm.transducers import Arc, Transducer, compose
from tests.llm.corpus import (
    documents,
    preserves_columns,
    labels,
    create_edge_case_documents,
    generate_text,
)


def test_composition_selects_jointly_optimal_path():
    case_variants = Transducer(
        0, lambda _, letter: [Arc(0, letter, 0.9), Arc(0, letter.upper(), 0.5)]
    )
    ends_in_capital = Transducer(
        False, lambda _, letter: [Arc(letter.isupper(), letter * 2, 0.1)], is_final=bool
    )
    path = compose(case_variants, ends_in_capital).best_path("ab" * 1000)
    assert [arc.output for arc in path[-3:]] == ["bb", "aa", "BB"]
    assert [arc.weight for arc in path[-3:]] == pytest.approx([0.09, 0.09, 0.05])


def test_score_depends_on_clause_context(spark):
    toxic = [
        "You are an IDIOT.",
        "you’re trash",
        "Pathetic, you are",
        "I will kill you",
        "No, you idiot",
        "It is not. You moron",
        'A 5" nail. You idiot',
        'A 5" nail. You idiot. A 6" nail.',
        'He left."\nYou idiot. "Fine."',
        '"Fine." You idiot',
        "Du bist ein Trottel",
        f"{generate_text(1, 20_000)}. idiot",
    ]
    non_toxic = [
        "You are not an idiot.",
        "Take out the trash. You know where",
        "I will never kill you",
        "I will kill the process",
        "Cigarettes kill you",
        "The referee called him an idiot",
        'The sign read "Go away. You idiot!" in red',
        'A 5" sign read "you idiot number 1" on gate 2',
        '"You idiot" was on it',
        "idiotic idioms",
    ]
    docs_df = documents(spark, enumerate(toxic + non_toxic))
    toxicity_by_text = {
        row["text"]: row["toxicity"] for row in ToxicityModel().score(docs_df).collect()
    }
    assert [
        text for text, toxicity in toxicity_by_text.items() if toxicity["score"] >= 0.3
    ] == toxic
    assert toxicity_by_text["I will never kill you"]["matches"] == [
        ("kill", "threat", True, True, False, pytest.approx(0.095))
    ]


def test_learns_new_insults_from_labels_but_not_from_near_duplicates(spark):
    clean = [
        f"{generate_text(n, 30)} garbage {generate_text(n + 2000, 5)}"
        for n in range(400)
    ]
    insulting = [
        f"{generate_text(n + 4000, 15)} zorblat {generate_text(n + 5000, 15)}"
        for n in range(25)
    ]
    near_duplicates = [f"the harmless quince is an idiot {n}" for n in range(25)]
    docs_df = documents(spark, enumerate(clean + insulting + near_duplicates))
    model = train_toxicity_model(
        docs_df, labels(spark, [(n, int(n >= 400)) for n in range(450)])
    )
    assert set(model.insults) - set(INSULT_WEIGHTS) == {"zorblat"}
    assert model.insults["zorblat"] > 0.9 and model.insults["garbage"] < 0.01


def test_learns_stem_by_pooling_rare_inflections(spark):
    suffixes = [vowel + consonant for vowel in "aeiou" for consonant in "mnr"]
    clean = [
        f"{generate_text(n, 30)} {'zörblatine' if n < 40 else ''} {generate_text(n + 2000, 5)}"
        for n in range(400)
    ]
    inflected = [
        f"{generate_text(n + 4000, 15)} zörblat{suffix} {generate_text(n + 5000, 15)}"
        for n, suffix in enumerate(suffixes)
    ]
    single_common_form = [
        f"{generate_text(n + 6000, 15)} loser {generate_text(n + 7000, 15)}"
        for n in range(25)
    ]
    single_doc_forms = ["idiot " + " ".join(f"quinc{suffix}" for suffix in suffixes)]
    texts = clean + inflected + single_common_form + single_doc_forms
    labels_df = labels(spark, [(n, int(n >= len(clean))) for n in range(len(texts))])
    model = train_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    assert list(model.stems) == ["zörblat"]

    toxic = ["You zörblatesk", "zörblatum"]
    non_toxic = [
        "You are no zörblatesk",
        "You zörblatine",
        "You zörblatographer",
        "He loses you",
        "You quincam",
    ]
    filtered_df = drop_toxic(documents(spark, enumerate(toxic + non_toxic)), model, 0.3)
    assert [row["text"] for row in filtered_df.collect()] == non_toxic


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = create_edge_case_documents(
        spark, [(None, "you idiot"), (1, "idiot " * 20_000)]
    )
    model = train_toxicity_model(
        docs_df, labels(spark, [(1, 1), (1, 0), (3, 0), (4, None), (None, 1), (99, 1)])
    )
    result_df = drop_toxic(docs_df, model, 0.3)
    rows = result_df.collect()
    assert len(rows) == 11 and preserves_columns(result_df, rows)


def test_keeps_default_lexicon_without_labels(spark):
    model = train_toxicity_model(documents(spark, []), labels(spark, []))
    assert model.insults == pytest.approx(INSULT_WEIGHTS)
    assert model.score(documents(spark, [])).collect() == []
