"""All names, numbers, addresses and credentials in this module are synthetic test data."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from placesieve.llm.pii import PiiModel, detect_pii, redact
from placesieve.llm.weak_supervision import estimate_reliabilities, train_classifier
from tests.llm.corpus import documents, preserves_columns, create_edge_case_documents


def passes_luhn(span: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", span)][::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 9 <= len(re.findall("[0-9]", span)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes_on_edge_cases_and_random_text(spark):
    rng = random.Random(1)
    parts = "a@b.c _ . . @ - + 😀 é 0 00 1 25 255 256 1.2.3.4 4111111111111111 4111-1111 +49(30) 555-0199 x".split()
    texts = [
        "".join(rng.choices([*parts, " ", " ", "\n"], k=rng.randint(1, 25)))
        for _ in range(1500)
    ]
    texts += [
        "1" * 3000,
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "😀 a@b.cd 10.0.0.1 " * 3000,
        "a@b.c_d@e.f",
    ]
    result_df = detect_pii(create_edge_case_documents(spark, enumerate(texts)))
    rows = result_df.collect()
    for row in rows:
        assert [
            span[:3] for span in row["pii_spans"] if span["is_base"]
        ] == find_reference_spans(row["text"] or "")
    assert {span["kind"] for row in rows for span in row["pii_spans"]} >= set(
        REFERENCE_DETECTORS
    )
    assert preserves_columns(result_df, rows, "pii_spans")


def test_classifier_adds_spans_supported_by_labeling_functions(spark):
    expected = {
        "Dear Maria Garcia, welcome": "Dear [name], welcome",
        "we met Thomas Müller in New York": "we met [name] in New York",
        "call (415) 555-0134 today": "call [local_phone] today",
        "phone: +1 (415) 555-0134.": "phone: [phone].",
        "my SSN is 219-09-9999": "my SSN is [national_id]",
        "IBAN DE89 3704 0044 0532 0130 01 please": "IBAN [bank_account] please",
        "password=a1b2c3d4e5f6a7b8 😀 x@y.org": "password=[credential] 😀 [email]",
        "they live at 12 Maple Street now": "they live at [street_address] now",
    }
    non_pii = [
        "order 415-555-0134",
        "commit a1b2c3d4e5f6a7b8",
        "on 2020-03-24",
        "12 Angry Men",
        "John Doe",
        "",
        None,
    ]
    annotated_df = detect_pii(documents(spark, enumerate([*expected, *non_pii])))
    redacted_df = annotated_df.select("text", redact(col("text"), col("pii_spans")))
    assert dict(redacted_df.collect()) == expected | {text: text for text in non_pii}


def test_empty_input_keeps_prior_reliabilities(spark):
    model = PiiModel.fit(documents(spark, []))
    assert model.reliabilities["name"] == pytest.approx(
        {"regex": 0.8, "gazetteer": 0.85, "context": 0.85}
    )
    assert model.annotate(documents(spark, [])).collect() == []


def test_recovers_reliabilities_without_labels_and_classifier_beats_majority_vote():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.75, 0.55, 0.85])
    y_true = rng.choice([-1, 1], 20_000)
    votes = y_true[:, None] * np.where(rng.random((20_000, 4)) < reliabilities, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    feature = (y_true > 0) ^ (rng.random(20_000) < 0.03)
    patterns, counts = np.unique(
        np.column_stack([votes, feature]), axis=0, return_counts=True
    )

    estimated = estimate_reliabilities(patterns[:, :4], counts, [0.7] * 4, caution=0)
    assert estimated == pytest.approx(reliabilities, abs=0.02)
    weights = train_classifier(patterns[:, :4], patterns[:, 4:], counts, estimated)
    y_pred = np.column_stack([votes, feature, np.ones(20_000)]) @ weights > 0
    assert (
        np.mean(y_pred == (y_true > 0))
        > np.mean((votes.sum(1) > 0) == (y_true > 0)) + 0.04
    )
