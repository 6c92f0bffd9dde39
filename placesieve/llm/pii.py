"""Detect personally identifiable information (PII) with weak supervision, using only DataFrame expressions.

Permissive patterns generate candidate spans, and regex, gazetteer and context labelers vote on each one
(:mod:`placesieve.llm.pii_kinds`). The first pass over the corpus counts combinations of votes and shape features,
at most 432 per PII kind. Expectation-maximisation estimates each labeler's reliability from these counts, and
a span classifier is trained on the resulting soft labels (:mod:`placesieve.llm.weak_supervision`). A second pass
applies the classifier. Document text is never shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    coalesce,
    concat,
    exp,
    flatten,
    greatest,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from placesieve.llm.arrays import bind_once, exclusive_scan
from placesieve.llm.documents import text_as_utf8
from placesieve.llm.pii_kinds import PII_KINDS, PiiKind
from placesieve.llm.weak_supervision import estimate_reliabilities, train_classifier

# Prior accuracy of each labeler, before fitting on the corpus.
LABELER_PRIORS = {"regex": 0.8, "gazetteer": 0.85, "context": 0.85}

_SHAPE_FEATURES = ("stands_alone", "follows_sign", "is_grouped", "is_long")
_CONTEXT_CHARACTERS = 40


def _extract_signals(
    kind: PiiKind, span: Column, left_context: Column, right_context: Column
) -> Column:
    """Return an array of the labeler votes, in ``LABELER_PRIORS`` order, followed by the ``_SHAPE_FEATURES``."""
    votes = (
        kind.regex.vote(span),
        kind.gazetteer.vote(span),
        kind.context.vote(left_context),
    )
    shape_features = (
        ~left_context.rlike(r"\S\z") & ~right_context.rlike(r"[^\s.,;]"),
        left_context.rlike(r"[:=][ \"']*+\z"),
        span.rlike("[ .-]"),
        length(span) >= 16,
    )
    return array(*votes, *(feature.cast("int") for feature in shape_features))


def _find_candidates(text: Column, kind: PiiKind, kind_idx: int) -> Column:
    """Find candidate spans of one kind, deriving offsets from the lengths of the matches and the gaps between them."""

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def build_candidate(gap_start: Column, i: Column) -> Column:
            start = gap_start + length(gaps[i])
            signals = bind_once(
                right(gaps[i], lit(_CONTEXT_CHARACTERS)),
                lambda left_context: _extract_signals(
                    kind, matches[i], left_context, left(gaps[i + 1], lit(1))
                ),
            )
            fields = {
                "start": start,
                "kind": lit(kind_idx),
                "end": start + length(matches[i]),
                "signals": signals,
            }
            return when(
                kind.check(matches[i]),
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        lengths = transform(matches, lambda span, i: length(gaps[i]) + length(span))
        return array_compact(transform(exclusive_scan(lengths, add), build_candidate))

    return bind_once(
        regexp_extract_all(text, lit(kind.pattern), 0),
        lambda matches: when(
            size(matches) > 0,
            bind_once(
                split(text, kind.pattern), lambda gaps: build_candidates(matches, gaps)
            ),
        ),
    )


def _find_all_candidates(kinds: Sequence[PiiKind]) -> Column:
    """Return a document's candidate spans as structs of ``start``, ``kind`` index, ``end`` and ``signals``."""

    def search(text: Column, has_digit: Column) -> Column:
        candidates_by_kind = [
            when(
                has_digit if kind.needs == "0" else text.contains(kind.needs),
                _find_candidates(text, kind, kind_idx),
            )
            for kind_idx, kind in enumerate(kinds)
        ]
        return flatten(array_compact(array(*candidates_by_kind)))

    return bind_once(
        text_as_utf8(),
        lambda text: bind_once(
            text.rlike("[0-9]"), lambda has_digit: search(text, has_digit)
        ),
    )


def _with_running_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return ``func(spans, max_ends)``, where ``max_ends[i]`` is the maximum end offset of the spans before ``i``."""
    return bind_once(
        spans,
        lambda bound_spans: bind_once(
            exclusive_scan(bound_spans["end"], greatest),
            lambda max_ends: func(bound_spans, max_ends),
        ),
    )


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler reliabilities and span classifier weights for each PII kind."""

    kinds: Sequence[PiiKind]
    reliabilities: dict[str, dict[str, float]]
    weights: list[list[float]]

    @classmethod
    def fit(cls, docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS) -> Self:
        """Fit the model on all candidates in ``docs``. Kinds with no candidates keep their prior reliabilities."""
        signal_counts = (
            docs.select(inline(_find_all_candidates(kinds)))
            .groupBy("kind", "signals")
            .count()
            .collect()
        )
        reliabilities, weights = {}, []
        for kind_idx, kind in enumerate(kinds):
            kind_rows = sorted(
                [*row["signals"], row["count"]]
                for row in signal_counts
                if row["kind"] == kind_idx
            )
            matrix = np.array(kind_rows, float).reshape(
                -1, len(LABELER_PRIORS) + len(_SHAPE_FEATURES) + 1
            )
            votes = matrix[:, : len(LABELER_PRIORS)]
            shape_features = matrix[:, len(LABELER_PRIORS) : -1]
            counts = matrix[:, -1]
            kind_reliabilities = estimate_reliabilities(
                votes, counts, list(LABELER_PRIORS.values())
            )
            reliabilities[kind.name] = dict(
                zip(LABELER_PRIORS, kind_reliabilities.tolist(), strict=True)
            )
            weights.append(
                train_classifier(
                    votes, shape_features, counts, kind_reliabilities
                ).tolist()
            )
        return cls(kinds, reliabilities, weights)

    def annotate(self, docs: DataFrame, threshold: float = 0.65) -> DataFrame:
        """Add ``pii_spans`` (``kind``, ``start``, ``end``, ``is_base``, ``probability``), sorted by start and then kind.

        Offsets are 0-based code point positions with exclusive ends. Spans of a base kind are always included. Other
        spans are included if their probability is at least ``threshold`` and they are not nested in an earlier span.
        Rows are processed independently, regardless of id. Null or empty text has no spans, and an existing
        ``pii_spans`` column is overwritten.
        """
        kind_names = lit([kind.name for kind in self.kinds])
        is_base = lit([kind.base for kind in self.kinds])

        def classify(candidate: Column) -> Column:
            kind_idx = candidate["kind"]
            terms = zip_with(
                array_append(candidate["signals"], 1),
                lit(self.weights)[kind_idx],
                lambda x, w: x * w,
            )
            return struct(
                kind_names[kind_idx].alias("kind"),
                candidate["start"].alias("start"),
                candidate["end"].alias("end"),
                is_base[kind_idx].alias("is_base"),
                (
                    1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, x: acc + x)))
                ).alias("probability"),
            )

        def drop_nested_spans(spans: Column, max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["is_base"] | (span["end"] > max_ends[i])
            )

        classified_spans = transform(
            sort_array(_find_all_candidates(self.kinds)), classify
        )
        accepted_spans = F.filter(
            classified_spans,
            lambda span: span["is_base"] | (span["probability"] >= threshold),
        )
        return docs.withColumn(
            "pii_spans", _with_running_max_end(accepted_spans, drop_nested_spans)
        )


def detect_pii(docs: DataFrame) -> DataFrame:
    """Fit a :class:`PiiModel` on ``docs`` and use it to annotate them. Empty input produces empty output."""
    return PiiModel.fit(docs).annotate(docs)


def redact(text: Column, spans: Column) -> Column:
    """Replace each of the text's ``pii_spans`` with ``[kind]``. Overlapping spans share a single placeholder."""

    def build_redacted_text(spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            segment = concat(
                substr(text, prev_end + 1, span["start"] - prev_end),
                lit("["),
                span["kind"],
                lit("]"),
            )
            return when(span["start"] >= prev_end, segment)

        suffix = substr(text, coalesce(array_max(spans["end"]), lit(0)) + 1)
        return concat(array_join(zip_with(spans, max_ends, build_segment), ""), suffix)

    return _with_running_max_end(spans, build_redacted_text)
