"""Language-agnostic learning of an insult lexicon from document-level labels.

Spark computes each word's document frequency in toxic and clean documents. Occurrences of the words that skew toxic
are then deduplicated to one document per distinct context and label, so duplicate texts count only once. A word is
added to the lexicon if its occurrences pass a likelihood-ratio test, and its weight is fitted with a noisy-OR model.

In inflected languages, each form of an insult may be too rare to pass on its own. Words that differ only by a short
suffix therefore also pool their evidence by stem, and an accepted stem covers forms absent from the training data.
"""

import math
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    greatest,
    left,
    length,
    lit,
)

from placesieve.llm.documents import sample_labelled_documents
from placesieve.llm.tables import store
from placesieve.llm.tokens import TokenBatch, iter_text_chunks
from placesieve.llm.toxicity import SUFFIX_LENGTHS, ToxicityModel, tokenize_for_grammar
from placesieve.llm.toxicity_grammar import INSULT_WEIGHTS, ROLE_BY_WORD, VIOLENCE
from placesieve.operators.joins import join_many_to_one

_MIN_TOXIC_DOCS = 3
# Assumed toxic rate of documents containing a true insult, and the log-likelihood ratio required to accept a word.
# At this threshold, a vocabulary of 100,000 benign words is expected to yield fewer than one false positive.
_INSULT_PRECISION = 0.9
_EVIDENCE_THRESHOLD = 12.0
# Prior weight of a newly learned insult, and the strength of a prior as a pseudo-count of documents.
_NEW_WEIGHT, _PRIOR_DOCS = 0.8, 2
# Minimum stem length, minimum toxic forms for a candidate stem, and maximum votes one document can give a stem.
_MIN_STEM_LETTERS = 3
_MIN_TOXIC_FORMS = 5
_FORMS_PER_DOC = 3


def _tokenize_labelled_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[TokenBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        sample_keys = batch["draw"].to_numpy()
        for texts in iter_text_chunks(batch["text"], 4 << 20):
            yield tokenize_for_grammar(texts), labels[: len(texts)], sample_keys[
                : len(texts)
            ]
            labels = labels[len(texts) :]
            sample_keys = sample_keys[len(texts) :]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for tokens, labels, _ in _tokenize_labelled_batches(batches):
        pairs = np.sort(tokens.owners << 32 | tokens.codes)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        counts = np.bincount(
            2 * pairs.astype(np.int32) + labels[pairs >> 32],
            minlength=2 * len(tokens.vocabulary),
        )
        words = tokens.vocabulary.cast(pa.string())
        yield pa.record_batch(
            [words, counts[::2], counts[1::2]], ["word", "clean", "toxic"]
        )


def _count_words_by_label(sample_df: DataFrame) -> DataFrame:
    """Count ``toxic`` and ``clean`` documents per ``word``, excluding words with another role in the grammar."""
    grouped = sample_df.mapInArrow(
        _count_document_frequencies, "word string, clean long, toxic long"
    ).groupBy("word")
    counts_df = grouped.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    return counts_df.filter(
        col("word").rlike(r"\p{L}") & ~col("word").isin([*ROLE_BY_WORD, *VIOLENCE])
    )


def _find_candidate_words(counts_df: DataFrame) -> list[str]:
    candidates_df = counts_df.filter(
        col("toxic") >= greatest("clean", lit(_MIN_TOXIC_DOCS))
    )
    return candidates_df.select("word").toArrow()["word"].to_pylist()


def _find_candidate_stems(counts_df: DataFrame) -> dict[str, list[str]]:
    """Map each stem whose forms skew toxic to all its forms. Each form has one vote, split across its documents.

    A stem must be the longest common prefix of its forms, since a shorter one would match unrelated words.
    """
    stems = array(
        *(left("word", length("word") - suffix_len) for suffix_len in SUFFIX_LENGTHS)
    )
    forms_df = counts_df.withColumn("stem", explode(stems)).filter(
        length("stem") >= _MIN_STEM_LETTERS
    )
    toxic_votes = F.sum(col("toxic") / (col("toxic") + col("clean")))
    is_candidate = toxic_votes >= greatest(count("*") / 2, lit(_MIN_TOXIC_FORMS))
    candidates_df = store(
        forms_df.groupBy("stem").agg(is_candidate.alias("leans")).filter("leans")
    )
    stem_forms_df = (
        join_many_to_one(forms_df, candidates_df, ["stem"])
        .groupBy("stem")
        .agg(collect_list("word"))
    )
    return {
        stem: words
        for stem, words in stem_forms_df.collect()
        if commonprefix(words) == stem
    }


def _collect_occurrences(sample_df: DataFrame, candidates: list[str]) -> pa.Table:
    """Collect candidate word occurrences, deduplicated by context and label.

    Each row has the ``word`` as an index into ``candidates``, and the document's ``draw`` and ``label``.
    """

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_array = pa.array(candidates, pa.large_string())
        for tokens, labels, sample_keys in _tokenize_labelled_batches(batches):
            word_ids = (
                pc.index_in(tokens.vocabulary, candidate_array)
                .fill_null(-1)
                .to_numpy()
                .take(tokens.codes)
            )
            positions = np.flatnonzero(word_ids >= 0)
            doc_ids = tokens.bounds.searchsorted(positions, "right") - 1
            neighbours = (
                np.clip(
                    positions + step,
                    tokens.bounds[doc_ids],
                    tokens.bounds[doc_ids + 1] - 1,
                )
                for step in (-1, 1)
            )
            context = [
                tokens.vocabulary.take(tokens.codes[indices]).cast(pa.string())
                for indices in neighbours
            ]
            columns = [
                word_ids[positions],
                *context,
                labels[doc_ids],
                sample_keys[doc_ids],
            ]
            yield pa.record_batch(columns, ["word", "before", "after", "label", "draw"])

    occurrences_df = sample_df.mapInArrow(
        find_occurrences, "word int, before string, after string, label int, draw long"
    )
    contexts_df = occurrences_df.groupBy("word", "before", "after", "label").agg(
        F.min("draw").alias("draw")
    )
    deduplicated = contexts_df.select("word", "draw", "label").distinct().toArrow()
    return deduplicated.sort_by([("word", "ascending"), ("draw", "ascending")])


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray | int, toxic_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of a word's counts under the insult hypothesis versus the base toxic rate."""
    precision = max(_INSULT_PRECISION, toxic_rate)
    return toxic_counts * math.log(precision / toxic_rate) + clean_counts * math.log(
        (1 - precision) / (1 - toxic_rate)
    )


def _select_words(
    accepted: np.ndarray,
    word_ids: np.ndarray,
    doc_ids: np.ndarray,
    clean_counts: np.ndarray,
    n_toxic: int,
    n_clean: int,
) -> np.ndarray:
    """Accept words that meet the threshold, then greedily add those that best cover the remaining toxic documents."""
    toxic_counts = np.bincount(word_ids, minlength=len(clean_counts))
    toxic_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    accepted = accepted | (
        _log_likelihood_ratio(toxic_counts, clean_counts, toxic_rate)
        >= _EVIDENCE_THRESHOLD
    )
    while True:
        covered_docs = np.unique(doc_ids[accepted[word_ids]])
        n_uncovered = n_toxic - len(covered_docs)
        uncovered_counts = np.bincount(
            word_ids[~np.isin(doc_ids, covered_docs)], minlength=len(clean_counts)
        )
        llr = _log_likelihood_ratio(
            uncovered_counts,
            clean_counts,
            (n_uncovered + 1) / (n_uncovered + n_clean + 2),
        )
        llr = np.where(
            uncovered_counts > 1,
            llr + _log_likelihood_ratio(toxic_counts - uncovered_counts, 0, toxic_rate),
            0,
        )
        if llr.max() < _EVIDENCE_THRESHOLD:
            return accepted
        accepted[llr.argmax()] = True


def _select_stems(
    stem_forms: dict[str, np.ndarray],
    word_ids: np.ndarray,
    doc_ids: np.ndarray,
    clean_counts: np.ndarray,
    toxic_rate: float,
) -> dict[str, np.ndarray]:
    """Return the accepted stems in rank order, each with the forms not already assigned to a higher-ranked stem.

    Each form has one vote regardless of frequency, and votes per document are capped. This prevents a single common
    insult or a single long text from getting a stem accepted.
    """
    totals = np.bincount(word_ids, minlength=len(clean_counts)) + clean_counts
    unassigned = np.ones(len(clean_counts), bool)

    def score_forms(form_ids: np.ndarray) -> float:
        mask = np.isin(word_ids, form_ids)
        toxic_votes = np.minimum(
            np.bincount(doc_ids[mask], 1 / totals[word_ids[mask]]), _FORMS_PER_DOC
        ).sum()
        return _log_likelihood_ratio(
            toxic_votes, (clean_counts[form_ids] / totals[form_ids]).sum(), toxic_rate
        )

    accepted_stems = {}
    for stem in sorted(
        stem_forms, key=lambda stem: (-score_forms(stem_forms[stem]), -len(stem), stem)
    ):
        form_ids = stem_forms[stem][unassigned[stem_forms[stem]]]
        if score_forms(form_ids) >= _EVIDENCE_THRESHOLD:
            accepted_stems[stem], unassigned[form_ids] = form_ids, False
    return accepted_stems


def _fit_noisy_or_weights(
    priors: np.ndarray,
    word_ids: np.ndarray,
    doc_ids: np.ndarray,
    clean_counts: np.ndarray,
) -> np.ndarray:
    """Estimate the probability that each word alone makes a document toxic, using expectation-maximisation."""
    weights = priors
    totals = np.bincount(word_ids, minlength=len(clean_counts)) + clean_counts
    for _ in range(200):
        p_toxic = -np.expm1(np.bincount(doc_ids, np.log1p(-weights[word_ids])))
        expected_counts = np.bincount(
            word_ids, weights[word_ids] / p_toxic[doc_ids], minlength=len(clean_counts)
        )
        weights = (expected_counts + _PRIOR_DOCS * priors) / (totals + _PRIOR_DOCS)
    return weights


def _fit_lexicon_weights(
    candidates: list[str],
    accepted: np.ndarray,
    stem_forms: dict[str, np.ndarray],
    word_ids: np.ndarray,
    doc_ids: np.ndarray,
    clean_counts: np.ndarray,
) -> ToxicityModel:
    """Fit weights for the accepted words and stems.

    A form shares its stem's weight unless it is a built-in insult or occurs often in clean documents.
    """
    often_clean = clean_counts >= np.maximum(
        np.bincount(word_ids, minlength=len(clean_counts)) / 2, _MIN_TOXIC_DOCS
    )
    has_own_weight = often_clean | np.array(
        [word in INSULT_WEIGHTS for word in candidates]
    )
    entry_ids = np.arange(len(candidates))
    accepted = accepted.copy()
    for entry_id, form_ids in enumerate(stem_forms.values(), len(candidates)):
        entry_ids[form_ids[~has_own_weight[form_ids]]], accepted[form_ids] = (
            entry_id,
            True,
        )
    priors = np.array(
        [INSULT_WEIGHTS.get(term, _NEW_WEIGHT) for term in [*candidates, *stem_forms]]
    )
    mask = accepted[word_ids]
    weights = _fit_noisy_or_weights(
        priors,
        entry_ids[word_ids[mask]],
        doc_ids[mask],
        np.bincount(entry_ids, clean_counts, len(priors)),
    )
    insult_ids = np.flatnonzero(accepted & (entry_ids < len(candidates)))
    stem_weights = dict(
        zip(stem_forms, weights[len(candidates) :].tolist(), strict=True)
    )
    return ToxicityModel(
        {candidates[word_id]: weights.item(word_id) for word_id in insult_ids},
        stems=stem_weights,
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_training_docs: int = 30_000, seed: int = 0
) -> ToxicityModel:
    """Extend and reweight the built-in insult lexicon using ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Training uses a seeded sample of at most ``max_training_docs`` documents, which bounds the candidates and
    occurrences collected to the driver. Labels other than 0 and 1 and labels with no matching document are ignored.
    If no labels remain, the built-in lexicon is unchanged.
    """
    sample_df = store(sample_labelled_documents(docs, labels, max_training_docs, seed))
    label_counts = dict(sample_df.groupBy("label").count().collect())
    n_toxic = label_counts.get(1, 0)
    n_clean = label_counts.get(0, 0)
    counts_df = store(_count_words_by_label(sample_df))
    candidate_stems = _find_candidate_stems(counts_df)
    candidates = sorted(
        set(INSULT_WEIGHTS).union(
            _find_candidate_words(counts_df), *candidate_stems.values()
        )
    )
    word_ids, sample_keys, is_toxic = (
        column.to_numpy()
        for column in _collect_occurrences(sample_df, candidates).columns
    )
    clean_counts = np.bincount(word_ids[is_toxic == 0], minlength=len(candidates))
    word_ids = word_ids[is_toxic == 1]
    toxic_doc_ids = np.unique(sample_keys[is_toxic == 1], return_inverse=True)[1]

    is_built_in = np.array([word in INSULT_WEIGHTS for word in candidates])
    accepted = _select_words(
        is_built_in, word_ids, toxic_doc_ids, clean_counts, n_toxic, n_clean
    )
    word_to_id = {word: word_id for word_id, word in enumerate(candidates)}
    stem_forms = {
        stem: np.sort([word_to_id[word] for word in forms])
        for stem, forms in candidate_stems.items()
    }
    stem_forms = _select_stems(
        stem_forms,
        word_ids,
        toxic_doc_ids,
        clean_counts,
        (n_toxic + 1) / (n_toxic + n_clean + 2),
    )
    return _fit_lexicon_weights(
        candidates, accepted, stem_forms, word_ids, toxic_doc_ids, clean_counts
    )
