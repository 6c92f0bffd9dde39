"""Clause-level toxicity scoring with a weighted finite-state grammar (:mod:`placesieve.llm.toxicity_grammar`).

A match's weight is its lexicon weight multiplied by the grammar's context factor. Matches are combined as independent
evidence (noisy-OR), so one clear insult flags a text regardless of its length. Scoring requires no shuffle.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import from_arrow_type

from placesieve.llm.documents import text_as_utf8
from placesieve.llm.tokens import TokenBatch, iter_text_chunks, tokenize_texts
from placesieve.llm.toxicity_grammar import (
    INSULT_WEIGHTS,
    ROLE_BY_WORD,
    VIOLENCE,
    Match,
    TokenRole,
    build_abuse_grammar,
)
from placesieve.llm.transducers import Transducer

_FLAG_FIELDS = dict.fromkeys(["aimed", "negated", "reported"], pa.bool_())
_MATCH_TYPE = pa.struct(
    {"word": pa.string(), "kind": pa.string(), **_FLAG_FIELDS, "weight": pa.float64()}
)
_RESULT_TYPE = pa.struct({"score": pa.float64(), "matches": pa.list_(_MATCH_TYPE)})

# Allowed suffix lengths, in characters, when matching an inflected form to its stem.
SUFFIX_LENGTHS = range(1, 6)


def tokenize_for_grammar(texts: pa.Array) -> TokenBatch:
    """Tokenize texts into lowercase words and punctuation, replacing each newline with a pilcrow."""
    tokens = tokenize_texts(pc.replace_substring(texts, "\n", "¶"))
    lowercased = pc.utf8_lower(tokens.vocabulary).dictionary_encode()
    return TokenBatch(
        lowercased.dictionary,
        lowercased.indices.to_numpy().take(tokens.codes),
        tokens.bounds,
    )


def _find_paired_quotes(tokens: TokenBatch, quote_positions: np.ndarray) -> np.ndarray:
    """Return the subset of ``quote_positions`` that form opening and closing pairs.

    A quotation must close on the line where it opens, and a quote mark after a number, as in 5", cannot open one.
    This prevents an unmatched quote mark from turning the rest of a text into reported speech.
    """
    line_ends = np.flatnonzero(tokens.codes == tokens.vocabulary.index("¶").as_py())
    line_ids = line_ends.searchsorted(quote_positions) + tokens.bounds.searchsorted(
        quote_positions, "right"
    )
    follows_number = pc.utf8_is_digit(
        tokens.vocabulary.take(tokens.codes[quote_positions - 1])
    ).to_numpy(False)
    can_open = ~follows_number | np.isin(quote_positions, tokens.bounds)
    is_paired = np.zeros(len(quote_positions), bool)
    for i in np.flatnonzero(can_open[:-1] & (np.diff(line_ids) == 0)).tolist():
        if not is_paired[i]:
            is_paired[i : i + 2] = True
    return quote_positions[is_paired]


def _find_clause_bounds(tokens: TokenBatch, roles: np.ndarray) -> np.ndarray:
    """Return the token offsets of clause boundaries, keeping each quotation within a single clause.

    Modifies ``roles`` in place: unpaired quote marks become ``WORD`` and stops inside a quotation become ``BREAK``.
    """
    quote_positions = np.flatnonzero(roles == TokenRole.QUOTE)
    paired_quotes = _find_paired_quotes(tokens, quote_positions)
    roles[np.setdiff1d(quote_positions, paired_quotes)] = TokenRole.WORD
    stop_positions = np.flatnonzero(roles == TokenRole.STOP)
    is_quoted = paired_quotes.searchsorted(stop_positions) % 2 == 1
    roles[stop_positions[is_quoted]] = TokenRole.BREAK
    return np.union1d(tokens.bounds, stop_positions[~is_quoted] + 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity scorer.

    ``insults`` maps words to weights, and ``background`` is the probability that a text with no matches is toxic.
    An unlisted word also counts as an insult if it consists of one of the ``stems`` plus a short suffix, in which
    case it takes the weight of the longest matching stem.
    """

    insults: Mapping[str, float] = field(default_factory=INSULT_WEIGHTS.copy)
    background: float = 0.01
    stems: Mapping[str, float] = field(default_factory=dict)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``toxicity`` struct column with a ``score`` from 0 to 1 and the ``matches`` found in the full text.

        Null or empty text has no matches and gets the background score. All rows are preserved and scored
        independently. An existing ``toxicity`` column is overwritten.
        """
        grammar = build_abuse_grammar()

        def score_batch(texts: pa.Array) -> pa.Array:
            doc_matches = [
                matches
                for chunk in iter_text_chunks(texts)
                for matches in self._matches(grammar, chunk)
            ]
            return pa.array(
                [(self._combine(matches), matches) for matches in doc_matches],
                _RESULT_TYPE,
            )

        return docs.withColumn(
            "toxicity",
            arrow_udf(score_batch, from_arrow_type(_RESULT_TYPE))(text_as_utf8()),
        )

    def _combine(self, matches: list[dict]) -> float:
        return 1 - (1 - self.background) * math.prod(
            1 - match["weight"] for match in matches
        )

    def _forms(self, vocabulary: pa.Array) -> dict[str, float]:
        """Map each vocabulary word that is an inflected form of a stem to that stem's weight."""
        stems = pa.array(list(self.stems), pa.large_string())
        form_weights = {}
        for suffix_len in reversed(SUFFIX_LENGTHS if self.stems else []):
            forms = vocabulary.filter(
                pc.is_in(pc.utf8_slice_codeunits(vocabulary, 0, -suffix_len), stems)
            )
            form_weights |= {
                word: self.stems[word[:-suffix_len]] for word in forms.to_pylist()
            }
        return form_weights

    def _matches(self, grammar: Transducer, texts: pa.Array) -> list[list[dict]]:
        """Return the matches for each text, running the grammar only on clauses with an insult or a violent verb."""
        tokens = tokenize_for_grammar(texts)
        weights = {**self._forms(tokens.vocabulary), **self.insults, **VIOLENCE}
        lexicon = (
            dict.fromkeys(weights, TokenRole.INSULT)
            | dict.fromkeys(VIOLENCE, TokenRole.VIOLENCE)
            | ROLE_BY_WORD
        )
        entry_ids = (
            pc.index_in(tokens.vocabulary, pa.array(list(lexicon), pa.large_string()))
            .fill_null(-1)
            .to_numpy()
        )
        roles = np.array([*lexicon.values(), TokenRole.WORD], np.uint8)[entry_ids].take(
            tokens.codes
        )
        clause_bounds = _find_clause_bounds(tokens, roles)
        hit_positions = np.flatnonzero(
            (roles == TokenRole.INSULT) | (roles == TokenRole.VIOLENCE)
        )
        matches = [[] for _ in range(len(texts))]
        for clause_idx in np.unique(clause_bounds.searchsorted(hit_positions, "right")):
            start = clause_bounds[clause_idx - 1]
            end = clause_bounds[clause_idx]
            text_matches = matches[tokens.bounds.searchsorted(start, "right") - 1]
            for position, arc in enumerate(
                grammar.best_path(roles[start:end].tolist()), start
            ):
                if isinstance(arc.output, Match):
                    word = tokens.vocabulary[tokens.codes[position]].as_py()
                    text_matches.append(
                        {
                            "word": word,
                            **arc.output._asdict(),
                            "weight": weights[word] * arc.weight,
                        }
                    )
        return matches


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving the input schema."""
    scored_df = model.score(docs.select("text", struct("*").alias("row")))
    return scored_df.where(col("toxicity.score") < threshold).select("row.*")
