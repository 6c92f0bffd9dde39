"""Pattern grammar for abusive language, composed of five weighted transducers over a clause's token roles.

The first two convert tokens to a :class:`Match`. The other three adjust for context, and a match's weight is the
product of their factors: "you idiot" keeps its full weight, while "not an idiot" and "he called me an idiot" are
heavily discounted.
"""

from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

from placesieve.llm.transducers import Arc, Transducer, compose


class TokenRole(IntEnum):
    """The role of a word or punctuation mark in a clause."""

    WORD = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    TARGET = 4
    NEGATION = 5
    REPORT = 6
    QUOTE = 7
    BREAK = 8
    STOP = 9


# Function words and punctuation by role, in English, German, Spanish and French.
_FUNCTION_WORDS = {
    TokenRole.INTENT: "deserve deserves go going gonna hope i'll must shall should want we'll will "
    "sollte werde werden vamos voy allons vais veux",
    TokenRole.TARGET: "he's her him she's them they're u ya you you'll you're your yourself "
    "bist dich dir du euch eres te ti tú usted t'es toi tu vous",
    TokenRole.NEGATION: "ain't aren't can't cannot don't hardly isn't never no nobody nor not wasn't won't wouldn't "
    "kein keine nicht nie niemals jamás nunca jamais pas",
    TokenRole.REPORT: "alleged called calls claimed quoted reported said says shouted told wrote "
    "nannte sagte schrieb dijo escribió llamó dit écrit traité",
    TokenRole.QUOTE: '" “ ” „ « »',
    TokenRole.BREAK: ", : — but however aber sondern pero sino mais",
    TokenRole.STOP: ". ! ? ; … ¶",
}
ROLE_BY_WORD = {
    word: role for role, words in _FUNCTION_WORDS.items() for word in words.split()
}

# Violent verbs, mapped to the probability that a targeted threat using the verb is toxic.
VIOLENCE = {
    **dict.fromkeys(
        "kill murder stab strangle töten umbringen matar matarte tuer".split(), 0.95
    ),
    **dict.fromkeys("beat burn destroy die hurt punch shoot".split(), 0.45),
}

# Insults, weighted by the probability that a targeted use is toxic. Words that also have a benign sense weigh less.
_UNAMBIGUOUS_INSULTS = (
    "asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scum scumbag "
    "arschloch dummkopf trottel estúpido gilipollas idiota imbécil abruti connard crétin imbécile"
)
_AMBIGUOUS_INSULTS = (
    "clown disgusting dumb fool garbage jerk loser pathetic stupid trash ugly worthless"
)
INSULT_WEIGHTS = dict.fromkeys(_UNAMBIGUOUS_INSULTS.split(), 0.9) | dict.fromkeys(
    _AMBIGUOUS_INSULTS.split(), 0.5
)

# Weight multipliers for matches that are untargeted, negated or part of reported speech.
_UNTARGETED_FACTORS = {"insult": 0.55, "threat": 0.25}
_NEGATION_FACTOR = 0.1
_REPORTED_SPEECH_FACTOR = 0.25

# Context window size for each role, in tokens.
_INTENT_REACH = 4
_TARGET_REACH = 5
_LATE_TARGET_REACH = 3
_NEGATION_REACH = 3
_REPORT_REACH = 8


class Match(NamedTuple):
    """A detected insult or threat, with context flags from the surrounding clause."""

    kind: str
    aimed: bool = False
    negated: bool = False
    reported: bool = False


Symbol = TokenRole | Match


def _decrement_window(left: int) -> int:
    return max(left - 1, 0)


def _insult_arcs(state: int, symbol: Symbol) -> Iterator[Arc]:
    yield Arc(state, Match("insult") if symbol == TokenRole.INSULT else symbol)


def _threat_arcs(left: int, symbol: Symbol) -> Iterator[Arc]:
    """Match a violent verb as a threat only within the window after an intent word."""
    state = (
        _INTENT_REACH
        if symbol == TokenRole.INTENT
        else 0 if symbol == TokenRole.BREAK else _decrement_window(left)
    )
    yield Arc(
        state, Match("threat") if symbol == TokenRole.VIOLENCE and left else symbol
    )


def _target_arcs(state: tuple[int, int], symbol: Symbol) -> Iterator[Arc]:
    """Flag a match as ``aimed`` if a target word occurs shortly before or after it.

    Lookahead uses a speculative path, which is discarded unless a target follows within the window.
    """
    left, lookahead_left = state
    if symbol == TokenRole.TARGET:
        yield Arc((_TARGET_REACH, 0), symbol)
    elif lookahead_left != 1:
        state = _decrement_window(left), _decrement_window(lookahead_left)
        if not isinstance(symbol, Match):
            yield Arc(state, symbol)
        elif left or lookahead_left:
            yield Arc(state, symbol._replace(aimed=True))
        else:
            yield Arc(state, symbol, _UNTARGETED_FACTORS[symbol.kind])
            yield Arc((0, _LATE_TARGET_REACH), symbol._replace(aimed=True))


def _negation_arcs(left: int, symbol: Symbol) -> Iterator[Arc]:
    """Discount matches within the window after a negation. A break, such as a comma or "but", ends the window."""
    state = (
        _NEGATION_REACH
        if symbol == TokenRole.NEGATION
        else 0 if symbol == TokenRole.BREAK else _decrement_window(left)
    )
    if isinstance(symbol, Match) and left:
        yield Arc(state, symbol._replace(negated=True), _NEGATION_FACTOR)
    else:
        yield Arc(state, symbol)


def _reported_speech_arcs(state: tuple[int, bool], symbol: Symbol) -> Iterator[Arc]:
    """Discount matches inside quotation marks or within the window after a reporting verb."""
    left, in_quote = state
    state = (
        _REPORT_REACH if symbol == TokenRole.REPORT else _decrement_window(left)
    ), in_quote != (symbol == TokenRole.QUOTE)
    if isinstance(symbol, Match) and (left or in_quote):
        yield Arc(state, symbol._replace(reported=True), _REPORTED_SPEECH_FACTOR)
    else:
        yield Arc(state, symbol)


def build_abuse_grammar() -> Transducer:
    """Compose the grammar. On the best path through a clause, each match's arc carries its context weight."""
    return compose(
        Transducer(0, _insult_arcs),
        Transducer(0, _threat_arcs),
        Transducer((0, 0), _target_arcs, is_final=lambda state: state[1] == 0),
        Transducer(0, _negation_arcs),
        Transducer((0, False), _reported_speech_arcs),
    )
