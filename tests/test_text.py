"""Tests for the text functions. All posts, handles and addresses are synthetic."""

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from placesieve.functions import text
from placesieve.functions.text import Entity
from placesieve.schemas import STRING, record
from tests import by_hand
from tests.support import create_df

CLEANING_CASES = {
    "COVID-19 up 3.5%, a=b*c; ok?": "covid 19 up 3 5% a b c ok",
    "Don't panic &amp; (wash) a/b": "don't panic &amp (wash) a/b",
    "A\xa0B\n\tC": "a b c",
    "NULL": "null",
    "": "",
    None: None,
    "RT @desk: Lockdown in Delhi! #COVID19 https://t.test/Ab1": "lockdown in delhi",
    "Stay safe 😷🙏 :) :-D": "stay safe",
    "#a @b www.example.org": "",
    "START rt FAV now": "start rt now",
    "#भारत घर पर रहें": "घर पर रहें",
    "me@example.org": "me org",
    "RT @desk: Day-2, ok :D:)": "day 2 ok $smiley$",
    "RT;D:)": "$reserved$ $smiley$",
    "İSTANBUL ΟΔΟΣ": "İSTANBUL ΟΔΟΣ".lower(),
}
TEXT_FRAGMENTS = [
    "RT",
    "FAV",
    ":",
    ";",
    "-",
    "D",
    ")",
    " ",
    "\x85",
    "@",
    "#",
    "a",
    "http://",
    "www.",
    "❶",
    "😷",
    "𝒵",
]


def apply(spark, function, texts):
    df = create_df(spark, record(raw=STRING), ({"raw": raw} for raw in texts))
    return dict(df.select("raw", function(col("raw"))).collect())


def test_clean_text_examples(spark):
    assert apply(spark, text.clean_text, CLEANING_CASES) == CLEANING_CASES


def test_optimized_cleaning_matches_full_pipeline_on_all_short_combinations(spark):
    texts = [
        "".join(fragments) for fragments in itertools.product(TEXT_FRAGMENTS, repeat=4)
    ]
    expected = {raw: by_hand.clean(raw) for raw in texts}

    def apply_all_passes(raw):
        masked = text.mask_entities(text.strip_entities(raw))
        return text.lower_and_trim(
            text.collapse_whitespace(text.punctuation_to_space(masked))
        )

    assert apply(spark, apply_all_passes, texts) == expected
    assert apply(spark, text.clean_text, texts) == expected
    assert apply(spark, text.survives_cleaning, texts) == {
        raw: cleaned != "" for raw, cleaned in expected.items()
    }


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.characters(max_codepoint=0x24F),
            max_size=20,
        ),
        min_size=20,
    )
)
def test_clean_text_normalizes_whitespace_and_removes_punctuation(spark, texts):
    for raw, cleaned in apply(spark, text.clean_text, map("".join, texts)).items():
        assert cleaned == by_hand.clean(raw) == " ".join(cleaned.split())
        assert not set(cleaned) & set(".,!?:;=*-")


def test_whitespace_definition_matches_python_isspace(spark):
    characters = [chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000]
    collapsed = apply(spark, text.collapse_whitespace, characters)
    assert {raw for raw, result in collapsed.items() if result == " "} == set(
        filter(str.isspace, characters)
    )


def test_clean_text_fully_processes_very_long_inputs(spark):
    texts = [
        "RT " * 50_000 + "End",
        ":" + ")" * 100_000 + "End",
        "#" + "a" * 100_000 + " End",
    ]
    assert set(apply(spark, text.clean_text, texts).values()) == {"end"}


def test_selected_entity_types_are_stripped_in_fixed_order(spark):
    raw = "Hi #Tag http://a.test/#x/y 😷"
    stripped = apply(
        spark,
        lambda column: text.strip_entities(column, [Entity.HASHTAG, Entity.URL]),
        [raw],
    )
    assert stripped == {raw: "Hi     😷"}


def test_masking_ignores_entities_inside_urls(spark):
    raw = "RT @a: see http://a.test/#x@y"
    assert apply(spark, text.mask_entities, [raw]) == {
        raw: " $RESERVED$ $MENTION$ : see  $URL$ "
    }


def test_extracts_hashtags_and_link_hosts(spark):
    raw = "#Été #été HTTPS://WWW.A.test./#no www.b.test:80 http:// #x_1"
    assert apply(spark, text.hashtags, [raw]) == {raw: ["été", "x_1"]}
    assert apply(spark, text.link_hosts, [raw]) == {raw: ["a.test", "b.test"]}
