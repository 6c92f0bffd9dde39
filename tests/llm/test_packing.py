import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from placesieve.llm.bin_completion import (
    best_fit_decreasing,
    count_bins,
    solve_bin_packing,
    lower_bound,
)
from placesieve.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    get_tokenizer_path,
)
from placesieve.llm.token_ids import CachingEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows

BYTE_BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0\u2003\u3000\x85\x1c.,'!é😀漢1",
    "the",
    "'s",
    "\n\n",
    "<|endoftext|>",
]


@cache
def tokenizer_and_encoder(name: str) -> tuple[Tokenizer, CachingEncoder]:
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), CachingEncoder(tokenizer_json)


@cache
def fewest_bins(
    items: tuple[int, ...], capacity: int, residuals: tuple[int, ...] = ()
) -> int:
    if not items:
        return len(residuals)
    placements = [
        (*residuals[:i], residual - items[0], *residuals[i + 1 :])
        for i, residual in enumerate((*residuals, capacity))
    ]
    return min(
        fewest_bins(items[1:], capacity, tuple(sorted(placement)))
        for placement in placements
        if min(placement) >= 0
    )


def assert_all_items_packed(plan, counts) -> None:
    packed_counts = np.zeros_like(counts)
    for pattern, bin_count in plan:
        assert bin_count > 0 and sum(
            length * item_count for length, item_count in pattern
        ) < len(counts)
        for length, item_count in pattern:
            packed_counts[length] += item_count * bin_count
    assert packed_counts.tolist() == counts.tolist()


def test_bin_packing_is_optimal_and_improves_on_best_fit():
    rng, improved_count = np.random.default_rng(0), 0
    for trial in range(300):
        capacity = int(rng.integers(12, 40))
        items = rng.integers(
            *(
                (1, capacity + 1)
                if trial % 3 == 0
                else (capacity // 6, capacity // 2 + 2)
            ),
            10,
        )
        counts = np.bincount(items, minlength=capacity + 1)
        plan = solve_bin_packing(counts)
        assert_all_items_packed(plan, counts)
        assert (
            lower_bound(counts)
            <= count_bins(plan)
            == fewest_bins(tuple(sorted(items.tolist())[::-1]), capacity)
        )
        improved_count += count_bins(plan) < count_bins(best_fit_decreasing(counts))
    assert improved_count >= 5


def test_returns_complete_plan_for_billions_of_items_or_exhausted_search_budget():
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**9
    assert count_bins(solve_bin_packing(counts)) == 9 * 10**9
    assert (
        count_bins(solve_bin_packing(counts, effort=0))
        == count_bins(best_fit_decreasing(counts))
        == 11 * 10**9
    )
    counts = np.bincount(
        np.random.default_rng(0).integers(300, 900, 20_000), minlength=2049
    )
    assert_all_items_packed(solve_bin_packing(counts, effort=50_000), counts)


@pytest.mark.parametrize("name", [BYTE_BPE_TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=200)
@example(texts=["\n\n", "0"])
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text())
)
def test_caching_encoder_matches_reference_tokenizer(name, texts):
    tokenizer, encoder = tokenizer_and_encoder(name)
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [text_ids.tolist() for text_ids in np.split(token_ids, offsets[1:])[:-1]]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    extra_rows = [(100 + n, generate_text(n, n)) for n in range(60)] + [
        (200 + n, " a" * n) for n in (126, 127, 128, 255)
    ]
    tokenizer, _ = tokenizer_and_encoder(BYTE_BPE_TOKENIZER_FILE)
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS + extra_rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(
            range((len(token_ids) - 1) % 128 + 1, len(token_ids) + 1, 128)
        ):
            chunk = token_ids[max(end - 128, 0) : end]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    end - len(chunk),
                    len(chunk),
                    zlib.crc32(np.array(chunk, "<u4")),
                    chunk,
                )
            )

    packed_df = pack_chunks(
        tokenize_and_chunk(
            create_edge_case_documents(spark, extra_rows),
            get_tokenizer_path(BYTE_BPE_TOKENIZER_FILE),
            128,
            end_id=0,
        ),
        128,
    )
    rows = packed_df.collect()
    sequence_lengths = Counter()
    assert_same_rows([row[:6] for row in rows], expected)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in assemble_sequences(packed_df).collect()
    }
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        assert (
            sequences[row["sequence_id"]][row["offset"] :][: row["length"]]
            == row["ids"]
        )
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) == 128
    assert len(sequence_lengths) == count_bins(
        solve_bin_packing(np.bincount([row["length"] for row in rows]))
    )


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(
                documents(spark, []), get_tokenizer_path(BYTE_BPE_TOKENIZER_FILE), 8, 0
            ),
            8,
        ).collect()
        == []
    )
