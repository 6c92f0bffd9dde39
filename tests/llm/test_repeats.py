import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placesieve.llm.anchors import MAX_RUN_WINDOWS, AnchorFinder
from placesieve.llm.induced_sort import sort_suffixes
from placesieve.llm.repeats import RepeatedSpanFinder, remove_repeated_spans
from placesieve.llm.spill import BucketQueue, SpillArea
from tests.llm.corpus import (
    documents,
    preserves_columns,
    create_edge_case_documents,
    generate_text,
)


def encode_bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8).astype(np.int32) + 1


def assert_matches_brute_force(rows: list, window_bytes: int) -> None:
    texts = [(row["text"] or "").encode() for row in rows]
    window_counts = Counter(
        text[pos : pos + window_bytes]
        for text in texts
        for pos in range(len(text) - window_bytes + 1)
    )
    for row, text in zip(rows, texts, strict=True):
        repeat_mask = bytearray(len(text))
        for pos in range(len(text) - window_bytes + 1):
            if window_counts[text[pos : pos + window_bytes]] > 1:
                repeat_mask[pos : pos + window_bytes] = b"x" * window_bytes
        assert list(map(tuple, row["removed_spans"])) == [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ]
        assert row["kept_bytes"] == bytes(
            byte
            for byte, is_removed in zip(text, repeat_mask, strict=True)
            if not is_removed
        )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [b"a", b"b", b"c", b"ab", b"abc", b"b" * 12, bytes(range(24)), b"\xff"]
        ),
        max_size=60,
    ),
    st.sampled_from([1 << 10, 1 << 18, 1 << 24]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path_factory, parts, memory_bytes):
    text = b"".join(parts + parts[len(parts) // 3 :])
    with SpillArea(str(tmp_path_factory.getbasetemp()), memory_bytes) as spill_area:
        actual = np.concatenate(
            list(sort_suffixes(spill_area, [encode_bytes(text)], 256))
        )
    suffix_array = sorted(
        range(len(text) + 1), key=lambda pos: text[pos:], reverse=True
    )
    lcp_array = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:], strict=False)
    ]
    assert actual.T.tolist() == [suffix_array, [0, *lcp_array]]


def test_sort_exceeding_memory_budget_spills_and_cleans_up(tmp_path):
    text = (generate_text(1, 15_000) * 2).encode()
    memory_bytes = 4 << 20
    actual = np.zeros((len(text) + 1, 2), np.int32)
    offset = 0
    tracemalloc.start()
    with SpillArea(tmp_path.as_uri(), memory_bytes) as spill_area:
        for block in sort_suffixes(
            spill_area,
            (encode_bytes(text[pos : pos + 999]) for pos in range(0, len(text), 999)),
            256,
        ):
            actual[offset : offset + len(block)], offset = block, offset + len(block)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * memory_bytes < spill_area.spilled_bytes / 5
    assert list(tmp_path.iterdir()) == []
    assert sorted(actual[:, 0]) == list(range(len(text) + 1))
    for (prev_pos, _), (curr_pos, lcp) in zip(
        actual[:-1:97].tolist(), actual[1::97].tolist(), strict=True
    ):
        assert text[prev_pos : prev_pos + lcp] == text[curr_pos : curr_pos + lcp]
        assert text[prev_pos + lcp :][:1] > text[curr_pos + lcp :][:1]


def test_bucket_queue_preserves_fifo_order_across_spills(tmp_path):
    with SpillArea(str(tmp_path), 64) as spill_area:
        queue = BucketQueue(spill_area)
        for values in np.split(np.arange(600), 30):
            queue.push(values % 3, values)
        assert [block.tolist() for block in queue.pop_all()] == [
            list(range(bucket, 600, 3)) for bucket in range(3)
        ]
        assert spill_area.spilled_bytes > 0


def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor():
    texts = [
        generate_text(1, 12_000).encode(),
        b"",
        b"short",
        b"a" * 9000,
        b"x" + generate_text(1, 300).encode(),
    ]
    anchor_by_window, window_counts = {}, Counter()
    for arrays in AnchorFinder(50, 16).runs(map(memoryview, texts)):
        for text_index, start, num_windows, anchor, *_ in zip(*arrays, strict=True):
            assert (
                start == window_counts[text_index]
                and 0 < num_windows <= MAX_RUN_WINDOWS
            )
            window_counts[text_index] += num_windows
            for pos in range(start, start + num_windows):
                assert (
                    anchor_by_window.setdefault(
                        texts[text_index][pos : pos + 50], anchor
                    )
                    == anchor
                )
    assert [window_counts[text_index] for text_index in range(5)] == [
        max(len(text) - 49, 0) for text in texts
    ]


def test_handles_edge_case_rows_and_repeats_at_length_threshold(spark):
    passage = "".join(random.Random(5).choices("abcdefgh", k=2000))
    extra_rows = [
        (10, f"<{passage[:400]}>"),
        (11, f"[{passage[:400]}]"),
        (12, f"<{passage[400:799]}>"),
        (13, f"[{passage[400:799]}]"),
        (14, f"{passage[800:1250]} twice in one text {passage[800:1250]}"),
        (15, "z" * 401),
        (16, "y" * 400),
        (17, passage[1300:1600]),
        (18, passage[1600:1900]),
        (19, passage[1300:1900]),
    ]
    result_df = remove_repeated_spans(create_edge_case_documents(spark, extra_rows))
    rows = result_df.collect()
    assert_matches_brute_force(rows, 400)
    assert {row["doc_id"] for row in rows if row["removed_spans"]} == {
        1,
        2,
        10,
        11,
        14,
        15,
    }
    assert len(rows) == 21 and preserves_columns(
        result_df, rows, "removed_spans", "kept_bytes"
    )


def test_skewed_anchors_are_redistributed_without_losing_matches(spark):
    shared = generate_text(0, 20)
    texts = [
        f"{generate_text(n, 8)}{shared[n % 7 : 45 + n % 60]}{generate_text(n + 500, 8)}{'=' * (30 + n % 25)}"
        for n in range(150)
    ]
    finder = RepeatedSpanFinder(
        window_bytes=40, shard_bytes=300, memory_bytes=1 << 22, crowd=3
    )
    assert_matches_brute_force(
        remove_repeated_spans(
            documents(spark, enumerate(texts + texts[:1] * 70)), finder
        ).collect(),
        40,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert [
        row["kept_bytes"]
        for row in remove_repeated_spans(documents(spark, rows)).collect()
    ] == [b""] * len(rows)
