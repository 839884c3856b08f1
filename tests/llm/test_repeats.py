import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.errors import ConfigurationError
from hazecast.llm.anchors import segment_by_anchors
from hazecast.llm.collection_bwt import Collection, build_transforms
from hazecast.llm.repeats import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tests.test_executor_loss import losing_shuffles


def remove_repeats_brute_force(texts, length=100):
    """Yield the remaining bytes and removed spans of each text in order, tracking every window seen so far."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": match.start(), "length": len(match[0])}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        yield bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        ), spans


def assert_matches_brute_force(spark, texts, length=100, **options):
    docs = with_conflicting_columns(
        documents(spark, texts).orderBy("text"), "address", "block", "spans", "start"
    )
    result_df = remove_duplicate_substrings(docs, length, as_bytes=True, **options)
    expected = [
        (
            doc_id,
            remaining_bytes,
            len((text or "").encode()),
            sum(span["length"] for span in spans),
            "extra",
            spans,
        )
        for doc_id, (text, (remaining_bytes, spans)) in enumerate(
            zip(texts, remove_repeats_brute_force(texts, length))
        )
    ]
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "text", "n_bytes", "n_removed", "block", "spans"
        )
        == expected
    )


BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from(b"\x00ab\xff"), min_size=3, max_size=12).map(bytes),
    min_size=1,
    max_size=8,
)


@settings(deadline=None)
@given(st.lists(BYTE_STRING_LISTS, min_size=1, max_size=3))
def test_bwt_and_lcp_match_naive_suffix_sort(tmp_path_factory, groups):
    temp_dir = tmp_path_factory.mktemp("transforms")
    collections = [Collection(pa.array(strings), 3) for strings in groups]
    for (bwt, lcp), collection, strings in zip(
        build_transforms(collections, str(temp_dir)), collections, groups
    ):
        sorted_strings = sorted(strings, key=len, reverse=True)
        suffixes = sorted(
            (text[start:], rank, start)
            for rank, text in enumerate(sorted_strings)
            for start in range(len(text) + 1)
        )
        assert bwt.tolist() == [
            sorted_strings[rank][start - 1] if start else 0
            for _, rank, start in suffixes
        ]
        prefix_lengths = [
            len(os.path.commonprefix([a[0][:3], b[0]]))
            for a, b in zip(suffixes, suffixes[1:])
        ]
        assert lcp.tolist() == [0, *prefix_lengths, 0]
        windows = [
            text[start : start + 3]
            for text in strings
            for start in range(len(text) - 2)
        ]
        classes = collection.window_classes(bwt, lcp).tolist()
        assert [classes.index(class_id) for class_id in classes] == [
            windows.index(window) for window in windows
        ]
    assert not os.listdir(temp_dir)


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=150), min_size=1, max_size=5),
    st.sampled_from([1, 3, 8, 11, 12]),
)
def test_segments_cover_each_window_once_and_duplicate_windows_share_an_anchor(
    texts, anchor_width
):
    segments = segment_by_anchors(pa.array(texts), 12, anchor_width)
    anchors_by_window, positions = {}, []
    for row, start, n_windows, anchor, _ in zip(*segments):
        for offset in range(start, start + n_windows):
            positions.append((row, offset))
            anchors_by_window.setdefault(texts[row][offset : offset + 12], []).append(
                anchor
            )
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 11)
    ]
    for first, *others in anchors_by_window.values():
        assert set(others) <= {first} and segments.weight[
            segments.anchor == first
        ].sum() > len(others)


def test_repeated_character_run_is_not_split_into_single_windows():
    segments = segment_by_anchors(pa.array(["=" * 100_000]), 100, 32)
    assert np.sum(segments.windows + 99) < 3 * 100_000


def test_handles_duplicates_shared_passages_overlaps_and_length_boundary(spark):
    passage = generate_text(0, 60)
    long_text = generate_text(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 40, 0),
        long_text[:100],
        long_text[5:104],
        "=" * 101,
        "-" * 100,
        "ab" * 4000,
    ]
    texts += [
        f"{generate_text(seed, 20)} {passage} {generate_text(-seed, 20, 'fr')}"
        for seed in range(2, 12)
    ]
    # Matches must not cross document boundaries: the first two texts concatenate to a prefix of the third.
    texts += [
        generate_text(20, 40)[:70],
        generate_text(20, 40)[70:140],
        generate_text(20, 40),
    ]
    assert_matches_brute_force(spark, texts, block_bytes=50_000)


def test_splitting_skewed_anchors_preserves_results_despite_shuffle_loss(cluster_like):
    rng = random.Random(0)
    line = generate_text(0, 50)[:85]
    passage = generate_text(1, 30)
    texts = [
        f"{generate_text(rng.randrange(9), 3)}\n{line}\n{generate_text(rng.randrange(99), 5)}"
        for _ in range(300)
    ]
    texts += (
        [passage] * 300
        + [f"{seed}{passage}{seed}" for seed in range(100)]
        + ["#" * 9000]
    )
    rng.shuffle(texts)
    with losing_shuffles(cluster_like, every_jobs=6) as losses:
        assert_matches_brute_force(
            cluster_like, texts, group_segments=8, block_bytes=20_000
        )
    assert losses


def test_segments_unmatched_within_group_are_compared_across_groups(spark):
    line = generate_text(0, 50)[:80]
    texts = [
        f"{generate_text(seed, 9)[:15]}{line}{generate_text(-seed, 9, 'fr')[:15]}"
        for seed in range(1, 120)
    ]
    assert_matches_brute_force(
        spark, [*texts, *(text[3:-2] for text in texts[::7])], group_segments=4
    )


@pytest.mark.parametrize("length", [1, 9, 300])
def test_supports_custom_window_lengths(spark, length):
    rng = random.Random(length)
    words = ["".join(rng.choices("abé", k=1 + length // 4)) for _ in range(3)]
    assert_matches_brute_force(
        spark, ["".join(rng.choices(words, k=size)) for size in range(30)], length
    )


def test_handles_duplicate_rows_null_ids_split_utf8_characters_and_empty_table(spark):
    first = generate_text(0, 40)
    second = generate_text(1, 40)
    rows = [
        (None, first),
        (5, first),
        (5, first),
        (7, f"{second}é"),
        (8, f"{second}è!"),
    ]
    docs = documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    expected = [(None, ""), (5, ""), (5, first), (7, f"{second}é"), (8, "!")]
    assert (
        collect_sorted_rows(remove_duplicate_substrings(docs), "doc_id", "text")
        == expected
    )
    assert not remove_duplicate_substrings(docs.limit(0)).collect()
    with pytest.raises(ConfigurationError):
        remove_duplicate_substrings(docs, length=0)
