import random

import pytest

from hazecast.llm.boilerplate import drop_boilerplate_lines
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import collect_sorted_rows


def cleaned(spark, pages, **options):
    docs = documents(spark, [{"source": host, "text": text} for host, text in pages])
    result = drop_boilerplate_lines(
        with_conflicting_columns(docs, "host", "keys", "lines", "n_lines"), **options
    )
    return [
        row[1:]
        for row in collect_sorted_rows(result, "doc_id", "text", "n_lines", "n_dropped")
    ]


def test_drops_line_only_on_hosts_where_frequency_exceeds_ratio(cluster_like):
    expected_by_page = {
        ("a", "menu\nfirst\n\nmenu"): ("first\n", 4, 2),
        ("a", " menu\r\nhalf\n\nhalf\nhalf"): ("half\n\nhalf\nhalf", 5, 1),
        ("a", "half\n\nmenu"): ("half\n", 3, 1),
        ("a", None): (None, 0, 0),
        ("b", "menu"): ("menu", 1, 0),
        (None, "menu\nfooter"): ("menu", 2, 1),
        (None, "footer"): ("", 1, 1),
        (None, ""): ("", 1, 0),
    }
    assert cleaned(cluster_like, expected_by_page, ratio=0.5, least_pages=2) == list(
        expected_by_page.values()
    )


def test_counts_duplicate_rows_and_scans_long_pages_fully(spark):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    pages = [("a", long_text), ("a", long_text), ("a", f"{long_text}\nown")]
    assert cleaned(spark, pages) == [
        ("", 50_000, 50_000),
        ("", 50_000, 50_000),
        ("own", 50_001, 50_000),
    ]


@pytest.mark.parametrize("count_copies", [True, False])
def test_matches_reference_implementation_on_random_pages(spark, count_copies):
    rng = random.Random(0)
    lines = ["", " ", *(f"{' ' * (i % 2)}line {i // 2}" for i in range(60))]
    texts = (
        "\n".join(rng.choices(lines, range(len(lines), 0, -1), k=rng.randrange(1, 9)))
        for _ in range(150)
    )
    pages = [(rng.choice(["a", "a", "b", None]), text) for text in texts]
    pages += pages[:5] * 20

    def should_keep(host, line):
        host_texts = [
            text
            for page_host, text in (pages if count_copies else set(pages))
            if page_host == host
        ]
        doc_frequency = sum(
            line.strip() in map(str.strip, text.split("\n")) for text in host_texts
        )
        return (
            not line.strip()
            or doc_frequency < 3
            or doc_frequency / len(host_texts) <= 0.15
        )

    expected = [
        "\n".join(line for line in text.split("\n") if should_keep(host, line))
        for host, text in pages
    ]
    assert [
        text
        for text, _, _ in cleaned(spark, pages, ratio=0.15, count_copies=count_copies)
    ] == expected


def test_handles_empty_input(spark):
    assert cleaned(spark, []) == []
