"""Extract the main text of web pages using a wrapper (page template) inferred from all pages on the same host."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, lower, regexp_extract

from hazecast.llm.article_region import find_article_blocks
from hazecast.llm.columns import restore_columns, stash_columns, text_column
from hazecast.llm.html_tokens import tokenize_html
from hazecast.llm.wrappers import (
    Part,
    dump,
    generalize,
    load,
    build_outline,
    attach_pages,
)
from hazecast.operators.joins import salted_join
from hazecast.operators.tasks import register_module_by_value
from hazecast.storage.scratch import materialize

_LAYOUT_SCHEMA = "host string, layout long, pages long, wrapper string"
_HOST_SHARES = 64

# Per-task cache of layouts for recently seen short token streams.
_LAYOUT_CACHE: dict[tuple[str, ...], tuple] = {}


def infer_wrappers(
    pages_df: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return each ``host`` with its number of ``pages`` and serialized ``wrapper``, readable with ``wrappers.load``.

    Pages with the same layout are merged map-side. Each host's layouts are then aligned, most common first, within
    buckets and then across buckets, so no task processes all pages or layouts of a large host.
    """
    layouts_df = (
        _prepare_pages(pages_df, url_col, html_col)
        .where("host != ''")
        .select("host", "html")
        .mapInArrow(_merge_pages_by_layout, _LAYOUT_SCHEMA)
    )
    bucketed_df = _aligned(layouts_df, ["host", "layout"]).withColumn(
        "layout", col("layout") % _HOST_SHARES
    )
    return _aligned(_aligned(bucketed_df, ["host", "layout"]), ["host"]).drop("layout")


def extract_main_text(
    pages_df: DataFrame,
    wrappers_df: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each page's main ``text`` (newline-separated blocks) and its length ``n_chars``.

    Each page is aligned with its host's wrapper, taken from ``wrappers_df`` or inferred from the input if omitted.
    The main region is the one whose slots contain most of the text that varies between pages. Article elements get
    a score boost, and regions with similar scores are all kept. Within the region, only these are removed: elements
    whose tag or full name identifies a menu, notice, advert, form or comment; static template text outside prose;
    and trailing records that repeat on several pages, such as reader comments. Page length and depth are unlimited.

    Null or empty HTML produces empty text. A page with no host, or the only page on its host, is extracted from its
    own markup alone. Duplicate rows get the same text, empty input returns no rows, and columns that share a name
    with an output column are overwritten.
    """
    if wrappers_df is None:
        wrappers_df = materialize(
            infer_wrappers(pages_df, url_col, html_col), "wrappers"
        )

    @arrow_udf("string")
    def extract(htmls: pa.Array, serialized_wrappers: pa.Array) -> pa.Array:
        texts = [""] * len(htmls)
        encoded_wrappers = serialized_wrappers.fill_null("").dictionary_encode()
        wrapper_ids = encoded_wrappers.indices.to_pylist()
        for wrapper_id, row_indices in groupby(
            sorted(range(len(htmls)), key=wrapper_ids.__getitem__),
            wrapper_ids.__getitem__,
        ):
            serialized_wrapper = encoded_wrappers.dictionary[wrapper_id].as_py()
            extract_text = build_extractor(
                load(serialized_wrapper) if serialized_wrapper else None
            )
            for row_idx in row_indices:
                texts[row_idx] = extract_text(htmls[row_idx].as_py() or "")
        return pa.array(texts, pa.string())

    joined_df = salted_join(
        _prepare_pages(pages_df, url_col, html_col),
        wrappers_df.select("host", "wrapper"),
        ["host"],
        "html",
        "left",
    )
    extracted_df = joined_df.withColumn("text", extract("html", "wrapper")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    return restore_columns(extracted_df, pages_df, "text", "n_chars")


def build_extractor(wrapper: Part | None = None) -> Callable[[str], str]:
    """Return a function that extracts a page's main text, caching the wrapper alignment per layout.

    A page's own text affects the selection only if the wrapper is missing one of its parts. A wrapper with no
    varying text, such as one inferred from duplicate pages, is ignored.
    """
    selected_parts_by_layout: dict[int, list[int] | None] = {}

    def extract_text(html: str) -> str:
        tokens, blocks = tokenize_html(html)
        outline, layout_hash, blocks_by_part = _get_layout(tokens)
        if layout_hash not in selected_parts_by_layout:
            selected_blocks = (
                find_article_blocks(generalize(wrapper, outline)) if wrapper else None
            )
            selected_parts_by_layout[layout_hash] = selected_blocks and [
                part_idx
                for part_idx, block_indices in enumerate(blocks_by_part)
                if block_indices[0] in selected_blocks
            ]
        if selected_parts_by_layout[layout_hash] is not None:
            selected_blocks = [
                block_idx
                for part_idx in selected_parts_by_layout[layout_hash]
                for block_idx in blocks_by_part[part_idx]
            ]
        else:
            page = attach_pages(outline, [blocks])
            selected_blocks = (
                (wrapper and find_article_blocks(generalize(wrapper, page)))
                or find_article_blocks(page)
                or ()
            )
        return "\n".join([blocks[block_idx] for block_idx in sorted(selected_blocks)])

    return extract_text


def _get_layout(tokens: tuple[str, ...]) -> tuple[Part, int, list[list[int]]]:
    """Return the tokens' outline, its hash (ignoring repetition counts) and the block indices of each text part."""
    if entry := _LAYOUT_CACHE.get(tokens):
        return entry
    outline = build_outline(tokens)
    signature = [
        (part.label, len(part.children), part.repeated) for part in outline.walk()
    ]
    layout_hash = xxhash.xxh3_64_intdigest(repr(signature).encode()) >> 1
    entry = (
        outline,
        layout_hash,
        [part.blocks for part in outline.walk() if part.blocks],
    )
    if len(_LAYOUT_CACHE) > 1000:
        _LAYOUT_CACHE.clear()
    if len(tokens) <= 500:
        _LAYOUT_CACHE[tokens] = entry
    return entry


def _prepare_pages(pages_df: DataFrame, url_col: str, html_col: str) -> DataFrame:
    host = regexp_extract(
        lower(text_column(url_col)),
        r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)",
        1,
    )
    return stash_columns(pages_df, host=host, html=text_column(html_col))


def _merge_pages_by_layout(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped_pages = defaultdict(list)
        merged_wrappers = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            tokens, blocks = tokenize_html(html.as_py() or "")
            grouped_pages[host, tokens].append(blocks)
        for (host, tokens), pages in grouped_pages.items():
            outline, layout_hash, _ = _get_layout(tokens)
            wrapper = attach_pages(outline, pages)
            key = (host, layout_hash)
            merged_wrappers[key] = (
                generalize(merged_wrappers[key], wrapper)
                if key in merged_wrappers
                else wrapper
            )
        yield from _wrappers_to_batches(merged_wrappers.items())


def _aligned(layouts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the wrappers for each key, keeping only the accumulated wrapper in memory."""

    def reduce_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[str, int], Part]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, group in groupby(
            rows, lambda row: (row["host"], row["layout"] if "layout" in keys else 0)
        ):
            yield key, reduce(generalize, (load(row["wrapper"]) for row in group))

    ordered_df = layouts_df.repartition(*keys).sortWithinPartitions(
        *keys, desc("pages"), "wrapper"
    )
    return ordered_df.mapInArrow(
        lambda batches: _wrappers_to_batches(reduce_by_key(batches)), _LAYOUT_SCHEMA
    )


def _wrappers_to_batches(
    wrappers: Iterable[tuple[tuple[str, int], Part]],
) -> Iterator[pa.RecordBatch]:
    records = (
        {
            "host": host,
            "layout": layout,
            "pages": wrapper.pages,
            "wrapper": dump(wrapper),
        }
        for (host, layout), wrapper in wrappers
    )
    return (pa.RecordBatch.from_pylist(chunk) for chunk in batched(records, 256))


register_module_by_value(__name__)
