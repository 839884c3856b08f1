"""Identify a page's article text using the wrapper that the page was aligned with.

The wrapper records how much text varies in each part across the host's pages, which text is constant, and which parts
are repeated records. The article is the region that contains most of the variable text.
"""

from collections.abc import Iterator
from typing import NamedTuple

from hazecast.llm.html_tokens import BESIDE, HEADER, HEADING_TAGS, HIDDEN, TEXT
from hazecast.llm.wrappers import GROUP, Part
from hazecast.operators.tasks import register_module_by_value

# Text that appears on at least this many pages and never varies is treated as template text.
MIN_TEMPLATE_PAGES = 3

# Weight multiplier for repeated records, such as comments and teasers.
_RECORD_SHARE = 0.1
# Per-page character bonus for an article element, and its weight multiplier if it contains the title.
_ARTICLE_CREDIT, _TITLED_ARTICLE_FACTOR = 50, 4
# Narrow the region to a child that has more than this fraction of its weight.
_DOMINANT_SHARE = 0.6

_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
_PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
_PROSE_TAGS = _PARAGRAPH_TAGS | {"li", "dt", "dd", "th", "td", "caption", "figcaption"}
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_LANDMARK_TAGS = frozenset(("article", "main"))
# Tags that can appear in an article section but not in a reader comment.
_EDITORIAL_TAGS = frozenset(("h1", "h2", "h3", "figure", "table"))


class _Weighed(NamedTuple):
    """A part with subtree statistics across all pages: total characters, variable-text weight and max slot weight."""

    part: Part
    children: list["_Weighed"]
    tags: frozenset[str]
    chars: int
    weight: float
    heaviest: float


def find_article_blocks(aligned: Part) -> set[int] | None:
    """Return the page's article blocks, or ``None`` if no text varies or any text node has an unknown size."""
    if any(part.label == TEXT and not part.chars for part in aligned.walk()):
        return None
    boilerplate_ids = set(_find_boilerplate_ids(aligned.fold(_build_weighted_node)))

    def prune_boilerplate(part: Part, children: list[_Weighed]) -> _Weighed:
        return _build_weighted_node(
            part, [child for child in children if id(child.part) not in boilerplate_ids]
        )

    content = aligned.fold(prune_boilerplate)
    return (
        set(_iter_content_blocks(_find_main_region(content)))
        if content.heaviest
        else None
    )


def _is_template(text: Part) -> bool:
    return text.checksum is not None and text.pages >= MIN_TEMPLATE_PAGES


def _is_record(part: Part) -> bool:
    return (
        part.repeated
        and len(part.children) > 1
        and part.tag in ("article", "div", "li")
    )


def _build_weighted_node(part: Part, children: list[_Weighed]) -> _Weighed:
    if part.label == TEXT:
        variable_chars = 0 if _is_template(part) else part.chars
        return _Weighed(
            part, [], frozenset(), part.chars, variable_chars, variable_chars
        )
    tags = frozenset([part.tag]).union(*(child.tags for child in children))
    weight = sum(child.weight for child in children)
    heaviest = max((child.heaviest for child in children), default=0)
    if _is_record(part):
        weight = weight * _RECORD_SHARE
        heaviest = heaviest * _RECORD_SHARE
    elif part.tag == "article":
        weight = (weight + _ARTICLE_CREDIT * part.pages) * (
            _TITLED_ARTICLE_FACTOR if "h1" in tags else 1
        )
    return _Weighed(
        part, children, tags, sum(child.chars for child in children), weight, heaviest
    )


def _find_boilerplate_ids(page: _Weighed) -> Iterator[int]:
    """Yield the ``id()`` of each part whose markup indicates boilerplate, unless it contains the article."""
    stack, candidates, max_body = [(page, False)], [], 0
    while stack:
        parent, in_article = stack.pop()
        for child in parent.children:
            tag, *flags = child.part.kind
            is_page_header = not in_article and (tag == "header" or HEADER in flags)
            is_boilerplate = (
                tag in _BOILERPLATE_TAGS or HIDDEN in flags or is_page_header
            )
            if not (is_boilerplate or BESIDE in flags) or _wraps_article(child, parent):
                stack.append((child, in_article or tag in _LANDMARK_TAGS))
                max_body = max(
                    max_body,
                    (
                        child.weight
                        if tag == TEXT and parent.part.tag not in HEADING_TAGS
                        else 0
                    ),
                )
            elif is_boilerplate or (
                not in_article and "article" in page.tags - child.tags
            ):
                yield id(child.part)
            else:
                candidates.append(child)
    # Keep a part flagged only by name if it has the highest-weight slot and almost no body text would remain.
    yield from (
        id(node.part)
        for node in candidates
        if not node.heaviest == page.heaviest > max_body / _RECORD_SHARE
    )


def _wraps_article(element: _Weighed, parent: _Weighed) -> bool:
    """Return whether the element is a container for the article, such as a form that wraps the whole page."""
    is_large = "article" in element.tags or 2 * element.chars > parent.chars
    return element.part.tag in _CONTAINER_TAGS and (
        "main" in element.tags or ("h1" in element.tags and is_large)
    )


def _find_main_region(region: _Weighed) -> _Weighed:
    while candidates := [
        child
        for child in region.children
        if child.part.blocks is not None and child.weight
    ]:
        weights = [child.weight / max(child.part.pages, 1) for child in candidates]
        best_child = candidates[weights.index(max(weights))]
        has_prose = any(
            child.part.label in _PARAGRAPH_TAGS or child.part.tag in ("h1", GROUP)
            for child in candidates
        )
        is_full_article = (
            best_child.part.tag in _LANDMARK_TAGS and "h1" in best_child.tags
        )
        if (
            max(weights) <= _DOMINANT_SHARE * sum(weights)
            or best_child.part.tag not in _CONTAINER_TAGS
        ):
            break
        if best_child.part.repeated or (
            not is_full_article and (has_prose or region.part.tag == "article")
        ):
            break
        region = best_child
    return region


def _iter_content_blocks(region: _Weighed) -> Iterator[int]:
    """Yield the region's text blocks, excluding trailing comments and template text outside prose elements.

    If no element encloses the article, link-only parts before and after it are treated as navigation and skipped.
    """
    parts = [child for child in region.children if child.part.blocks is not None]
    content_idx = [
        i
        for i, child in enumerate(parts)
        if child.heaviest and not _is_comment_section(child)
    ]
    if any(parts[i].part.tag not in HEADING_TAGS for i in content_idx):
        parts = [
            child
            for i, child in enumerate(parts)
            if i <= content_idx[-1] or not _is_comment_section(child)
        ]
    if content_idx and region.part.tag == "body":
        is_text = [
            bool(child.chars) or child.part.tag in _PARAGRAPH_TAGS for child in parts
        ]
        parts = [
            child
            for i, child in enumerate(parts)
            if content_idx[0] <= i <= content_idx[-1] or is_text[i]
        ]
    stack = [(child, region.part) for child in parts]
    while stack:
        (part, children, *_), parent = stack.pop()
        if part.blocks is not None and (
            not _is_template(part)
            or parent.label in _PROSE_TAGS
            or parent.tag in HEADING_TAGS
        ):
            yield from part.blocks
            stack += [
                (child, parent if part.tag == GROUP else part) for child in children
            ]


def _is_comment_section(element: _Weighed) -> bool:
    """Return whether the only variable content, ignoring headings, is a record repeated on several of a host's pages."""
    while not _is_record(element.part):
        variable_nodes = [
            child
            for child in element.children
            if child.heaviest and child.part.tag not in HEADING_TAGS
        ]
        if len(variable_nodes) != 1:
            return False
        (element,) = variable_nodes
    has_body = any(child.part.tag in ("p", "div") for child in element.children[1:])
    return (
        has_body
        and element.part.pages >= MIN_TEMPLATE_PAGES
        and element.tags.isdisjoint(_EDITORIAL_TAGS)
    )


register_module_by_value(__name__)
