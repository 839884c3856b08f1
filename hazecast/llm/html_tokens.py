"""Tokenize HTML into a balanced stream of block-level open and close tokens and the text blocks between them."""

import re
from html import unescape

from hazecast.operators.tasks import register_module_by_value

CLOSE, TEXT, LINK = "/", "#text", "#link"

# Label markers for elements whose attributes identify them as boilerplate, a header or hidden.
BESIDE, HEADER, HIDDEN = "#beside", "#header", "#hidden"

# Words that indicate boilerplate, and neutral layout words that may accompany them, as in "comments-area".
# A name containing any other word, such as "related-work" or "has-comments", adds no marker.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sharing sidebar social sponsor sponsored subscribe widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content entry form global header icons "
    "inline inner item items left link links list main mobile outer page panel post posts primary right secondary "
    "section signup site slot sticky stories sub thread tools top unit user wrap wrapper zone".split()
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# HTML elements that start a new text block; all others are treated as inline.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_BREAK_TAGS = _BLOCK_TAGS | {"br", "hr"}
# Elements implicitly closed by any new block, and those closed only by specific start tags.
_SINGLE_BLOCK_TAGS = HEADING_TAGS | {"p"}
_TERMS, _CELLS = ("dd", "dt"), ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|svg|iframe|select)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""(?:^|["'])\s*hidden\s*(?:=|$)|display\s*:\s*none""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def tokenize_html(html: str) -> tuple[tuple[str, ...], list[str]]:
    """Return the page's tokens and the text block for each ``TEXT`` or ``LINK`` (mostly link text) token.

    An element opens with its label (tag, class words and markers) and ends with ``CLOSE``. Scripts, styles and
    comments are skipped. Missing end tags are inserted and unmatched ones are ignored. In text blocks, character
    references are decoded and whitespace is collapsed.
    """
    tokens, blocks, open_tags = [], [], []
    text_buffer, link_chars, in_link = "", 0, False
    parts = [*_MARKUP_PATTERN.split(html), None, "", "br", ""]
    for text, closing_slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            text_buffer += unescape(text)
            link_chars += len(text.strip()) if in_link else 0
        tag = tag and tag.lower()
        if tag not in _BREAK_TAGS:
            in_link = not closing_slash if tag == "a" else in_link
            continue
        if text_buffer and (block := " ".join(text_buffer.split())):
            tokens.append(LINK if 3 * link_chars > 2 * len(block) else TEXT)
            blocks.append(block)
            in_link = False
        text_buffer, link_chars = "", 0
        if closing_slash:
            while tag in open_tags:
                tokens.append(CLOSE)
                if open_tags.pop() == tag:
                    break
        elif tag in _BLOCK_TAGS:
            while open_tags and (
                open_tags[-1] in _SINGLE_BLOCK_TAGS
                or open_tags[-1] in _IMPLIED_END_TAGS.get(tag, ())
            ):
                tokens.append(CLOSE)
                open_tags.pop()
            open_tags.append(tag)
            tokens.append(_build_element_label(tag, attributes) if attributes else tag)
    return (*tokens, *[CLOSE] * len(open_tags)), blocks


def _build_element_label(tag: str, attributes: str) -> str:
    """Build an element's label from its tag, class words and markers.

    Ids often vary between pages, so they contribute only markers. Headings get no name-based markers, because
    their names describe their text rather than their role.
    """
    label_parts = {HIDDEN} if _HIDDEN_PATTERN.search(attributes) else set()
    for attribute, names in _NAMING_ATTRIBUTE_PATTERN.findall(attributes):
        for name in names.split():
            words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
            label_parts |= words if attribute.lower() == "class" else set()
            if tag not in HEADING_TAGS and words - _BOILERPLATE_WORDS <= _LAYOUT_WORDS:
                label_parts |= (
                    {BESIDE}
                    if words & _BOILERPLATE_WORDS
                    else {HEADER} if "header" in words else set()
                )
    return " ".join([tag, *sorted(label_parts)])


register_module_by_value(__name__)
