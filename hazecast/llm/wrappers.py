"""Union-free regular expressions over page tokens, inferred by alignment (Crescenzi, Mecca and Merialdo, 2001).

Each page starts with its own expression, or wrapper. Aligning two wrappers produces one that matches the pages of
both: mismatched text becomes a data field, repeating siblings become repeated groups, and nodes found on only one
side become optional. Tree traversal is iterative, so pages can be nested to any depth.
"""

import json
import operator
import zlib
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import count
from typing import NamedTuple

from hazecast.llm.html_tokens import CLOSE, LINK, TEXT
from hazecast.operators.tasks import register_module_by_value

GROUP = "#group"

# Longer sibling lists are treated as unstructured and collapsed to ``(a? b? c? ...)*``, which matches any order.
# This preserves all pages and counts, and wrapper size grows with distinct nesting patterns rather than page count.
MAX_SIBLINGS = 64
MIXED = f"{GROUP} mixed"

# Maximum number of siblings in a repeating group, such as a heading and its paragraphs.
_MAX_GROUP_LENGTH = 3
# When unnamed, these tags do not indicate a role, so siblings count as repeats only if their contents also match.
_GENERIC_TAGS = ("div", "section", "table", "tr", "td")


class Part(NamedTuple):
    """A node in a wrapper tree: an element with its children, a group of siblings, or a text node.

    A text node is a literal if ``checksum`` is the same for all occurrences, and a data field if it is ``None``.
    ``blocks`` holds the indices of the current page's text blocks at this node, or ``None`` if the page lacks it.
    """

    label: str
    children: tuple["Part", ...] = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 0
    chars: int = 0
    checksum: int | None = None
    blocks: list[int] | None = None

    @property
    def tag(self) -> str:
        return self.label.partition(" ")[0]

    @property
    def kind(self) -> tuple[str, ...]:
        """The tag and its ``#`` markers, excluding class names."""
        return self.tag, *(word for word in self.label.split()[1:] if word[0] == "#")

    def walk(self) -> Iterator["Part"]:
        stack = [self]
        while stack:
            yield (part := stack.pop())
            stack += part.children[::-1]

    def fold[Value](self, combine: Callable[["Part", list[Value]], Value]) -> Value:
        """Reduce the tree bottom-up, calling ``combine`` with each node and the results for its children."""
        values = []
        for part in reversed(list(self.walk())):
            values.append(combine(part, [values.pop() for _ in part.children]))
        return values[0]

    def expression(self) -> str:
        """Render the wrapper in regular expression notation, such as ``<ul>(<li>#PCDATA</li>)+</ul>``."""

        def render(part: Part, children: list[str]) -> str:
            inner = "".join(children)
            if part.chars:
                inner = "#PCDATA" if part.checksum is None else "#LITERAL"
            elif part.tag != GROUP:
                inner = f"<{part.label}>{inner}</{part.tag}>"
            return (
                f"({inner}){' ?+*'[part.optional + 2 * part.repeated]}"
                if part.optional or part.repeated
                else inner
            )

        return self.fold(render)


def dump(wrapper: Part) -> str:
    return json.dumps(
        [[part.label, len(part.children), *part[2:-1]] for part in wrapper.walk()],
        separators=(",", ":"),
    )


def load(serialized: str) -> Part:
    parts = []
    for label, num_children, *fields in reversed(json.loads(serialized)):
        parts.append(
            Part(label, tuple(parts.pop() for _ in range(num_children)), *fields)
        )
    return parts[0]


def build_outline(tokens: Sequence[str]) -> Part:
    """Build a wrapper from a token stream, without page statistics so pages with identical tokens can share it."""
    labels = []
    children_stack = [[]]
    block_indices = count()
    for token in tokens:
        if token in (TEXT, LINK):
            children_stack[-1].append(Part(token, blocks=[next(block_indices)]))
        elif token == CLOSE:
            element = Part(
                labels.pop(), _collapse_tandem_repeats(children_stack.pop()), blocks=[]
            )
            children_stack[-1].append(element)
        else:
            labels.append(token)
            children_stack.append([])
    return Part("body", _collapse_tandem_repeats(children_stack[0]), blocks=[])


def attach_pages(outline: Part, pages: Sequence[Sequence[str]]) -> Part:
    """Add page counts and text statistics to an outline, given the text blocks of each page that shares it."""

    def add_stats(part: Part, children: list[Part]) -> Part:
        texts = [blocks[index] for index in part.blocks for blocks in pages]
        checksum = (
            zlib.crc32(texts[0].encode())
            if texts and texts.count(texts[0]) == len(texts)
            else None
        )
        return part._replace(
            children=tuple(children),
            pages=len(pages),
            chars=sum(map(len, texts)),
            checksum=checksum,
        )

    return outline.fold(add_stats)


def generalize(
    first: Part, second: Part, pages_of: Callable[[int, int], int] = operator.add
) -> Part:
    """Merge two wrappers of the same kind into one that matches the pages of both, keeping shared class names."""
    stack, pairs, parts = [(first, second)], [], []
    while stack:
        a, b = stack.pop()
        children = _pair_children(a, b) if a and b else []
        pairs.append((a, b, len(children)))
        stack += children[::-1]
    for a, b, children in reversed(pairs):
        if not (a and b):
            parts.append((a or b)._replace(optional=True))
            continue
        merged = Part(
            (
                a.label
                if a.label == b.label
                else " ".join(
                    word for word in a.label.split() if word in b.label.split()
                )
            ),
            tuple(parts.pop() for _ in range(children)),
            a.optional or b.optional,
            a.repeated or b.repeated,
            pages_of(a.pages, b.pages),
            a.chars + b.chars,
            a.checksum if a.checksum == b.checksum or not b.pages else None,
            b.blocks if a.blocks is None else a.blocks + (b.blocks or []),
        )
        parts.append(merged)
    return parts[0]


def _pair_children(a: Part, b: Part) -> list[tuple[Part | None, Part | None]]:
    all_children = (*a.children, *b.children)
    if a.label == MIXED:
        a_members = _merge_members(a.children, all_children)
        b_members = _merge_members(b.children, all_children)
        return [
            (a_members.get(key), b_members.get(key)) for key in a_members | b_members
        ]
    if all(part.label != MIXED for part in all_children):
        pairs = list(_align(a.children, b.children))
        if len(pairs) <= MAX_SIBLINGS:
            return pairs
    return [
        tuple(
            _build_mixed_group(parent.children) if parent.children else None
            for parent in (a, b)
        )
    ]


def _build_mixed_group(parts: Sequence[Part]) -> Part:
    if parts[0].label == MIXED:
        return parts[0]
    while any(part.tag == GROUP for part in parts):
        parts = [
            member
            for part in parts
            for member in (part.children if part.tag == GROUP else [part])
        ]
    return _build_group(list(_merge_members(parts, parts).values()))._replace(
        label=MIXED, optional=True, repeated=True
    )


def _merge_members(
    parts: Sequence[Part], all_parts: Sequence[Part]
) -> dict[Hashable, Part]:
    """Merge ``parts`` into one optional node per label, or per kind if ``all_parts`` has too many distinct labels."""
    group_by_label = len({part.label for part in all_parts}) <= MAX_SIBLINGS
    groups = defaultdict(list)
    for part in parts:
        groups[part.label if group_by_label else part.kind].append(part)
    return {
        key: _generalize_all(instances)._replace(optional=True)
        for key, instances in groups.items()
    }


def _content_signature(part: Part) -> tuple:
    return part.label, frozenset(child.label for child in part.children)


def _align(
    a: tuple[Part, ...], b: tuple[Part, ...]
) -> Iterator[tuple[Part | None, Part | None]]:
    """Align two sibling sequences in order: first by content signature, then by label within the remaining gaps,
    and finally by kind if the nodes share a class name.
    """
    if [part.label for part in a] == [part.label for part in b]:
        yield from zip(a, b)
        return
    key_fns = (
        _content_signature,
        operator.attrgetter("label"),
        operator.attrgetter("kind"),
    )
    for left, right in _align_by_keys(
        _wrap_known_groups(a, b), _wrap_known_groups(b, a), key_fns
    ):
        if (
            left
            and right
            and left.label != right.label
            and not _has_common_class(left, right)
        ):
            yield from [(left, None), (None, right)]
        else:
            yield left, right


def _align_by_keys(
    a: Sequence[Part], b: Sequence[Part], key_fns: Sequence[Callable]
) -> Iterator[tuple[Part | None, Part | None]]:
    if not (a and b and key_fns):
        yield from [*((part, None) for part in a), *((None, part) for part in b)]
        return
    matcher = SequenceMatcher(
        None, [*map(key_fns[0], a)], [*map(key_fns[0], b)], autojunk=False
    )
    for opcode, a_start, a_end, b_start, b_end in matcher.get_opcodes():
        a_slice = a[a_start:a_end]
        b_slice = b[b_start:b_end]
        yield from (
            zip(a_slice, b_slice)
            if opcode == "equal"
            else _align_by_keys(a_slice, b_slice, key_fns[1:])
        )


def _has_common_class(a: Part, b: Part) -> bool:
    return a.tag != GROUP and not set(a.label.split()[1:]).isdisjoint(
        b.label.split()[1:]
    )


def _build_group(parts: Sequence[Part]) -> Part:
    label = " ".join([GROUP, *(f"<{part.label.replace(' ', '.')}>" for part in parts)])
    is_present = any(part.blocks is not None for part in parts)
    return Part(
        label,
        tuple(parts),
        pages=max(part.pages for part in parts),
        blocks=[] if is_present else None,
    )


def _wrap_known_groups(
    parts: tuple[Part, ...], other: tuple[Part, ...]
) -> tuple[Part, ...]:
    """Group each run of siblings that matches a group in ``other``."""
    parts = list(parts)
    for labels in dict.fromkeys(
        tuple(c.label for c in part.children) for part in other if part.tag == GROUP
    ):
        for start in reversed(range(len(parts))):
            if (
                tuple(part.label for part in parts[start : start + len(labels)])
                == labels
            ):
                parts[start : start + len(labels)] = [
                    _build_group(parts[start : start + len(labels)])
                ]
    return tuple(parts)


def _collapse_tandem_repeats(parts: list[Part]) -> tuple[Part, ...]:
    """Collapse each run of matching siblings, or of matching sibling sequences, into one repeated node."""
    for width in range(1, min(_MAX_GROUP_LENGTH, len(parts) // 2) + 1):
        keys = [
            _content_signature(part) if part.label in _GENERIC_TAGS else part.label
            for part in parts
        ]
        collapsed, start = [], 0
        while start < len(parts):
            end = start + width
            while keys[end : end + width] == keys[start : start + width]:
                end += width
            if end == start + width:
                collapsed.append(parts[start])
                start += 1
            else:
                instances = [
                    _build_group(parts[i : i + width]) if width > 1 else parts[i]
                    for i in range(start, end, width)
                ]
                collapsed.append(_generalize_all(instances)._replace(repeated=True))
                start = end
        parts = collapsed
    return tuple(parts) if len(parts) <= MAX_SIBLINGS else (_build_mixed_group(parts),)


def _generalize_all(instances: list[Part]) -> Part:
    """Merge nodes from the same set of pages into one, without double-counting the pages."""
    middle = len(instances) // 2
    if not middle:
        return instances[0]
    return generalize(
        _generalize_all(instances[:middle]), _generalize_all(instances[middle:]), max
    )


register_module_by_value(__name__)
