"""Extract elements from HTML pages by CSS class.

Spark's XML functions reject HTML, so this step runs in Python. It is vectorized over the bytes of an Arrow batch
and only returns element positions and content; interpreting them is left to Spark expressions.
"""

import re
from collections import defaultdict
from collections.abc import Callable
from functools import cached_property
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from touchline.session import register_pickle_by_value

register_pickle_by_value(__name__)

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Arrow types of the fields that can be extracted from an element. Each key is a method of ``_TagIndex``.
ELEMENT_FIELD_TYPES = {
    "start": pa.int32(),
    "end": pa.int32(),
    "parent": pa.int32(),
    "place": pa.int64(),
    "css_class": pa.string(),
    "text": pa.string(),
    "paragraphs": pa.list_(pa.string()),
    "icons": pa.list_(pa.string()),
}

# A markup token is a script or style with its content, a tag, a comment or a declaration. It may be truncated.
_TAG_TAIL_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+>?"""
_MARKUP_RE = re.compile(
    rf"<(?:(script|style)(?=[\s/>]){_TAG_TAIL_PATTERN}(?:[^<]++|<(?!/\1[\s/>]))*+[^>]*+>?"
    rf"|/?[a-z]{_TAG_TAIL_PATTERN}|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)".encode(),
    re.IGNORECASE | re.DOTALL,
)
_TAG_RE = re.compile(
    r"<(?!(?:script|style)[\s/>])(/?)([a-z][^\s/>]*)(.*)>",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?|(/)\Z""", re.ASCII
)
_LONG_NUMERIC_ENTITY_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_PAGE_END_MARKER = "</>"
_PAGES_PER_BATCH = 1000


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Numeric entities too long for Python to parse are truncated but remain invalid."""
    return unescape(_LONG_NUMERIC_ENTITY_RE.sub(r"&#\1", text))


def _parse_tag(markup: str) -> tuple[str, int, str | None, str | None]:
    """Return a tag's name, depth delta (1 opens, -1 closes), class and fill. Other markup gets an empty name."""
    tag = _TAG_RE.fullmatch(markup)
    if not tag or tag[1]:
        return (tag[2].lower(), -1, None, None) if tag else ("", 0, None, None)
    name, attributes = tag[2].lower(), {}
    for key, *value, closing_slash in _ATTRIBUTE_RE.findall(tag[3]):
        attributes.setdefault(
            closing_slash or key.lower(), _decode_entities("".join(value))
        )
    return (
        name,
        int(name not in VOID_TAGS and "/" not in attributes),
        attributes.get("class"),
        attributes.get("fill"),
    )


def _slice_byte_ranges(
    data: pa.Buffer, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Return the strings at the given byte ranges, which must be sorted and non-overlapping."""
    offsets = pa.py_buffer(np.column_stack([starts, stops]).astype(np.int32))
    with_gaps = pa.Array.from_buffers(
        pa.string(), 2 * len(starts) - 1, [None, offsets, data]
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def _split(pages: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Tokenize pages, returning the markup tokens, the text after each, and the index of each page's end marker."""
    pages = pc.binary_join_element_wise(pages, _PAGE_END_MARKER, "")
    data = pages.buffers()[2]
    end_offsets = np.cumsum(pc.binary_length(pages)) - len(_PAGE_END_MARKER)
    raw = np.frombuffer(data, np.uint8, end_offsets[-1] + len(_PAGE_END_MARKER))
    brackets = np.flatnonzero((raw == ord("<")) | (raw == ord(">")))
    open_idx = np.flatnonzero(raw[brackets] == ord("<"))
    starts = brackets[open_idx]
    stops = brackets[open_idx + 1] + (raw[brackets[open_idx + 1]] == ord(">"))

    # Most tokens end at the next angle bracket. Only the rest are matched individually, skipping brackets inside them.
    candidates = _slice_byte_ranges(data, starts, stops).dictionary_encode()
    matches = [
        _MARKUP_RE.match(candidate.encode() + b"<")
        for candidate in candidates.dictionary.to_pylist()
    ]
    is_markup = np.array([bool(match) for match in matches])[candidates.indices]
    partial_idx = np.flatnonzero(
        np.array([bool(match) and match[0].endswith(b"<") for match in matches])[
            candidates.indices
        ]
    )
    page_limits = end_offsets[np.searchsorted(end_offsets, starts[partial_idx])]
    scan_offset = 0
    for idx, start, limit in zip(
        partial_idx.tolist(), starts[partial_idx].tolist(), page_limits.tolist()
    ):
        if start >= scan_offset:
            stops[idx] = scan_offset = _MARKUP_RE.match(raw, start, limit).end()
    is_markup[1:] &= starts[1:] >= np.maximum.accumulate(stops)[:-1]

    starts = starts[is_markup]
    stops = stops[is_markup]
    texts = _slice_byte_ranges(data, stops, np.append(starts[1:], stops[-1]))
    return (
        _slice_byte_ranges(data, starts, stops),
        texts,
        np.searchsorted(starts, end_offsets),
    )


def _gather_ranges(
    starts: np.ndarray, stops: np.ndarray, values: Callable[[np.ndarray], pa.Array]
) -> pa.Array:
    """Return one list per index range, holding the result of ``values`` for the indices in that range."""
    offsets = np.append(0, np.cumsum(stops - starts))
    indices = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)
    return pa.ListArray.from_arrays(offsets, values(indices))


class _TagIndex:
    """Columnar index of the tags in a batch of pages. Elements are identified by the index of their start tag."""

    def __init__(self, pages: pa.Array):
        markup, self.texts, self.page_ends = _split(pages)
        markup = markup.dictionary_encode()
        names, depth_deltas, classes, fills = zip(
            *map(_parse_tag, markup.dictionary.to_pylist())
        )
        self.spellings = markup.indices.to_numpy()
        self.classes = pa.array(classes, pa.string())
        self.fills = pa.array(fills, pa.string())
        self.names = np.array([crc32(name.encode()) for name in names])[self.spellings]
        self.steps = np.array(depth_deltas, np.int8)[self.spellings]
        self.pages = np.repeat(
            np.arange(len(pages)), np.diff(self.page_ends, prepend=-1)
        )
        self.page_starts = np.append(0, self.page_ends + 1)
        self.ends = np.where(
            self.steps > 0, self.page_ends[self.pages], np.arange(len(markup))
        )
        for page in self._pair_by_depth():
            self._pair_by_name(self.page_starts[page], self.page_ends[page])

    def _pair_by_depth(self) -> np.ndarray:
        """Match each start tag to the next end tag at the same depth, and return the pages with mismatched tags."""
        nesting_tags = np.flatnonzero(self.steps)
        depths = np.cumsum(self.steps[nesting_tags]) + (self.steps[nesting_tags] < 0)
        by_depth = nesting_tags[np.argsort(depths, kind="stable")]
        close_idx = np.flatnonzero(self.steps[by_depth] < 0)
        starts = by_depth[close_idx - 1]
        ends = by_depth[close_idx]
        is_valid = (self.steps[starts] > 0) & (self.names[starts] == self.names[ends])
        is_valid &= (starts < ends) & (self.pages[starts] == self.pages[ends])
        self.ends[starts[is_valid]] = ends[is_valid]
        return np.unique(self.pages[ends[~is_valid]])

    def _pair_by_name(self, first: int, last: int) -> None:
        """Match the tags of a malformed page by name.

        An end tag closes the nearest open element with the same name and everything nested in it. Unmatched end tags
        are ignored.
        """
        stack, depths_by_name = [], defaultdict(list)
        for idx, name, delta in zip(
            range(first, last),
            self.names[first:last].tolist(),
            self.steps[first:last].tolist(),
        ):
            if delta > 0:
                depths_by_name[name].append(len(stack))
                stack.append((idx, name))
                self.ends[idx] = last
            elif delta < 0 and depths_by_name[name]:
                for _ in range(len(stack) - depths_by_name[name][-1]):
                    start, closed_name = stack.pop()
                    depths_by_name[closed_name].pop()
                    self.ends[start] = idx

    def _over_ancestors(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the ancestor elements of each tag."""
        closed_sums = np.zeros_like(values)
        np.add.at(closed_sums, self.ends, values)
        return np.cumsum(values - closed_sums) - np.where(self.steps > 0, values, 0)

    @cached_property
    def _family(self) -> tuple[np.ndarray, np.ndarray]:
        """The parent and sibling index of each element. Root elements use the page's end marker as their parent."""
        n_tags = len(self.steps)
        elements = np.flatnonzero((self.steps >= 0) & (self.names != 0))
        depth_keys = np.sort(
            self._over_ancestors(np.ones(n_tags, int))[elements] * n_tags + elements
        )
        elements, ranks = depth_keys % n_tags, np.arange(len(elements))
        candidate_parents = elements[
            np.searchsorted(depth_keys, depth_keys - n_tags) - 1
        ]
        parents, sibling_idx = np.zeros((2, n_tags), int)
        parents[elements] = np.where(
            depth_keys < n_tags, self.page_ends[self.pages[elements]], candidate_parents
        )
        sibling_idx[elements] = ranks - np.maximum.accumulate(
            ranks * (np.diff(parents[elements], prepend=-1) != 0)
        )
        return parents, sibling_idx

    def _inside(
        self,
        elements: np.ndarray,
        name: bytes,
        values: Callable[[np.ndarray], pa.Array],
    ) -> pa.Array:
        matching_tags = np.flatnonzero((self.names == crc32(name)) & (self.steps >= 0))
        starts, stops = np.searchsorted(
            matching_tags, [elements, self.ends[elements]], side="right"
        )
        return _gather_ranges(
            starts, stops, lambda indices: values(matching_tags[indices])
        )

    def start(self, elements: np.ndarray) -> pa.Array:
        """Return the index of each element's start tag within its page."""
        return pa.array(elements - self.page_starts[self.pages[elements]], pa.int32())

    def end(self, elements: np.ndarray) -> pa.Array:
        """Return the index of the tag that closes each element, or of the page's end marker if it is unclosed."""
        return self.start(self.ends[elements])

    def parent(self, elements: np.ndarray) -> pa.Array:
        """Return the index of each element's parent. Within a page, only siblings share this value."""
        return self.start(self._family[0][elements])

    def place(self, elements: np.ndarray) -> pa.Array:
        """Hash each element's DOM path: the tag names and sibling indices from the root of the page down."""
        node_hashes = (
            self.names
            + 1009 * self._family[1]
            + self._over_ancestors(np.ones_like(self.names))
        ) ** 5
        return pa.array((self._over_ancestors(node_hashes) + node_hashes)[elements])

    def css_class(self, elements: np.ndarray) -> pa.Array:
        return self.classes.take(self.spellings[elements])

    def text(self, elements: np.ndarray) -> pa.Array:
        """Return each element's text content, with entities decoded and whitespace collapsed and trimmed."""

        def decode_text_nodes(indices: np.ndarray) -> pa.Array:
            text_nodes = self.texts.take(indices)
            has_entity = pc.match_substring(text_nodes, "&")
            decoded = pa.array(
                map(_decode_entities, text_nodes.filter(has_entity).to_pylist()),
                pa.string(),
            )
            return pc.replace_with_mask(text_nodes, has_entity, decoded)

        joined = pc.binary_join(
            _gather_ranges(elements, self.ends[elements], decode_text_nodes), ""
        )
        return pc.utf8_trim(
            pc.replace_substring_regex(joined, r"[\t-\r\x85\pZ]+", " "), " "
        )

    def paragraphs(self, elements: np.ndarray) -> pa.Array:
        """Return the text of each descendant ``p`` element."""
        return self._inside(elements, b"p", self.text)

    def icons(self, elements: np.ndarray) -> pa.Array:
        """Return the ``fill`` attribute of each descendant ``svg`` element."""
        return self._inside(
            elements, b"svg", lambda icons: self.fills.take(self.spellings[icons])
        )

    def describe(
        self, classes: tuple[str, ...] | None, fields: tuple[str, ...]
    ) -> pa.Array:
        """Return one list per page of the elements matching ``classes``, as structs with the requested ``fields``."""
        class_mask = (
            pc.is_in(self.classes, pa.array(classes))
            if classes
            else self.classes.is_valid()
        )
        elements = np.flatnonzero(
            class_mask.to_numpy(zero_copy_only=False)[self.spellings]
        )
        structs = pa.StructArray.from_arrays(
            [getattr(self, field)(elements) for field in fields], fields
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(elements, self.page_starts), structs
        )


def find_elements(
    html: Column | str, **selectors: tuple[tuple[str, ...] | None, tuple[str, ...]]
) -> Column:
    """Return a struct column with one array of matching elements per selector, in document order.

    Each selector is a ``(classes, fields)`` tuple: the exact ``class`` attribute values to match, or None for any
    class, and the ``ELEMENT_FIELD_TYPES`` keys to extract. Null HTML yields empty arrays.
    """

    def read_chunk(pages: pa.Array) -> pa.Array:
        encoded_pages = pages.fill_null("").cast(pa.string()).dictionary_encode()
        tag_index = _TagIndex(encoded_pages.dictionary)
        matches = pa.StructArray.from_arrays(
            [tag_index.describe(*selector) for selector in selectors.values()],
            list(selectors),
        )
        return matches.take(encoded_pages.indices)

    def read_pages(pages: pa.Array) -> pa.Array:
        chunks = [
            pages.slice(offset, _PAGES_PER_BATCH)
            for offset in range(0, len(pages), _PAGES_PER_BATCH)
        ]
        return pa.concat_arrays([read_chunk(chunk) for chunk in chunks])

    list_types = {
        key: pa.list_(pa.struct({name: ELEMENT_FIELD_TYPES[name] for name in fields}))
        for key, (_, fields) in selectors.items()
    }
    # Marked nondeterministic only so that Catalyst never copies the call into a pushed-down filter.
    return F.arrow_udf(
        read_pages, from_arrow_type(pa.struct(list_types))
    ).asNondeterministic()(F.make_valid_utf8(html))
