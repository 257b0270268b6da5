"""Extract the visible text, title, meta tags and links from HTML, tolerating malformed markup."""

from __future__ import annotations

import codecs
import re
from html import unescape
from typing import NamedTuple

# Elements that start a new line of text, and the attribute that holds each link element's URL.
BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hr li main nav ol option p pre section table td th tr ul""".split()
)
LINK_ATTRIBUTES = {
    "a": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "script": "src",
}

# Unclosed markup matches to the end of the page, so that no input is scanned twice. Self-closing
# tags, as in SVG and XHTML, do not hide the text that follows them.
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(script|style|title|template|noscript)(?![\w-])({_ATTRIBUTE_LIST_PATTERN})"
    r"(?:(?<=/)>|>?(.*?)(?:</\1[^>]*+>?|\Z))"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w.:-]+)""", re.ASCII | re.IGNORECASE
)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# The HTML spec requires the charset declaration to appear within this many bytes.
_CHARSET_SNIFF_BYTES = 1024
_LINE_BREAK_SENTINEL = "\0"
# Prefixes a line whose whitespace is preserved. Decoded text never contains a lone surrogate.
_PREFORMATTED_SENTINEL = "\ud800"


class ParsedPage(NamedTuple):
    """A page's visible text and metadata. Links have ``tag``, ``url`` and optionally ``text``."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def decode(content: bytes, content_type: str) -> str:
    """Decode a page, trying the BOM, the header's charset, the page's charset, then UTF-8."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    declarations = f"{content_type} {content[:_CHARSET_SNIFF_BYTES].decode('latin-1')}"
    for charset in (*bom_charsets, *_CHARSET_PATTERN.findall(declarations)):
        try:
            # The UTF-8 round trip replaces the lone surrogates that some codecs produce.
            return content.decode(charset, "replace").encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    return content.decode(errors="replace")


def parse_page(html: str) -> ParsedPage:
    """Parse HTML into one line of text per block, collapsing whitespace and unescaping entities.

    Line breaks and indentation are preserved inside ``pre`` elements.
    """
    fragments, title, metas, links = [], None, [], []
    anchor, anchor_start, in_pre = None, 0, False
    *parts, trailing_text = _MARKUP_PATTERN.split(
        html.replace(_LINE_BREAK_SENTINEL, "")
    )
    for leading_text, hidden_tag, hidden_attributes, content, tag, attributes in zip(
        *[iter(parts)] * 6
    ):
        if leading_text:
            fragments.append(unescape(leading_text))
        name = (tag or hidden_tag or "").lower()
        if name.lstrip("/") in BLOCK_ELEMENTS:
            in_pre = name == "pre" or (in_pre and name != "/pre")
            fragments.append(_LINE_BREAK_SENTINEL + _PREFORMATTED_SENTINEL * in_pre)
        elif name in LINK_ATTRIBUTES:
            url = _parse_attributes(attributes or hidden_attributes or "").get(
                LINK_ATTRIBUTES[name]
            )
            if url:
                links.append({"tag": name, "url": url})
            if name == "a":
                anchor = links[-1] if url else None
                anchor_start = len(fragments)
        elif name == "/a" and anchor:
            anchor_text = "".join(fragments[anchor_start:]).replace(
                _PREFORMATTED_SENTINEL, ""
            )
            anchor["text"] = _collapse_whitespace(
                anchor_text.replace(_LINE_BREAK_SENTINEL, " ")
            )
            anchor = None
        elif name == "meta":
            metas.append(_parse_attributes(attributes))
        elif name == "title" and title is None and content is not None:
            title = _collapse_whitespace(unescape(content))
    lines = map(
        _normalize_line,
        "".join([*fragments, unescape(trailing_text)]).split(_LINE_BREAK_SENTINEL),
    )
    return ParsedPage("\n".join(filter(None, lines)), title, metas, links)


def _parse_attributes(text: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE_PATTERN.findall(text))
    return {name.lower(): unescape("".join(value)) for name, *value in matches}


def _normalize_line(text: str) -> str:
    if text.startswith(_PREFORMATTED_SENTINEL):
        return text[1:].replace("\r\n", "\n").lstrip("\n").rstrip()
    return _collapse_whitespace(text)


def _collapse_whitespace(text: str) -> str:
    return " ".join(text.split())
