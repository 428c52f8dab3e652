"""Extract the text, title and links from a web page.

The patterns accept end of input in place of a missing closing delimiter, so malformed markup is no slower to parse
than well-formed markup.
"""

import codecs
import html
import re
from dataclasses import dataclass

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_NON_VISIBLE_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(script|style|template|title)(?![\w-]){_ATTRIBUTES}>?(.*?)(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_TAG = re.compile(rf"<(/?[A-Za-z][A-Za-z0-9-]*+|[!?])({_ATTRIBUTES})>?")
_LINK_TARGET = re.compile(
    r"""(?<![\w-])(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.I
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I | re.A)
_SNIFFED_BYTES = 1_024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# HTML elements that start a new line of text, and those that link to another resource.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)
_LINK_TAGS = frozenset("a area audio embed iframe img link source video".split())


@dataclass(frozen=True)
class Page:
    text: str
    title: str | None = None
    links: tuple[dict[str, str], ...] = ()


def decode_content(content: bytes, content_type: str) -> str:
    """Decode ``content`` using its byte order mark or the charset in the content type or page, defaulting to UTF-8."""
    bom_encodings = [
        encoding
        for bom, encoding in _BYTE_ORDER_MARKS.items()
        if content.startswith(bom)
    ]
    declared_encodings = _CHARSET.findall(content_type) or _CHARSET.findall(
        content[:_SNIFFED_BYTES].decode("latin-1")
    )
    for encoding in (*bom_encodings, *declared_encodings):
        try:
            return content.decode(encoding, "replace")
        except (LookupError, UnicodeError):
            continue
    return content.decode("utf-8", "replace")


def parse_html(markup: str) -> Page:
    """Extract the title, visible text (one line per block element) and links. Relative URLs are not resolved."""
    sections = _NON_VISIBLE_MARKUP.split(markup)
    titles = (
        content
        for tag, content in zip(sections[1::3], sections[2::3])
        if tag and tag.lower() == "title"
    )
    title = next(map(_normalise_text, titles), None)

    leading_text, *tokens = _TAG.split("".join(sections[::3]))
    lines, links = [[leading_text]], []
    for tag, attributes, text in zip(
        map(str.lower, tokens[::3]), tokens[1::3], tokens[2::3]
    ):
        if tag in _LINK_TAGS and (url_match := _LINK_TARGET.search(attributes)):
            links.append(
                {"tag": tag, "url": _unescape_html(url_match[url_match.lastindex])}
            )
        if tag.lstrip("/") in _BLOCK_TAGS:
            lines.append([text])
        else:
            lines[-1].append(text)
    visible_lines = map(_normalise_text, filter(None, map("".join, lines)))
    return Page("\n".join(filter(None, [title, *visible_lines])), title, tuple(links))


def _normalise_text(text: str) -> str:
    return " ".join(_unescape_html(text).split())


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's integer string conversion limit.
        return text
