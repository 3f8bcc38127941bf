"""Parse HTML into leaf blocks (the text between block-level tags) with their ancestor context."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is excluded from the extracted text.
NON_CONTENT_TAGS = frozenset(
    "audio button iframe noscript script select style svg template textarea title video".split()
)
# Maps a start tag to the open block elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class name tokens that indicate content or boilerplate. They are only model features,
# pooled so that a token absent from the training pages still contributes.
CONTENT_CUES = frozenset("article content entry main post story".split())
ADVERT_CUES = frozenset(
    """ad ads adsbygoogle advert advertisement anzeige promo publicidad sponsor sponsored
    werbung""".split()
)
BOILERPLATE_CUES = ADVERT_CUES.union(
    """alert aside banner breadcrumb breadcrumbs comentarios comment commentaires comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer form
    header kommentare login masthead menu modal nav navbar navigation newsletter notice pagination
    popup related replies reply share sidebar social subscribe widget""".split()
)

_KNOWN_WORDS = BLOCK_TAGS | CONTENT_CUES | BOILERPLATE_CUES
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes like `has-sidebar` describe an element's contents or topic, not its role.
_MODIFIER = re.compile(
    r"(?<![A-Za-z])(?:has|no|with|without|category|tag|topic)(?![a-z])\S*"
)
_NUMERIC_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Context:
    """A block-level element, or an inline element with a boilerplate cue."""

    tag: str = "body"
    # Elements are numbered in the order of their start tags.
    number: int = 0
    parent: Context | None = field(default=None, repr=False)
    # `words` holds the element's tag and attribute tokens; `names` adds known ancestor tokens.
    words: frozenset[str] = frozenset()
    names: frozenset[str] = frozenset()


class Block(NamedTuple):
    text: str
    link_share: float
    context: Context


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the blocks with visible text, in document order and with whitespace collapsed.

    An inline ad is split into a separate block, placed after the block that contains it.
    """
    parser = _BlockParser()
    # Unlike a browser, HTMLParser fails on unknown marked sections and overlong numeric references.
    parser.feed(_NUMERIC_REFERENCE.sub(r"&#\1", html.replace("<![", "<! [")))
    parser.close()
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    tag: str
    context: Context
    # The context of the nearest block-level element.
    frame: Context
    hidden: bool
    in_link: bool


class _BlockParser(HTMLParser):
    """HTML parser that tracks open elements on a stack to handle any depth without recursion."""

    def __init__(self) -> None:
        super().__init__()
        root = Context()
        self.blocks: list[Block] = []
        self._path = [_Element("", root, root, False, False)]
        self._open = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._elements = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not (self._path[-1].hidden and self._open_unseen()):
            self.handle_endtag("p")
            while self._path[-1].frame.tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._path[-1].frame.tag)
        if tag in VOID_TAGS:
            return self.handle_data(" " if tag == "br" else "")
        attributes = {name: value or "" for name, value in attrs}
        _, context, block_context, hidden, in_link = self._path[-1]
        words = _words(tag, attributes)
        if tag in BLOCK_TAGS:
            if tag not in ("html", "body"):
                context = block_context = self._enter(context, tag, words)
        elif words & BOILERPLATE_CUES and not (self._open["pre"] or self._open["code"]):
            context = self._enter(context, tag, words)
        hidden = hidden or tag in NON_CONTENT_TAGS or "hidden" in attributes
        hidden = hidden or (
            "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
        )
        self._path.append(
            _Element(
                tag, context, block_context, hidden, in_link or "href" in attributes
            )
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        while self._open[tag]:
            innermost = self._path[-1].tag
            if (
                innermost in BLOCK_TAGS
                and tag not in BLOCK_TAGS
                and tag not in NON_CONTENT_TAGS
            ):
                return
            self._open[self._path.pop().tag] -= 1
            if innermost == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._path[-1].hidden:
            self._pieces.append((data, self._path[-1]))

    def end_block(self) -> None:
        if self._pieces:
            text_fragments, ad_fragments = [], []
            for data, element in self._pieces:
                is_inline = element.context is not element.frame
                is_ad = is_inline and element.context.words & ADVERT_CUES
                (ad_fragments if is_ad else text_fragments).append((data, element))
            self._add_block(text_fragments)
            self._add_block(ad_fragments)
            self._pieces = []

    def _add_block(self, fragments: list[tuple[str, _Element]]) -> None:
        if text := " ".join("".join(data for data, _ in fragments).split()):
            link_chars = sum(
                len(data.strip()) for data, element in fragments if element.in_link
            )
            contexts = {element.context for data, element in fragments if data.strip()}
            context = contexts.pop() if len(contexts) == 1 else fragments[0][1].frame
            self.blocks.append(Block(text, min(1, link_chars / len(text)), context))

    def _open_unseen(self) -> bool:
        return any(self._open[tag] for tag in NON_CONTENT_TAGS)

    def _enter(self, parent: Context, tag: str, words: frozenset[str]) -> Context:
        self._elements += 1
        # Inherit only known tokens to keep feature sets small on deeply nested pages.
        return Context(
            tag, self._elements, parent, words, parent.names & _KNOWN_WORDS | words
        )


def _words(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    # Skip a heading's id, which only repeats its text.
    attribute_names = ("class", "role", "itemprop", *["id"] * (tag not in HEADINGS))
    attribute_text = " ".join(
        attributes[name] for name in attribute_names if name in attributes
    )
    words = _NAME_WORD.findall(_MODIFIER.sub("", attribute_text))
    return frozenset([*tag.split("-"), *map(str.lower, words)])
