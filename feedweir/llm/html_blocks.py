"""Parse HTML into leaf blocks: the runs of text between block-level tags, with their ancestry."""

import collections
import functools
import re
import sys
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories from the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main "
    "menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = frozenset(
    "canvas datalist iframe noscript object script select style svg template textarea title".split()
)
_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class, id or role keywords that indicate main content or boilerplate.
_ARTICLE_TAGS = frozenset({"article", "main"})
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright discussion foot footer "
    "gdpr header login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply share side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE, FURNITURE = "article", "furniture"

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate numeric character references, since int() rejects strings with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Ancestry(NamedTuple):
    """The context that a text node inherits from its ancestor elements.

    `tag` is the nearest block-level ancestor. `tags` and `names` accumulate over all ancestors.
    `region` comes from the nearest ancestor that indicates one: `ARTICLE`, `FURNITURE`
    (boilerplate), or empty if none does.
    """

    tag: str = "body"
    tags: frozenset[str] = frozenset()
    names: frozenset[str] = frozenset()
    region: str = ""
    linked: bool = False
    hidden: bool = False


@dataclass(eq=False, slots=True)
class Box:
    """A block-level element that contains the page's blocks in the index range `[first, end)`."""

    parent: "Box | None"
    first: int
    end: int = sys.maxsize


class Block(NamedTuple):
    """A block's whitespace-collapsed text and its link density (the fraction inside links)."""

    text: str
    link_share: float
    ancestry: Ancestry
    box: Box


def _classify_region(outer: Ancestry, tag: str, names: frozenset[str]) -> str:
    # Some sites wrap the whole page in a form.
    only_in_form = outer.tags & _BOILERPLATE_TAGS == {"form"}
    no_boilerplate_words = not (outer.names | names) & _BOILERPLATE_WORDS
    if tag == "main" or (tag == "article" and only_in_form and no_boilerplate_words):
        return ARTICLE
    if tag in _BOILERPLATE_TAGS or names & _BOILERPLATE_WORDS:
        return FURNITURE
    # Comments and teasers are often marked up as articles, so ignore those inside boilerplate.
    if outer.region != FURNITURE and (tag in _ARTICLE_TAGS or names & _ARTICLE_WORDS):
        return ARTICLE
    return outer.region


@functools.lru_cache(maxsize=4096)
def _extend_ancestry(outer: Ancestry, tag: str, naming: str, hidden: bool) -> Ancestry:
    # Ignore page-level classes such as "has-sidebar", which don't describe individual blocks.
    classes = [] if tag in ("html", "body") else naming.split()
    names = frozenset(
        word.lower()
        for name in classes
        if not name.startswith(("has-", "no-", "with-"))
        for word in _NAME_WORD.findall(name)
    )
    is_block = tag in _BLOCK_TAGS
    return Ancestry(
        tag if is_block else outer.tag,
        outer.tags | {tag} if is_block else outer.tags,
        outer.names | (names & (_ARTICLE_WORDS | _BOILERPLATE_WORDS)),
        _classify_region(outer, tag, names),
        outer.linked or tag == "a",
        outer.hidden or hidden or tag in _UNRENDERED_TAGS,
    )


class _BlockParser(HTMLParser):
    """Tracks the stack of open elements and implicitly closes those with optional end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [("", Ancestry(), Box(None, 0))]
        self._open = collections.Counter()
        self._runs: list[tuple[str, Ancestry, Box]] = []

    def end_block(self) -> None:
        if self._runs and (
            text := " ".join("".join(run[0] for run in self._runs).split())
        ):
            link_chars = sum(
                len(run.strip()) for run, context, _ in self._runs if context.linked
            )
            _, ancestry, box = max(self._runs, key=lambda run: len(run[0].strip()))
            self.blocks.append(
                Block(text, min(link_chars / len(text), 1.0), ancestry, box)
            )
        self._runs.clear()

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            closed_tag, _, box = self._stack.pop()
            self._open[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
                box.end = len(self.blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            for implied_end_tag in ("p", *_CLOSED_BY.get(tag, ())):
                if self._stack[-1][1].tag == implied_end_tag:
                    self._close(implied_end_tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self._close(tag)
        if tag not in _VOID_TAGS:
            naming, hidden = "", False
            for name, value in attrs:
                if name in ("class", "id", "role"):
                    naming += f" {value or ''}"
                elif (
                    name == "hidden"
                    or name == "style"
                    and _HIDDEN_STYLE.search(value or "")
                ):
                    hidden = True
            _, outer, box = self._stack[-1]
            box = Box(box, len(self.blocks)) if tag in _BLOCK_TAGS else box
            self._stack.append((tag, _extend_ancestry(outer, tag, naming, hidden), box))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        _, ancestry, box = self._stack[-1]
        if not ancestry.hidden:
            self._runs.append((data, ancestry, box))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do. The base class may raise an error."""
        return self.parse_bogus_comment(i, report)


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in document order, with character references decoded."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    # If the page is truncated inside a tag or comment, don't flush the remainder as text.
    if not re.match("<[!/A-Za-z]", parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks
