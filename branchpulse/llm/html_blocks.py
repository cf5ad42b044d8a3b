"""Split a web page into blocks of text, with hashes of the elements that hold them."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import xxhash

# Comments, elements whose content isn't markup, tags, other declarations, text. Quotes count only after "=", and a tag
# that isn't closed ends at the next one, so that no part of a broken page is read twice.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|math)\b(?:=\s*+(?:"[^"]*"|'[^']*')|[^<>])*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/)?(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:=\s*+(?:"[^"]*"|'[^']*')|[^<>])*+)>?
    |<[!?/][^>]*+>?
    |(?P<text>[^<]+|<)""", re.VERBOSE | re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
CONTAINERS = set("""address article aside body caption center dd details dialog dir div dl dt fieldset figure footer form
    header hr html legend li main menu nav ol section summary table tbody tfoot thead tr ul""".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# A new element of these kinds ends an open one of the listed kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Elements that never hold the article's text, by tag or by a word of their class, id or role. Forms and blocks with
# such a word may also be wrappers around the whole article.
ASIDE_TAGS = set("head nav footer aside button select menu dialog object".split())
ASIDE_WORDS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr
    notice notices alert popup modal overlay newsletter subscribe subscription signup login sidebar comment comments disqus
    respond replies share sharing social related recommended breadcrumb breadcrumbs pagination pager nav navbar navigation
    menu menubar footer masthead toolbar widget complementary contentinfo search""".split())


@dataclass
class _Element:
    tag: str
    aside: bool
    depth: int  # 2 in the main element, 1 in an article, else 0
    part: int  # the innermost of the page's removable parts that holds it, itself included, or -1
    is_part: bool
    mark: int  # the innermost of the forms and blocks with an aside's word that holds it, itself included, or -1


@dataclass
class Block:
    text: str
    part: int


class _Parts:
    """Hashes of a page's parts. A part's hash covers its own source and its inner parts' hashes, so all is read once."""

    def __init__(self, page: str):
        self.page, self.done, self.hashers, self.hashes = page, 0, [], []

    def read(self, stop: int, part: int) -> None:
        if part >= 0:
            self.hashers[part].update(self.page[self.done:stop].encode())
        self.done = stop

    def open(self, start: int, outer: int) -> int:
        self.read(start, outer)
        self.hashers.append(xxhash.xxh64())
        self.hashes.append(0)
        return len(self.hashes) - 1

    def close(self, stop: int, part: int, outer: int) -> None:
        self.read(stop, part)
        digest = self.hashers[part].digest()
        self.hashes[part] = int.from_bytes(digest, signed=True)
        self.hashers[part] = None
        if outer >= 0:
            self.hashers[outer].update(digest)


def _is_marked(tag: str, attributes: str, depth: int) -> bool:
    if tag == "form":
        return True
    if tag in ("article", "main", "body", "html") and not depth:
        return False
    words = {word for match in _NAMES.finditer(attributes) for word in re.split(r"[^a-z]+", "".join(filter(None, match.groups())).lower())}
    return bool(words & ASIDE_WORDS) or "header" in words and not depth


def text_blocks(page: str) -> tuple[list[Block], list[int]]:
    """The blocks of a page's main element, or else of its articles, in page order, and the hashes of its parts.

    A part is an element that a site's template may have put there: anything but the page
    itself, its article, and the article's own paragraphs and headings. Blocks name the
    innermost part that they lie in, or -1. Pages without an article or main element are
    taken whole.
    """
    stack, parts, pieces = [_Element("", False, 0, -1, False, -1)], _Parts(page), []
    opened: Counter[str] = Counter()
    found: list[tuple[int, int, Block]] = []
    outer_marks: list[tuple[int, int]] = []  # of each marked element: the one around it, and how many there are around it
    # The innermost marked element around each article and main element.
    around: dict[str, set[int]] = {"article": set(), "main": set()}

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text and not stack[-1].aside:
            found.append((stack[-1].depth, stack[-1].mark, Block(text, stack[-1].part)))

    def close(at: int, stop: int) -> None:
        """End all elements from a place in the stack on."""
        while len(stack) > at:
            element = stack.pop()
            opened[element.tag] -= 1
            if element.is_part:
                parts.close(stop, element.part, stack[-1].part)

    for token in _TOKEN.finditer(page):
        if token["text"]:
            if not stack[-1].aside:
                pieces.append(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if tag in ("br", "td", "th"):
            pieces.append(" ")
        if not tag or tag == "br":
            continue
        block = tag in CONTAINERS or tag in PROSE
        if block:
            flush()
        if token["end"]:
            if opened[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), token.end())
            continue
        ended = {"p"} if block else set()
        if tag in ENDS:
            ended = ended | ENDS[tag]
        # A paragraph or item left open ends here, with inline elements that are open in it.
        if any(opened[other] > 0 for other in ended):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ended:
                    close(i, token.start())
                    break
                if stack[i].tag in CONTAINERS:
                    break
        if tag in EMPTY:
            continue
        outer = stack[-1]
        depth = max(outer.depth, {"main": 2, "article": 1}.get(tag, 0))
        aside = outer.aside or tag in ASIDE_TAGS or tag == "header" and not outer.depth
        marked = not aside and _is_marked(tag, token["attributes"], outer.depth)
        aside = aside or marked and not block
        is_part = block and not aside and tag not in ("article", "main", "body", "html") and not (depth and tag in PROSE)
        part, mark = parts.open(token.start(), outer.part) if is_part else outer.part, outer.mark
        if marked and block:
            outer_marks.append((mark, outer_marks[mark][1] + 1 if mark >= 0 else 1))
            mark = len(outer_marks) - 1
        stack.append(_Element(tag, aside, depth, part, is_part, mark))
        opened[tag] += 1
        if tag in around and not aside:
            around[tag].add(mark)
    flush()
    close(1, len(page))
    # Marked elements around the least enclosed articles are wrappers; others, such as comments, are asides.
    wrappers = {-1}
    enclosed = lambda mark: outer_marks[mark][1] if mark >= 0 else 0
    for marks in around.values():
        least = min(map(enclosed, marks), default=0)
        for mark in marks:
            if enclosed(mark) == least:
                while mark not in wrappers:
                    wrappers.add(mark)
                    mark = outer_marks[mark][0]
    # An article in a wrapper may be a teaser, so it doesn't rule out the text beside it.
    kept = [(0 if mark >= 0 and depth == 1 else depth, block) for depth, mark, block in found if mark in wrappers]
    deepest = max((depth for depth, _ in kept), default=0)
    return [block for depth, block in kept if depth == deepest], parts.hashes
