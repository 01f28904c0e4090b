"""Main text of web pages by rules over their blocks, in two passes.

A page falls into blocks at its block-level tags.  What tags, classes and roles name
as menus, sidebars, notices, forms, adverts or comments is left out.  The first pass
decides each other block by its share of link text, its length and its share of stop
words: many links mean boilerplate, a long block with common words is text.  In the
second pass, blocks too short or too plain to tell follow their nearest decided
neighbours.  Where no block has enough common words, those that are not links are told
by length alone, and if all are short, all of them are text.  On a page with an ``article``
or ``main`` element, only blocks inside are judged, and lists of links among them say
nothing about their neighbours.

Names leave out no part that holds an article, nor a section of one or the most of its
text.  A menu or header that is never closed counts for nothing, so it can't swallow the page.
Markup is read once from start to end, whatever is wrong with it.

A null page is empty; a page without main text gives an empty string.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common words of English, German, French, Spanish, Italian, Portuguese, Dutch, Polish, Czech, Russian, Ukrainian,
#: Swedish, Danish, Norwegian, Turkish, Romanian, Hungarian, Finnish, Indonesian and Vietnamese.
STOP_WORDS = frozenset(
    """a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the their
    they this to was we were which with you aber als auch auf aus bei das dass dem den der des die ein eine einem einen
    einer er es für hat ich im ist mit nicht oder sich sie sind und von war werden wie wir zu zum zur au aux avec ce ces
    dans de du elle en est et il la le les leur mais ne nous ou par pas plus pour qu que qui sa se ses son sont sur un une
    vous al como con del el ella ellos era esta este fue hay las lo los más no o para pero por se ser si sin sobre su sus
    una uno y ya anche che chi come da dei del della delle di gli ha i il in ma nel nella non per più questo sono ao as com
    da das do dos e em foi isso mais mas na não nas nos os pela pelo quando são sem seu sua também tem um uma dat deze dit
    een en het hij ik maar met naar niet om ook op te uit van voor ze zijn ale bo być była było był co czy dla do go ich
    jak jest już ma na nad nie o od oraz po przez przy się są tak to tylko w we z za ze że aby bylo byl byla jako jeho jej
    jejich jsem jsou které který k ne podle pro při s si tak u v však а без бы был была были было в вы для до его ее её
    если же за и из или им их к как когда кто мы на не него но о об он она они от по при с со так то только у уже что
    чтобы это я або але був була від він вона вони та є з й ми про ця це що як att av den det ett från för han har hon
    i inte jag kan med men när och om på så till var vi är af at blev de der en er et fra havde hun ikke jeg og som til
    være bir bu çok da daha de değil gibi için ile kadar ki ne o olan olarak sonra ve veya acest au care cu din este fi
    la mai nu pe pentru sau și un az egy ez hogy is meg mint nem volt ei että hän ja jos joka kun mutta myös niin oli on
    ovat se adalah akan dan dari dengan di ini itu juga ke oleh pada tidak untuk yang các có của cho được không là một
    những này trong và với""".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
#: Elements whose content is never main text.
LEFT_OUT = frozenset("nav footer aside form menu dialog button select textarea option label svg canvas object video audio iframe".split())
#: Whole names in a class or role, or the id of a ``div``, that say the same.
SIGNS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disclaimer disqus footer menu modal nav navbar navigation newsletter notice
    notices pager pagination popup promo promoted related replies reply search share sharing sidebar social sponsor
    sponsored subscribe toolbar widget ad-banner ad-container ad-slot comment-list comments-area cookie-banner cookie-consent
    cookie-notice main-menu main-nav nav-menu newsletter-signup page-footer post-navigation related-articles related-links
    related-posts share-buttons site-footer site-nav social-links social-share widget-area""".split()
)
COMMENT_SIGNS = frozenset("comment comments disqus replies reply".split())
#: First words of names that an article's own text never bears.
ADVERTS = frozenset("ad ads advert advertisement advertising adverts consent cookie cookies newsletter popup promo promoted sponsor sponsored".split())
#: Last words of longer names, such as ``left-sidebar``, that say the same, and first words that take it back.
LAST_WORDS = frozenset("sidebar comments footer navbar navigation advert advertisement breadcrumbs".split())
WITHOUT = frozenset("has with no without".split())
#: Elements before the text, which a page may forget to close.
OPENING = frozenset("nav menu header".split())
LISTS = frozenset("ul ol dl menu table".split())
VOID = frozenset("hr br img input link meta".split())
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+)>?""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""")
WORD = re.compile(r"[^\W\d_]+")

#: Scripts without words in the list above, and those of them that say much in few characters.
UNLISTED = re.compile("[\u0370-\u03ff\u0530-\u1dff\u1f00-\u1fff\u2e80-\ufdff\U00020000-\U0003ffff]")
DENSE = re.compile("[\u2e80-\ud7ff\uf900-\ufaff\U00020000-\U0003ffff]")

LONG = 70  # characters from which a block can be told by its words
COMMON = 0.2  # share of stop words in running text
LINKED = 0.5  # share of link text in a list of links
LINKS = 0.8  # share of its items that are links


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None = None
    left_out: bool = False
    doubtful: bool = False  # left out unless it holds an article, or is much of one
    advert: bool = False
    closed: bool = False
    article: Element | None = None  # the nearest one around, or itself
    listed: Element | None = None  # the list or table that it belongs to
    beside: bool = False  # in a doubtful part of its article
    size: int = 0  # characters of an article's own text
    total: int = 0  # characters of all text inside


@dataclass
class Block:
    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def blocks(page: str) -> list[Block]:
    """The page's blocks that hold text and are not left out, in order."""
    top = Element("")
    elements, stack, found, block, in_link, at = [top], [top], [], Block(top), False, 0

    def finish() -> None:
        nonlocal block
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            found.append(block)
        block = Block(stack[-1])

    def add(text: str) -> None:
        text = html.unescape(text)
        block.parts.append(text)
        block.linked += len(text) * in_link

    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            add(page[at : mark.start()])
        at = mark.end()
        closing, tag = mark[2], (mark[3] or "").lower()
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            block.parts.append(" ")
        elif tag in BLOCK_TAGS or tag in LEFT_OUT:
            in_link = False
            if closing:
                depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag), None)
                if depth is not None:
                    stack[depth].closed = True
                    del stack[depth:]
            else:
                if stack[-1].tag == "p" and tag in BLOCK_TAGS:
                    stack.pop()  # a paragraph ends where the next block begins
                if tag not in VOID:
                    stack.append(_opened(tag, mark[4], stack[-1]))
                    elements.append(stack[-1])
            finish()
    if at < len(page):
        add(page[at:])
    finish()
    _keep_articles(elements, found)
    return [b for b in found if not b.element.left_out]


def _opened(tag: str, attributes: str, parent: Element) -> Element:
    names = set()
    if "=" in attributes:
        for kind, *value in ATTRIBUTE.findall(attributes):
            if kind.lower() in ("class", "role") or (kind.lower() == "id" and tag == "div"):  # other ids are mostly made from headings
                names.update("".join(value).lower().replace("_", "-").split())
    article = tag in ("article", "main")
    out = tag in LEFT_OUT - {"form"} or (tag == "header" and not parent.article)
    doubtful = False
    if tag not in ("html", "body", "main"):
        out = out or any(n.split("-")[0] in COMMENT_SIGNS or n.endswith("-comments") for n in names)
        doubtful = not article and (tag == "form" or any(map(_is_sign, names)))
    advert = any(n.split("-")[0] in ADVERTS for n in names)
    made = Element(tag, parent, out, doubtful, advert, False, parent.article, parent.listed)
    if article:
        made.article, made.listed = made, None
    elif tag in LISTS and not (parent.article and parent.listed):
        made.listed = made
    return made


def _is_sign(name: str) -> bool:
    first, _, _ = name.partition("-")
    return name in SIGNS or ("-" in name and name.rsplit("-", 1)[1] in LAST_WORDS and first not in WITHOUT)


def _keep_articles(elements: list[Element], found: list[Block]) -> None:
    """Leaves out doubtful elements, but none that holds an article of the page, as against a short teaser, or the most of one."""
    for block in found:
        block.element.total += len(block.text)
    for element in reversed(elements[1:]):
        element.parent.total += element.total
    for element in elements[1:]:
        element.left_out = element.parent.left_out or (element.left_out and (element.closed or element.tag not in OPENING))
        around = element.parent.article
        if element.doubtful and not element.advert and around and (element.tag == "section" or 2 * element.total > around.total):
            element.doubtful = False
        element.beside = element.article is not element and (element.doubtful or element.parent.beside)
    articles = [e for e in elements if e.article is e and not e.left_out]
    for block in found:
        if block.element.article and not block.element.beside:
            block.element.article.size += len(block.text)
    longest = max((a.size for a in articles), default=0)
    held = set()
    for article in articles:
        around = article.parent if 2 * article.size >= longest > 0 else None
        while around and around not in held:
            held.add(around)
            around = around.parent
    for element in elements[1:]:
        element.left_out = element.left_out or (element.doubtful and element not in held) or element.parent.left_out


def link_lists(found: list[Block]) -> set[Element]:
    """Lists and tables made of links, each judged as a whole."""
    sums: dict[Element, list[int]] = {}
    for block in found:
        if block.element.listed:
            total = sums.setdefault(block.element.listed, [0, 0, 0, 0])
            for i, n in enumerate((len(block.text), block.linked, 1, mostly_links(block))):
                total[i] += n
    return {e for e, (size, linked, items, links) in sums.items() if linked > LINKED * size and links >= LINKS * items}


def mostly_links(block: Block) -> bool:
    return block.linked > LINKED * len(block.text)


def decide(block: Block, of_links: set[Element]) -> bool | None:
    """First pass: whether a block is main text, or None where it can't be told alone."""
    text, element = block.text, block.element
    if mostly_links(block):
        return None if (element.article or element.listed) and element.listed not in of_links else False
    if not is_long(text):
        return None
    if not text.isascii() and 2 * len(UNLISTED.findall(text)) > len(text):
        return True
    words = WORD.findall(text.lower())
    common = sum(w in STOP_WORDS for w in words)
    return True if common >= COMMON * len(words) else None


def is_long(text: str) -> bool:
    return len(text) >= LONG or (not text.isascii() and len(text) + 2 * len(DENSE.findall(text)) >= LONG)


def main_text(page: str) -> str:
    """The page's main text, blocks apart by an empty line."""
    found = blocks(page)
    if any(b.element.article for b in found):
        found = [b for b in found if b.element.article]
    of_links = link_lists(found)
    first = [decide(b, of_links) for b in found]
    if True not in first:
        plain = [verdict is None and not mostly_links(b) for b, verdict in zip(found, first)]
        some_long = any(p and is_long(b.text) for b, p in zip(found, plain))
        first = [True if p and (is_long(b.text) or not some_long) else verdict for b, p, verdict in zip(found, plain, first)]
    heard = [None if b.element.article and verdict is False else verdict for b, verdict in zip(found, first)]
    before, after = _nearest(heard), _nearest(heard[::-1])[::-1]
    kept = []
    for i, (block, verdict) in enumerate(zip(found, first)):
        if verdict is None:
            (left, left_at), (right, right_at) = before[i], after[i]
            to_left, to_right = i - left_at, len(first) - 1 - right_at - i
            if left is None or right is None or to_left == to_right:
                verdict = left or right
            else:
                verdict = left if to_left < to_right else right
        if verdict:
            kept.append(block.text)
    return "\n\n".join(kept)


def _nearest(verdicts: list[bool | None]) -> list[tuple[bool | None, int]]:
    """For each block, the last decided verdict so far and where it stands; None before the first."""
    last, out = (None, -1), []
    for i, verdict in enumerate(verdicts):
        if verdict is not None:
            last = (verdict, i)
        out.append(last)
    return out


def extract_text(page: Column) -> Column:
    """Main text of an HTML column."""

    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p or "") for p in pages.to_pylist()], pa.string())

    return F.arrow_udf(extracted, "string")(page)
