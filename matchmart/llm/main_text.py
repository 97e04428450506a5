"""Main text of web pages.

A page is cut into blocks at its block-level tags.  Elements end where HTML
ends them, with or without a tag of their own.  Parts that are marked as
something else (menus, forms, scripts, adverts, comments and so on) are left
out, unless they hold the article or most of the text: names such as
"has-sidebar" also stand on the frame around an article.  The remaining blocks
are classified in two passes:

1. a block full of links is boilerplate; one with enough function words and
   some length is text, and where the page's language has other function words,
   length is enough; other blocks, mostly short ones, stay undecided;
2. an undecided block takes the label of the nearest decided blocks around it
   in the same part of the page.  Where they differ, or none is decided,
   blocks of the article itself are text and others are boilerplate.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Function words of English, French, German and Spanish.
FUNCTION_WORDS = frozenset("""
a an and are as at be but by for from has have he in is it its not of on or that the their there they this to was were which with you
au aux avec ce ces dans de des du elle en est et il la le les mais ne ou par pas pour que qui sa se ses sur un une
als auch auf aus bei das dass dem den der des die ein eine einer es für im in ist mit nicht sich sie und von war wie zu zum
como con de del el en es esta la las lo los más no para pero por que se su sus un una y
""".split())
#: Elements that end a block.
BLOCK_TAGS = frozenset("""
address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header
hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
#: Elements whose content is not read as text, and others that seldom hold main text.
NEVER_TAGS = frozenset("button canvas head iframe noscript object select svg template textarea title".split())
OTHER_TAGS = frozenset("aside dialog footer form menu nav".split())
#: Words in a class, id or role that mark a part as something else.
OTHER_NAMES = frozenset("""
ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead
menu modal nav navbar navigation newsletter notice notices popup promo promoted related respond share sidebar social sponsor sponsored
subscribe widget complementary contentinfo search
""".split())
#: Those of them that mark what readers wrote below an article.
READER_NAMES = frozenset("comment comments disqus respond".split())
#: Words before a name that tell of a part elsewhere: "has-sidebar", "no-ads".
ELSEWHERE = frozenset("has have with without no".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: Elements that a start tag ends, and those that keep it from reaching further out.
ENDED_BY = {name: (ended, around) for names, ended, around in (
    (("li",), ("li",), ("ul", "ol", "menu")), (("dt", "dd"), ("dt", "dd"), ("dl",)), (("td", "th"), ("td", "th"), ("table",)),
    (("tr",), ("tr",), ("table",)), (("tbody", "tfoot", "thead"), ("tbody", "tfoot", "thead", "caption"), ("table",)))
            for name in names}
CELLS, TABLE_TAGS = ("td", "th", "caption", "table"), frozenset("caption table tbody td tfoot th thead tr".split())
HEAD_TAGS = frozenset("base link meta noscript template title".split())

#: Shares of linked characters and of function words, and characters of a block that can be decided alone.
MOST_LINKS, LEAST_WORDS, LEAST_CHARS = 0.5, 0.15, 60
#: Share of function words in the long blocks of a page whose language has the words above.
KNOWN_WORDS = 0.2
#: Characters in long blocks of a marked part that can be the text of the page.
LEAST_ARTICLE = 200

TAG = re.compile(r"""
    <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style)\b(?:[^>"']|"[^"]*"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    | </?[a-z!?][^>]*(?:>|\Z)
""", re.DOTALL | re.IGNORECASE | re.VERBOSE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
WORD = re.compile(r"[^\W\d_]+")
#: Characters of scripts that write a word with one or two of them.
WIDE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")


@dataclass
class Part:
    """An element that is marked as something else, or an article; ``kind`` says which."""

    parent: int
    kind: str
    in_article: bool
    text_before: bool
    chars: int = 0


@dataclass
class Block:
    text: str
    linked: int
    section: int
    in_article: bool
    part: int = 0

    def __post_init__(self) -> None:
        self.is_long = len(self.text) >= LEAST_CHARS or len(self.text) + len(WIDE.findall(self.text)) >= LEAST_CHARS
        self.is_links = self.linked > MOST_LINKS * len(self.text)

    def words(self) -> tuple[int, int]:
        """The numbers of function words and of all words."""
        words = WORD.findall(self.text.lower())
        return sum(word in FUNCTION_WORDS for word in words), len(words)


class OpenElements:
    """The elements around a place in the page, the innermost last."""

    def __init__(self) -> None:
        self.elements: list[tuple[str, int]] = []
        self.places: dict[str, list[int]] = {}
        self.block_places = [-1]

    def last(self, names: Iterable[str]) -> int:
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=-1)

    def part(self, place: int | None = None) -> int:
        """The part around the element at ``place``, or around what comes next."""
        place = len(self.elements) if place is None else place
        return self.elements[place - 1][1] if place else 0

    def open(self, name: str, part: int) -> None:
        self.places.setdefault(name, []).append(len(self.elements))
        if name in BLOCK_TAGS or name in OTHER_TAGS:
            self.block_places.append(len(self.elements))
        self.elements.append((name, part))

    def end_from(self, place: int) -> None:
        while len(self.elements) > place:
            self.places[self.elements.pop()[0]].pop()
        while self.block_places[-1] >= place:
            self.block_places.pop()

    def make_room(self, name: str) -> None:
        """End the elements that cannot go on around a new one."""
        if self.places.get("head") and name not in HEAD_TAGS:
            self.end_from(self.last(("head",)))
        if name in BLOCK_TAGS or name in OTHER_TAGS:
            if self.places.get("p") and (place := self.last(("p",))) > self.last(CELLS):
                self.end_from(place)
            ended, around = ENDED_BY.get(name, ((), ()))
            if ended and (place := self.last(ended)) > self.last(around):
                self.end_from(place)

    def closed_by(self, name: str) -> int:
        """The first element that an end tag ends; one without its element ends nothing."""
        if self.places.get(name):
            place = self.places[name][-1]
            if name in TABLE_TAGS:
                limit = -1 if name == "table" else self.last(("table",))
            elif name in BLOCK_TAGS or name in OTHER_TAGS or name in NEVER_TAGS:
                limit = -1 if name in ("body", "html") else self.last(CELLS)
            else:
                limit = self.block_places[-1]
            if place >= limit:
                return place
        return len(self.elements)


def _marks(attributes: str) -> set[str]:
    """The words of a class, id or role that mark an element as something else."""
    found = set()
    for name in " ".join("".join(names) for names in NAMES.findall(attributes)).split():
        words = [word.lower() for word in NAME_PART.findall(name)]
        found.update(word for before, word in zip(["", *words], words) if word in OTHER_NAMES and before not in ELSEWHERE)
    return found


def _kind(name: str, attributes: str, in_article: bool) -> str:
    """``never``, ``other``, ``readers`` or ``article`` for an element that is a part of its own."""
    if name in NEVER_TAGS:
        return "never"
    marks = _marks(attributes) if "=" in attributes and name not in ("html", "body") else set()
    if name in ARTICLE_TAGS:
        return "reply" if marks & READER_NAMES else name
    if marks & READER_NAMES:
        return "readers"
    return "other" if marks or name in OTHER_TAGS or name == "header" and not in_article else ""


def _left_out(parts: list[Part]) -> list[bool]:
    """Whether each part is something else than the text of the page."""
    for part in reversed(parts[1:]):
        parts[part.parent].chars += part.chars
    holders = set()
    for kind in ARTICLE_TAGS:
        at = max((i for i, part in enumerate(parts) if part.kind == kind), key=lambda i: parts[i].chars, default=0)
        while at and at not in holders:
            holders.add(at)
            at = parts[at].parent
    out, scopes = [False], [0]
    for i, part in enumerate(parts[1:], 1):
        scope = scopes[part.parent]
        most = part.chars >= LEAST_ARTICLE and 2 * part.chars > parts[scope].chars
        kept = (part.kind in ("article", "main", "reply") or i in holders
                or most and not (part.kind == "readers" and part.text_before))
        out.append(out[part.parent] or part.kind == "never" or not kept)
        scopes.append(i if part.kind in ARTICLE_TAGS else scope)
    return out


def blocks(page: str) -> list[Block]:
    """The blocks of a page outside the parts that are something else."""
    found: list[Block | int] = []
    parts = [Part(-1, "page", False, False)]
    pieces: list[tuple[str, bool]] = []
    elements = OpenElements()
    at = section = 0
    in_link = text_before = False

    def in_article() -> bool:
        return elements.last(ARTICLE_TAGS) >= 0

    def add(raw: str) -> None:
        if elements.elements and elements.elements[-1][0] == "head" and raw.strip():
            elements.end_from(len(elements.elements) - 1)
        if raw and parts[elements.part()].kind != "never":
            pieces.append((raw, in_link))

    def end_block() -> None:
        nonlocal text_before
        text = " ".join(html.unescape("".join(raw for raw, _ in pieces)).split())
        if text:
            linked = sum(len(" ".join(html.unescape(raw).split())) for raw, is_link in pieces if is_link)
            block = Block(text, linked, section, in_article(), elements.part())
            found.append(block)
            if block.is_long and not block.is_links:
                parts[block.part].chars += len(text) - linked
                text_before |= parts[block.part].kind in ("page", *ARTICLE_TAGS)
        pieces.clear()

    for tag in TAG.finditer(page):
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            add(" ")
        elif name in BLOCK_TAGS or name in OTHER_TAGS or name in NEVER_TAGS:
            end_block()
        if name == "a":
            in_link = not tag["close"] and "href" in tag["rest"].lower()
        section += name in ARTICLE_TAGS
        if tag["close"]:
            place = elements.closed_by(name)
            if elements.part() != elements.part(place):
                end_block()
            elements.end_from(place)
            continue
        elements.make_room(name)
        if name in VOID_TAGS or tag["rest"].endswith("/") and (name == "svg" or parts[elements.part()].kind == "never"):
            continue
        part = elements.part()
        if parts[part].kind != "never" and (kind := _kind(name, tag["rest"], in_article())):
            end_block()
            parts.append(Part(part, kind, in_article(), text_before))
            part = len(parts) - 1
            found.append(part)
        elements.open(name, part)
    add(page[at:])
    end_block()

    out, kept, gaps = _left_out(parts), [], 0
    for item in found:
        if isinstance(item, int):
            gaps += out[item] and not parts[item].in_article
        elif not out[item.part]:
            item.section += gaps
            kept.append(item)
    return kept


def _labels(found: list[Block]) -> list[bool | None]:
    """Whether each block is text, where it can tell alone."""
    counts = [block.words() if block.is_long and not block.is_links else (0, 0) for block in found]
    common, words = map(sum, zip((0, 0), *counts))
    known = common >= KNOWN_WORDS * words
    return [False if block.is_links else True if n and (not known or few >= LEAST_WORDS * n) else None
            for block, (few, n) in zip(found, counts)]


def main_text(page: str | None) -> str:
    """The text blocks of a page in order, an empty line between them."""
    found = blocks(page or "")
    labels = _labels(found)
    before: list[bool | None] = []
    for i, label in enumerate(labels):
        same = i > 0 and found[i - 1].section == found[i].section
        before.append(label if label is not None else before[-1] if same else None)
    after: bool | None = None
    for i in range(len(found) - 1, -1, -1):
        if i + 1 < len(found) and found[i + 1].section != found[i].section:
            after = None
        after = labels[i] if labels[i] is not None else after
        near = {label for label in (before[i], after) if label is not None}
        if labels[i] is None:
            before[i] = near.pop() if len(near) == 1 else found[i].in_article
    return "\n\n".join(block.text for block, label in zip(found, before) if label)


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of ``html`` and its ``n_chars``.

    NULL or empty pages, and pages without main text, have an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array([len(text) for text in texts], pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
