"""Main text of web pages.

Markup first: forms, navigation, adverts, comments and the like are told by
their tags and by the words in their class, id and role.  Such a mark is left
unheeded where the page's own text lies inside the marked part, as in a form
around the whole page.  What is not in a marked part falls into blocks, which
two passes label.  The first looks at each block
alone: its length, its share of stop words and its share of linked text.  The
second gives the blocks that stayed open the label of the nearest decided one.
Stop words are listed for some languages only; they speak for a block, and their
absence leaves it open or, in another script, is no sign at all.

Null and empty pages give the empty text, and equal pages equal texts.  Reader
comments without a telling tag or name can't be told from the article.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.quality import STOP_WORDS
from lakegate.sources.tables import read_table

GOOD, BAD, OPEN = "good", "bad", "open"

#: Blocks of fewer characters say too little on their own.
SHORT = 70
#: Share of stop words from which a block counts as prose.
PROSE_STOPS = 0.15
#: Share of linked characters above which a block is a list of links.
MOSTLY_LINKS = 0.5

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
#: Elements whose content is never shown as text of the page.
_UNSEEN_TAGS = frozenset("script style title noscript template textarea iframe".split())
#: Elements that are beside the article by their meaning, and others that seldom hold it.
_SIDE_TAGS = frozenset("nav aside footer".split())
_SELDOM_TAGS = frozenset("head header form button select option svg dialog menu object canvas".split())
#: Words in class, id or role that mark a part as no article text.
_SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager comment comments reply replies disqus share sharing social related "
    "recommended newsletter subscribe subscription signup login search footer popup modal overlay toolbar masthead widget copyright contentinfo complementary".split())
_MAIN_TAGS = frozenset(("article", "main"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WORDS = re.compile(r"[a-z]+")
_RAW_END = re.compile(r"</(?:title|textarea)", re.I)
_EMPTY_COMMENT, _COMMENT_END = re.compile(r"-?>"), re.compile(r"--!?>")
_TORN_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")
_STOPS = frozenset(STOP_WORDS)
#: Letters of scripts in which no stop words are listed.
_OTHER_SCRIPT = re.compile(r"[^\W\d_\u0000-\u024f]")
_COOKIES = re.compile(r"\bcookies\b", re.I)


class Block(NamedTuple):
    """A block's text, its linked characters, the part number of the article or
    main element around it (0: none), and the name of its own element."""

    text: str
    linked: int
    main: int
    tag: str


class _Part(NamedTuple):
    """A marked element, an article or main element, or the page itself (part 0)."""

    parent: int
    mark: int
    is_main: bool
    main: int


class _Piece(NamedTuple):
    text: str
    part: int
    linked: bool
    tag: str


#: Marks of a part: none, a hint, its very name, or the anchor of a heading, which
#: may just as well be a subject of the article.
_PLAIN, _HINTED, _NAMED, _ANCHORED = range(4)
_UNSEEN = -1


def _mark(tag: str, attrs: list[tuple[str, str | None]], in_main: bool) -> int:
    """How clearly an element's tag and names say that it is beside the article."""
    if tag in ("html", "body") or tag in _MAIN_TAGS:
        return _PLAIN
    if tag in _HEADINGS:
        mark = _mark("", [(k, v) for k, v in attrs if k != "id"], in_main)
        return mark or (_ANCHORED if _mark("", attrs, in_main) else _PLAIN)
    names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
    if tag in _SIDE_TAGS or not _SIDE_WORDS.isdisjoint(names.split()):
        return _NAMED
    words = _WORDS.findall(names)
    if tag == "header" or "header" in words:
        if not in_main:
            return _HINTED
    elif tag in _SELDOM_TAGS:
        return _HINTED
    return _HINTED if any(k == "hidden" for k, _ in attrs) or not _SIDE_WORDS.isdisjoint(words) else _PLAIN


class _BlockParser(HTMLParser):
    """Collects the text of a page in blocks, each in pieces by the part they lie in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # Markup means nothing in these; one that is never closed is read as markup.
        self.CDATA_CONTENT_ELEMENTS = ("script", "style", *{end[2:].lower() for end in _RAW_END.findall(html)})
        self.parts = [_Part(0, _PLAIN, False, 0)]
        self.blocks: list[list[_Piece]] = []
        self._open: list[tuple[str, int]] = []  # tag, part
        self._pieces: list[_Piece] = []
        self._links = 0

    def _part(self) -> int:
        return self._open[-1][1] if self._open else 0

    def _end_block(self) -> None:
        if not all(piece.text.isspace() for piece in self._pieces):
            self.blocks.append(self._pieces)
        self._pieces = []

    def _close(self, index: int) -> None:
        self._end_block()
        del self._open[index:]

    def parse_comment(self, i, report=True):
        """End of the comment at ``i``, as browsers see it: one that is never closed takes the rest."""
        end = _EMPTY_COMMENT.match(self.rawdata, i + 4) or _COMMENT_END.search(self.rawdata, i + 4)
        return end.end() if end else len(self.rawdata)

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        if tag == "a":
            self._links += 1
        if tag in _VOID:
            return
        if tag not in _INLINE:
            if tag == "body":
                self._close(0)
            elif self._open and (self._open[-1][0] == "p" or self._open[-1][0] == tag == "li"):
                self._close(-1)
            else:
                self._end_block()
        part = self._part()
        if tag in _UNSEEN_TAGS:
            part = _UNSEEN
        elif part != _UNSEEN:
            main, is_main = self.parts[part].main, tag in _MAIN_TAGS
            mark = _mark(tag, attrs, main > 0)
            if mark or is_main:
                self.parts.append(_Part(part, mark, is_main, len(self.parts) if is_main else main))
                part = len(self.parts) - 1
        if tag not in _INLINE or part != self._part():
            self._open.append((tag, part))

    def handle_startendtag(self, tag, attrs):
        if tag in _VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "a":
            self._links = max(0, self._links - 1)
        for index in range(len(self._open) - 1, -1, -1):
            if self._open[index][0] == tag:
                if tag in _INLINE:
                    del self._open[index:]
                else:
                    self._close(index)
                return
        if tag not in _INLINE:
            self._end_block()

    def handle_data(self, data):
        if self._part() != _UNSEEN:
            tag = next((tag for tag, _ in reversed(self._open) if tag not in _INLINE), "")
            self._pieces.append(_Piece(data, self._part(), self._links > 0, tag))

    def close(self):
        super().close()
        self._end_block()


def _block(pieces: list[_Piece], parts: list[_Part]) -> Block | None:
    text = " ".join("".join(p.text for p in pieces).split())
    linked = sum(len(p.text) for p in pieces if p.linked)
    return Block(text, linked, parts[pieces[0].part].main, pieces[0].tag) if text else None


def _beside(parts: list[_Part], blocks: list[list[_Piece]]) -> list[bool]:
    """For each part whether it is beside the page's own text.

    A marked part is, with these exceptions: a hinted one that holds an article
    or main element; a named one whose articles outweigh those outside all
    marks; and one with more prose than all that is kept without it, if it is
    hinted or no article has text outside the marks.  A heading with a telling
    anchor goes if a part beside the text follows it.
    """
    prose, articles = [0] * len(parts), [0] * len(parts)
    for pieces in blocks:
        block = _block(pieces, parts)
        label = judge_alone(block) if block else BAD
        if label == GOOD or label == OPEN and block.main:
            for piece in pieces:
                prose[piece.part] += len(piece.text)
    own, holds_main = list(prose), [part.is_main for part in parts]
    for i in range(len(parts) - 1, 0, -1):
        up = parts[i].parent
        articles[i] = prose[i] if parts[i].is_main else articles[i]
        prose[up] += prose[i]
        articles[up] += articles[i]
        holds_main[up] |= holds_main[i]
    marked = [part.mark == _NAMED or part.mark == _HINTED and not holds_main[i] for i, part in enumerate(parts)]
    nearest, bare = [0] * len(parts), [0] * len(parts)  # the marked part around each, and its text outside further ones
    for i, part in enumerate(parts):
        nearest[i] = i if marked[i] else nearest[part.parent]
        bare[nearest[i]] += own[i]
    in_articles = sum(own[i] for i, part in enumerate(parts) if part.main and not nearest[i])
    kept = bare[0]
    for i in sorted((i for i in range(len(parts)) if marked[i]), key=lambda i: -prose[i]):
        if marked[nearest[parts[i].parent]]:
            continue
        if articles[i] > in_articles or prose[i] > kept and (parts[i].mark == _HINTED or not in_articles):
            marked[i] = False
            kept += bare[i]
    for i, part in enumerate(parts):
        marked[i] |= marked[part.parent]
    for pieces, following in zip(blocks, blocks[1:]):
        if parts[pieces[0].part].mark == _ANCHORED and marked[following[0].part]:
            marked[pieces[0].part] = True
    return marked


def page_blocks(html: str) -> list[Block]:
    """Blocks of text in page order, without the parts beside the page's own text."""
    parser = _BlockParser(html)
    parser.feed(_TORN_TAG.sub("", html))
    parser.close()
    beside = _beside(parser.parts, parser.blocks)
    kept = ([piece for piece in pieces if not beside[piece.part]] for pieces in parser.blocks)
    return [block for pieces in kept if pieces and (block := _block(pieces, parser.parts))]


def judge_alone(block: Block) -> str:
    """First pass: what a block's own length, stop words and links say."""
    words = block.text.lower().split()
    stops = sum(word.strip(".,;:!?") in _STOPS for word in words) / len(words)
    if block.linked > MOSTLY_LINKS * len(block.text) and stops < PROSE_STOPS:
        return BAD
    if len(block.text) < SHORT:
        return OPEN
    other_script = len(_OTHER_SCRIPT.findall(block.text)) > len(block.text) / 2
    return GOOD if stops >= PROSE_STOPS or other_script else OPEN


def judge_by_neighbours(labels: list[str]) -> list[str]:
    """Second pass: open blocks take the label of the nearest decided block;
    good wins a tie, and a page on which none is decided is good."""
    result, distance = list(labels), [len(labels) + 1] * len(labels)
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last = None
        for i in order:
            if labels[i] != OPEN:
                last = i
            elif last is not None and (abs(i - last), labels[last] == BAD) < (distance[i], result[i] == BAD):
                result[i], distance[i] = labels[last], abs(i - last)
    return [GOOD if label == OPEN else label for label in result]


def _is_cookie_notice(blocks: list[Block], i: int) -> bool:
    """Whether block ``i`` opens or ends the page outside any article and is the
    only one to speak of cookies."""
    if i not in (0, len(blocks) - 1) or len(blocks) == 1 or blocks[i].main or not _COOKIES.search(blocks[i].text):
        return False
    return sum(bool(_COOKIES.search(block.text)) for block in blocks) == 1


def _judge_all_alone(blocks: list[Block]) -> list[str]:
    """First pass over a page, with what only the page as a whole can tell.

    In an article, a linked heading stays if text follows it, and a linked
    paragraph if text stands next to it.  Where no block reads as prose, the
    page's language has no listed stop words, and length alone decides.
    """
    alone = [BAD if _is_cookie_notice(blocks, i) else judge_alone(block) for i, block in enumerate(blocks)]
    if GOOD not in alone:
        alone = [GOOD if label == OPEN and len(block.text) >= SHORT else label for block, label in zip(blocks, alone)]

    def is_text(i: int, main: int) -> bool:
        return 0 <= i < len(blocks) and blocks[i].main == main and alone[i] != BAD

    def stays(i: int, block: Block) -> bool:
        if not block.main or block.tag != "p" and block.tag not in _HEADINGS:
            return False
        return is_text(i + 1, block.main) or block.tag == "p" and is_text(i - 1, block.main)

    return [GOOD if label == BAD and stays(i, block) else label for i, (block, label) in enumerate(zip(blocks, alone))]


def main_text(html: str | None) -> str:
    """Article text of a page, its blocks joined by spaces; empty if none.

    Open blocks in an article or main element look for neighbours in such
    elements only, so that a list of links before them can't outvote them.
    """
    blocks = page_blocks(html or "")
    alone = _judge_all_alone(blocks)
    in_main = iter(judge_by_neighbours([label for b, label in zip(blocks, alone) if b.main]))
    labels = [next(in_main) if b.main else label for b, label in zip(blocks, judge_by_neighbours(alone))]
    return " ".join(b.text for b, label in zip(blocks, labels) if label == GOOD)


def extract_text(html: Column) -> Column:
    """Main text of a column of pages; null and empty pages give the empty text."""

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return F.arrow_udf(extract, "string")(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page with its length."""
    pages = read_table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
