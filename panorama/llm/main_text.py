"""Take the article out of a web page by judging its blocks of text.

A page falls into blocks at its block elements. The first pass judges each by itself: blocks
in menus, forms, comments and the like, and blocks made of links, are boilerplate. Long ones
are text if they have many function words, and boilerplate if they have hardly any and no
sentence. Where a page's sentences have few function words its language has no list, and all
long blocks with sentences count as text. The second pass settles the others by their judged
neighbours, long ones first. An article or main element helps where a page has one: what lies
outside is boilerplate, and its edges count as text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panorama.llm.stop_words import STOP_WORDS

#: Text shorter than this says little about itself.
SHORT = 70
#: Long blocks with this share of function words are text. Those under the low one are not,
#: unless they hold sentences.
STOP_SHARE = 0.25
STOP_SHARE_LOW = 0.1
LINK_SHARE = 0.4

_BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary
    table tbody td tfoot th thead title tr ul""".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Never text, whatever they hold.
_DROPPED = frozenset(
    """head title script style noscript template iframe object svg canvas audio video math select
    option textarea button form nav footer aside menu dialog""".split()
)
#: Words in class, id or role that mark what surrounds an article.
_MARKS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disclaimer footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo promoted related replies reply respond search share sharing
    sidebar signup social sponsor sponsored subscribe subscription toolbar widget complementary
    contentinfo disqus discussion""".split()
)
_MARK = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE_END = re.compile(r"""[.!?…]["'”’»)]*(?:\s|$)|[。！？।۔؟።]""")
#: The languages in which a word is a function word.
_LANGUAGES: dict[str, tuple[str, ...]] = defaultdict(tuple)
for _language, _words in STOP_WORDS.items():
    for _word in _words.split():
        _LANGUAGES[_word] += (_language,)


class Block(NamedTuple):
    text: str
    linked: int  #: characters inside links
    dropped: bool
    article: int  #: number of the article it lies in, 0 outside


class _Blocks(HTMLParser):
    """Cuts a page into blocks. Elements that are never closed end with the one around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, int]] = []  # tag, dropped, article
        self.dropped, self.article, self.articles, self.links = False, 0, 0, 0
        self.parts: list[str] = []
        self.linked = self.breaks = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.dropped, self.article))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.breaks += 1
            self.parts.append(" ")
            if self.breaks == 2:
                self.flush()
            return
        if tag in _BLOCKS:
            self.flush()
        if tag in _VOID:
            return
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self.leave(len(self.open) - 1)
        self.open.append((tag, self.dropped, self.article))
        if tag == "a":
            self.links += 1
        if tag in ("article", "main") and not self.article and not self.dropped:
            self.articles += 1
            self.article = self.articles
        if tag in ("html", "body", "article", "main", "p", "b", "i", "a"):
            marked = tag in ("article", "a") and _is_marked(attrs)
        else:
            marked = _is_marked(attrs)
        if tag in _DROPPED or marked or (tag == "header" and not self.article):
            self.flush()
            self.dropped = True

    def leave(self, at: int) -> None:
        """Close the open element at this place and all within it."""
        self.links -= sum(tag == "a" for tag, _, _ in self.open[at:])
        _, self.dropped, self.article = self.open[at]
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if tag in _BLOCKS or self.dropped != self.open[at][1]:
                    self.flush()
                self.leave(at)
                return
            if self.open[at][0] in _BLOCKS and tag not in _BLOCKS:
                return  # an inline element doesn't close the block around it

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if not data.isspace():
            self.breaks = 0
            if self.links > 0:
                self.linked += len(data)


def _is_marked(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name in ("class", "id", "role") and value and not _MARKS.isdisjoint(x.lower() for x in _MARK.findall(value))
        for name, value in attrs
    )


def blocks(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def _function_words(text: str) -> tuple[Counter[str], int]:
    """Number of function words by language, and of all words."""
    words = _WORD.findall(text.lower())
    return Counter(language for word in words for language in _LANGUAGES.get(word, ())), len(words)


def _share(counts: list[tuple[Counter[str], int]]) -> float:
    """Share of function words, in the language that has the most."""
    found = sum((by_language for by_language, _ in counts), Counter())
    return max(found.values(), default=0) / max(sum(words for _, words in counts), 1)


def _first_pass(found: list[Block]) -> list[bool | None]:
    """True for text, False for boilerplate, None for what the neighbours must tell."""
    whole_page = not any(block.article and not block.dropped for block in found)
    verdicts: list[bool | None] = []
    long = {}
    for at, block in enumerate(found):
        outside = block.dropped or not (whole_page or block.article)
        verdicts.append(False if outside or block.linked > LINK_SHARE * len(block.text) else None)
        if verdicts[at] is None and not block.article and len(block.text) >= SHORT:
            long[at] = _function_words(block.text)
    # Some languages end no sentence with a mark; where no block has one, all may be sentences.
    sentences = {at for at in long if _SENTENCE_END.search(found[at].text)} or set(long)
    listed = _share([long[at] for at in sentences]) >= STOP_SHARE
    for at, counts in long.items():
        share = _share([counts])
        if share >= STOP_SHARE or (at in sentences and not listed):
            verdicts[at] = True
        elif share < STOP_SHARE_LOW and at not in sentences:
            verdicts[at] = False
    return verdicts


def _neighbours(found: list[Block], verdicts: list[bool | None]) -> list[tuple[int, bool]]:
    """Distance and label of the nearest judged block before each one."""
    seen, label, article, result = 0, False, 0, []
    for block, verdict in zip(found, verdicts, strict=True):
        if block.article != article:
            seen, label, article = 0, block.article > 0, block.article
        seen += 1
        result.append((seen, label))
        if verdict is not None and not (block.article and verdict is False):
            seen, label = 0, verdict
    return result


def _settled(found: list[Block], verdicts: list[bool | None], least: int) -> list[bool | None]:
    """Judge undecided blocks of at least so many characters by their neighbours.

    Long ones are text if there is text on either side, short ones go with the nearer side.
    """
    before = _neighbours(found, verdicts)
    after = _neighbours(found[::-1], verdicts[::-1])[::-1]
    result = []
    for block, verdict, (near, left), (far, right) in zip(found, verdicts, before, after, strict=True):
        if verdict is None and len(block.text) >= least:
            if near == far or len(block.text) >= SHORT:
                verdict = left or right
            else:
                verdict = left if near < far else right
        result.append(verdict)
    return result


def main_text(html: str | None) -> str:
    """The page's main text, one line for each block in page order; empty if there is none."""
    found = blocks(html or "")
    verdicts = _settled(found, _first_pass(found), SHORT)
    verdicts = _settled(found, verdicts, 0)
    return "\n".join(block.text for block, kept in zip(found, verdicts, strict=True) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each page (page_id, url, html); null html counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"), batch.column("url"),
                    pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64()),
                ],
                names=["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kind}, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
