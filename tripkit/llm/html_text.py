"""Extract a page's main text: the contiguous region of its tokens with the highest score.

Words score positive; tags and blocks that are mostly links score negative, so a list of links scores below zero under
any class name. How strongly a tag or an element speaks against main text is learned from labelled pages: those that mark their
article with an element of its own. One linear scan then finds the best contiguous region; boilerplate inside it is
left out. Lists of well-known names only stand in for evidence, and no name outweighs most of a page's words.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.staging import text_slices

QUOTED = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""  # a sign in a quoted value doesn't end the tag


def _tokens(attributes: str) -> re.Pattern:
    """Comments, elements without text, tags, and text, for tags with such attributes."""
    return re.compile(rf"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(script|style|template|noscript|textarea|svg|iframe)\b{attributes}>.*?(?:</\1\s*>|\Z)"""
                      rf"""|<(/?)([a-zA-Z][^\s/>]*+)({attributes})>|([^<]+|<)""", re.S | re.I)


TOKEN, BROKEN = _tokens(QUOTED), _tokens("[^>]*+")
TAG_START = re.compile("</?[a-zA-Z]")
CLOSED = re.compile(r"""(?:^|["'\s])/$""")  # a slash after a bare value belongs to the value
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup td th time tt u var wbr br img".split())
LABEL = frozenset(("article", "main"))
HEAD = frozenset("title base link meta".split())
CELLS = frozenset(("td", "th"))
ARRANGED = frozenset("a li ul ol dl dt dd table tr td th".split())  # speak against main text only where they hold links
TITLES = frozenset(("h1", "h2"))  # are text even if they are links
NEVER = frozenset(("head", "select"))  # hold no main text, however many words they have
# Elements that rarely hold main text, and whole class, id or role names that say the same.
BOILERPLATE = frozenset("head nav footer aside form button select dialog menu object video audio canvas".split())
DISCUSSION = frozenset("comment comments comment-list comments-area comments-section disqus disqus_thread".split())  # may outgrow the article
BOILERPLATE_NAMES = DISCUSSION | frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies cookie-banner cookie-consent cookie-notice footer "
    "main-menu main-nav masthead menu nav navbar navigation newsletter notice popup promo related related-articles related-posts search share "
    "share-buttons sharing sidebar site-footer site-header site-nav social social-links social-share sponsored subscribe toolbar widget".split())
PRIOR = 20.0  # words or tags of evidence that the lists and scores here count for
TAG_SCORES = {"a": -1.0, "li": -1.0, "ul": -0.5, "td": -0.5, "div": -0.3, "span": -0.2}  # until learned; others -0.1
LINKED = -0.5  # a word in a block that is mostly links


@dataclass
class Piece:
    """One stretch of text between tags: its number of words, the elements that enclose it, and those opened since the text before."""

    text: str
    words: int
    path: tuple[str, ...]
    opened: tuple[str, ...]
    breaks: bool
    labelled: bool


def tokens(page: str) -> Iterator[re.Match]:
    """The tokens of a page, in time that grows with its length.

    A tag ends at the next ``>`` outside a quoted value. Where one never ends, quotes are taken for broken from there on,
    and a last tag without any ``>`` is left out with what follows.
    """
    for m in TOKEN.finditer(page):
        if m[5] == "<" and TAG_START.match(page, m.start()):
            last = page.rfind(">") + 1
            if last > m.start():
                yield from BROKEN.finditer(page, m.start(), last)
                rest = TAG_START.search(page, last)
                yield from TOKEN.finditer(page, last, rest.start() if rest else len(page))
            return
        yield m


def _mark(name: str, attributes: str) -> str:
    """What stands for an element in the weights: its name with its class, id and role words.

    Names on the page as a whole say nothing about its parts, so they are left out.
    """
    if name in ("html", "body"):
        return name
    found = NAMES.findall(attributes) if attributes else []
    words = sorted({w.lower() for groups in found for w in " ".join(groups).split()})
    return ".".join([name, *(["hidden"] if attributes and HIDDEN.search(attributes) else []), *words])


def pieces(page: str | None) -> Iterator[Piece]:
    """The texts of a page in order. End tags close everything opened since; stray ones are ignored."""
    open_tags: list[tuple[str, str]] = []
    opened: list[str] = []
    breaks = True
    for m in tokens(page or ""):
        raw, closing, name, attributes, text = m.groups()
        if text is not None:
            words = html.unescape(text).split()
            spaced = (" " if text[0].isspace() else "") + " ".join(words) + (" " if words and text[-1].isspace() else "")
            if spaced:
                labelled = any(n in LABEL for n, _ in open_tags)
                yield Piece(spaced, len(words), tuple(mark for _, mark in open_tags), tuple(opened), breaks, labelled)
                opened, breaks = [], False
        elif name:
            name = name.lower()
            breaks |= name not in INLINE
            if name == "br" or name in CELLS and not closing:
                yield Piece(" ", 0, (), (), breaks, False)
                breaks = False
            if closing:
                at = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name), None)
                if at is not None:
                    del open_tags[at:]
            elif name not in VOID and not CLOSED.search(attributes) and (name != "a" or "href" in attributes.lower()):
                if name in ("p", "a") and open_tags and open_tags[-1][0] == name:
                    open_tags.pop()
                elif open_tags and open_tags[-1][0] == "head" and name not in HEAD:
                    open_tags.pop()
                open_tags.append((name, _mark(name, attributes)))
                opened.append(open_tags[-1][1])


def _known(mark: str) -> bool:
    name, *words = mark.split(".")
    return name in BOILERPLATE or "hidden" in words or not BOILERPLATE_NAMES.isdisjoint(words)


def _held(found: list[Piece]) -> Counter:
    """The words under each mark."""
    held = Counter()
    for p in found:
        for mark in {*p.path}:
            held[mark] += p.words
    return held


def _overruled(found: list[Piece]) -> set[str]:
    """Marks that hold most of the page's words, and so can't be what surrounds its main text.

    Readers' comments don't count as words of the page here, as they may be longer than the article. They, and marks
    known only from other pages, have to hold nearly everything to be overruled.
    """
    discussion = lambda mark: not DISCUSSION.isdisjoint(mark.split(".")[1:])
    everything, own = _held(found), [p for p in found if not any(map(discussion, p.path))]
    total, rest, held = sum(p.words for p in found), sum(p.words for p in own), _held(own)
    return {m for m, n in everything.items() if m.split(".")[0] not in NEVER and (
        n > 0.95 * total or _known(m) and not discussion(m) and held[m] > rest / 2)}


def _evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words inside and outside the article for each mark, and opened elements for each ``<name``; ``<`` has all words.

    Outside, only the outermost element is to blame. A well-known name inside speaks for main text only where it holds
    most of the article; otherwise it is an insertion.
    """
    inside, outside = Counter(), Counter()
    for part in text_slices(batches, "html"):
        for page in part["html"]:
            found = list(pieces(page))
            if not any(p.labelled for p in found):
                continue
            article = [p for p in found if p.labelled]
            held, most = _held(article), sum(p.words for p in article) / 2
            for p in found:
                side = inside if p.labelled else outside
                side.update("<" + mark.split(".")[0] for mark in p.opened)
                side["<"] += p.words
                n, own = p.words, [m for m in p.path if m.split(".")[0] not in ("html", "body", *LABEL)]
                for mark in own if p.labelled else own[:1]:
                    if not p.labelled or held[mark] > most or not _known(mark):
                        side[mark] += n
    yield pd.DataFrame([(m, inside[m], outside[m]) for m in {*inside, *outside}], columns=["mark", "inside", "outside"])


def fit_tag_weights(pages: DataFrame, sample: int = 2000) -> dict[str, float]:
    """Log odds of main text under each kind of element and at each ``<name`` tag, from at most ``sample`` pages chosen by a hash of their id.

    They are chosen among the labelled pages alone, however few those are. The result is as small as the sample's set of element kinds.
    """
    labelled = pages.where(F.col("html").rlike(r"(?i)<(?:article|main)[\s/>]"))
    chosen = labelled.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    counts = pages.select("page_id", "html").join(F.broadcast(chosen.distinct()), "page_id", "left_semi").select("html").mapInPandas(
        _evidence, "mark string, inside long, outside long")
    totals = counts.groupBy("mark").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()
    words = next(((r.inside + 1) / (r.outside + 1) for r in totals if r.mark == "<"), 1.0)
    weights = {}
    for r in totals:
        if not r.mark.startswith("<"):
            weights[r.mark] = math.log((r.inside + 1) / (r.outside + 1 + PRIOR * _known(r.mark)))
        elif r.mark != "<":
            n, odds = r.inside + r.outside, math.log((r.inside + 1) / (r.outside + 1) / words)
            weights[r.mark] = (n * odds + PRIOR * TAG_SCORES.get(r.mark[1:], -0.1)) / (n + PRIOR)
    return weights


def _link_lists(found: list[Piece]) -> list[bool]:
    """For each piece, whether it lies in a block that is mostly links; links in running text and in titles are text."""
    out, start = [], 0
    for k in range(1, len(found) + 1):
        if k == len(found) or found[k].breaks:
            block = found[start:k]
            linked = sum(p.words for p in block if any(m.split(".")[0] == "a" for m in p.path))
            title = any(m.split(".")[0] in TITLES for p in block for m in p.path)
            out += [not title and 2 * linked > sum(p.words for p in block)] * len(block)
            start = k
    return out


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The best region's text: one line for each block, white space inside a block turned into one space."""
    found = list(pieces(page))
    overruled = _overruled(found)
    cache: dict[str, tuple[float, float]] = {}

    def scores(mark: str) -> tuple[float, float]:
        """Log odds for the words under a mark, and the score of its tag."""
        if mark not in cache:
            name = mark.split(".")[0]
            odds = min(0.0, weights.get(mark, -math.log(1 + PRIOR) if _known(mark) else 0.0))
            tag = max(-1.0, min(0.0, weights.get("<" + name, TAG_SCORES.get(name, -0.1))))
            if mark in overruled:
                odds, tag = 0.0, tag + odds
            cache[mark] = odds, 0.0 if odds < -1 else tag
        return cache[mark]

    best, best_span, total, start, kept = 0.0, (0, 0), 0.0, 0, []
    for k, (p, links) in enumerate(zip(found, _link_lists(found))):
        odds = min((scores(m)[0] for m in p.path), default=0.0)
        kept.append(odds >= -1)
        if total <= 0:
            total, start = 0.0, k
        if kept[-1]:
            total += sum(scores(m)[1] for m in p.opened if links or m.split(".")[0] not in ARRANGED)
            word = LINKED if links else 1 + odds
        else:
            word = 0.02 * odds  # left out anyway, so it hardly parts the text around it
        total += word * p.words
        if total > best:
            best, best_span = total, (start, k + 1)
    blocks, line, breaks = [], [], False
    for p, keep in zip(found[slice(*best_span)], kept[slice(*best_span)]):
        breaks |= p.breaks
        if keep:
            if breaks:
                blocks.append("".join(line))
                line, breaks = [], False
            line.append(p.text)
    lines = (" ".join(b.split()) for b in [*blocks, "".join(line)])
    return "\n".join(b for b in lines if b)


def extract_main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Weights are fitted on the pages themselves unless given. A null or empty page, and one with nothing but
    boilerplate, has an empty text. Rows are handled one by one, so repeated rows and missing ids come back as they
    are; other columns are ignored, and an empty table gives an empty result.
    """
    learned = fit_tag_weights(pages) if weights is None else weights

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in text_slices(batches, "html"):
            yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": [main_text(p, learned) for p in part["html"]]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(run, f"page_id {kind}, url string, text string")


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every landed page with its length in characters."""
    found = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
