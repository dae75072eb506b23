"""Extract the main text of web pages by wrapper induction.

Pages of one host are built from one template.  Every page becomes a small tree
of its regions; the trees of a host are aligned by simple tree matching and
merged into a wrapper that knows which regions hold the same text on every page
(template), which vary, and how much of the host's text each holds.  Each page is
then aligned with its host's wrapper.  Its content is the varying region that holds
most of the host's text, with titles and larger regions beside it, but without the
small ones, such as adverts.  Names of tags and classes only add to that.  Where a
page marks its article, the article is the content, and the wrapper is not asked.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starboard.config import ship_package
from starboard.llm.hashing import slices
from starboard.llm.tables import written

#: Regions that never belong to an article, by tag and by the words of class, id and role.
BOILERPLATE_TAGS = frozenset("nav footer aside form button select menu dialog head".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs header masthead footer sidebar aside widget comment comments disqus replies respond "
    "cookie cookies consent notice notices alert popup modal overlay newsletter subscribe signup login search "
    "share sharing social related recommended toc pagination pager copyright complementary contentinfo".split())

COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
HEADER_WORDS = frozenset("header masthead".split())
#: Elements that hold the main text where a page has them.
ARTICLES = ("article", "main")

#: Elements whose content is not text.
_OPAQUE = "script|style|title|textarea|noscript|template|svg|iframe|object|canvas"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_OPAQUE})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CLASSES = re.compile(_NAMES.pattern.replace("class|id|role", "class|role"), re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Names with digits are made for one page.
_OWN_NAME = re.compile(r"\S*[0-9]\S*")
#: Regions of a page; all other elements only separate blocks of text, or nothing.
_REGIONS = frozenset("body div section article main header nav footer aside form menu dialog".split())
_BLOCKS = _REGIONS | frozenset(
    "html head p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre figure "
    "figcaption address hr br fieldset legend details summary button select option center".split())
_CLOSED_BY_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th option".split())
#: Elements whose ids are made from their titles.
_TITLED = frozenset("section h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())

#: Different pages on which a region must hold the same text to count as template.
MIN_PAGES = 3
#: A region with this share of the text around it is the main one; beside it, smaller ones than the second share go.
MAIN_SHARE, SIDE_SHARE = 0.5, 0.1
#: Kinds of regions on a host from which those of a single page are judged from that page, not from the wrapper.
_MANY_KINDS = 50
#: Neighbours of the same shape that are taken for a list.
_MIN_RUN = 4
#: Hosts a task remembers before it hands on their wrappers.
_MAX_HOSTS = 2_000


class Region:
    """A part of a page: ``parts`` are its blocks of text and its inner regions in page order."""

    __slots__ = ("tag", "label", "skip", "parts", "linked", "titled")

    def __init__(self, tag: str, label: str, skip: bool):
        self.tag, self.label, self.skip, self.parts, self.linked, self.titled = tag, label, skip, [], 0, False

    def texts(self) -> list[str]:
        return [p for p in self.parts if isinstance(p, str)]

    def regions(self) -> list[Region]:
        return [p for p in self.parts if not isinstance(p, str)]

    def shape(self) -> tuple:
        """What tells unnamed neighbours apart: links, one block of text, or several."""
        texts = self.texts()
        return self.label, 2 * self.linked > sum(map(len, texts)), len(texts) > 1

    def runs(self) -> list[list[Region]]:
        """The inner regions; many of the same shape in a row, such as comments, belong together."""
        runs = [list(run) for _, run in groupby(self.regions(), Region.shape)]
        return [part for run in runs for part in ([run] if len(run) >= _MIN_RUN else [[r] for r in run])]


def _label_words(region: Region) -> set[str]:
    return set(_WORD.findall(region.label))


def parse_page(page: str) -> Region:
    """The page's regions.  Unclosed elements end with the element around them."""
    root = Region("", "", False)
    stack, block, links = [root], [], 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        if text:
            stack[-1].parts.append(text)
        block.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            block.append(page[at:token.start()])
            stack[-1].linked += (token.start() - at) * (links > 0)
        at = token.end()
        _, closing, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = max(0, links + (-1 if closing else 1))
        if tag not in _BLOCKS:
            continue
        flush()
        links = 0
        if closing:
            if any(r.tag == tag for r in stack[1:]):
                while stack.pop().tag != tag:
                    pass
            continue
        if stack[-1].tag in _CLOSED_BY_BLOCKS or tag == "body" and stack[-1].tag == "head":
            stack.pop()
        names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if attributes else ""
        within = any(r.tag in ARTICLES for r in stack)
        stack[-1].titled |= tag in ("h1", "h2")
        telling = " ".join("".join(m) for m in _CLASSES.findall(attributes)) if within and tag in _TITLED else names
        words = {w.lower() for w in _WORD.findall(telling)}
        if tag in ("html", "body", *ARTICLES):
            skip = bool(words & COMMENT_WORDS)
            if tag in ARTICLES and not skip:  # a form or a frame named after its sidebar may hold the article too
                for region in stack:
                    region.skip &= region.tag in BOILERPLATE_TAGS - {"form"} or bool(_label_words(region) & COMMENT_WORDS)
        else:  # an article's own header holds its title
            skip = tag in BOILERPLATE_TAGS or bool(words & BOILERPLATE_WORDS - (HEADER_WORDS if within else set()))
            skip |= tag == "header" and not within
        if (tag in _REGIONS or skip) and tag not in _VOID:
            region = Region(tag, " ".join([tag, *_OWN_NAME.sub("", names).lower().split()]), skip)
            stack[-1].parts.append(region)
            stack.append(region)
    block.append(page[at:])
    flush()
    return root


def _labels(region: Region) -> set[str]:
    return {region.label}.union(*map(_labels, region.regions()))


def wrapper_of(region: Region, page: str, shared: frozenset[str] | None = None) -> list:
    """A page as a wrapper: ``[label, text hash or None if it varies, pages, inner wrappers, characters, titled, own]``.

    A list of regions of the same shape fills one slot.  If the labels are given that
    several pages ``shared``, regions with other labels get no slot, since all that a slot
    could tell is on their page; ``own`` is the size of the largest of them, or -1.
    """
    texts = region.texts()
    digest = hashlib.md5("\n".join(texts).encode()).hexdigest()[:16]
    slots = [_slot_of(run, page, shared) for run in region.runs()]
    inner = [slot for slot in slots if shared is None or slot[0] in shared]
    own = max((slot[4] for slot in slots if shared is not None and slot[0] not in shared), default=-1)
    size = sum(map(len, texts)) - region.linked + sum(slot[4] for slot in slots)
    return [region.label, digest, [page], inner, max(size, 0), region.titled, own]


def _slot_of(run: list[Region], page: str, shared: frozenset[str] | None = None) -> list:
    return reduce(merge_wrappers, (wrapper_of(child, page, shared) for child in run))


def match_regions(a: list, b: list, label_a=lambda x: x[0], inner_a=lambda x: x[3]) -> tuple[int, list]:
    """Simple tree matching: the size of the largest match of two trees with equal
    roots, and the pairs of matched children, in order."""
    right = b[3]
    labels = {y[0] for y in right}
    places, left = [], []
    for place, x in enumerate(inner_a(a)):  # the others match nothing
        if label_a(x) in labels:
            places.append(place)
            left.append(x)
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    score = {}
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            score[i, j] = match_regions(x, y, label_a, inner_a)[0] if label_a(x) == y[0] else 0
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + score[i, j])
    pairs, i, j = [], len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((places[i], j))
    return 1 + best[-1][-1], pairs[::-1]


def _moved(pairs: list[tuple[int, int]], left: list[str], right: list[str]) -> list[tuple[int, int]]:
    """The pairs of equal labels that stand in another order than ``pairs``; only names tell that they belong together."""
    matched, taken = {i for i, _ in pairs}, {j for _, j in pairs}
    free = {label: j for j, label in reversed([*enumerate(right)]) if j not in taken and " " in label}
    return [(i, free.pop(label)) for i, label in enumerate(left) if label in free and i not in matched] if free else []


def merge_wrappers(a: list, b: list) -> list:
    """Align two wrappers with equal labels; unmatched regions stay as optional ones."""
    _, pairs = match_regions(a, b)
    left, right = a[3][:], b[3][:]
    for x, y in _moved(pairs, [s[0] for s in left], [s[0] for s in right]) if len(pairs) < len(right) else ():
        left[x], right[y] = merge_wrappers(left[x], right[y]), None
    inner, i, j = [], 0, 0
    for x, y in [*pairs, (len(left), len(right))]:
        inner += left[i:x] + [slot for slot in right[j:y] if slot]
        if x < len(left):
            inner.append(merge_wrappers(left[x], right[y]))
        i, j = x + 1, y + 1
    return [a[0], a[1] if a[1] == b[1] else None, sorted({*a[2], *b[2]})[:MIN_PAGES], inner, a[4] + b[4], a[5] or b[5],
            max(a[6], b[6])]


def _is_template(slot: list | None) -> bool:
    return (slot is not None and slot[1] is not None and len(slot[2]) >= MIN_PAGES
            and all(map(_is_template, slot[3])))


def _is_aside(slot: list | None, around: list | None) -> bool:
    """Whether a region is small beside one that holds most of the text."""
    if slot is None or around is None or len(around[2]) < MIN_PAGES or slot[5]:
        return False
    return slot[4] < SIDE_SHARE * around[4] and max([around[6], *(s[4] for s in around[3])]) >= MAIN_SHARE * around[4]


def content(region: Region, slot: list | None, within: bool = False) -> Iterator[str]:
    """The blocks of ``region`` that are content; ``slot`` is its place in the host's wrapper.

    ``within`` an article nothing is template: copies of it may be all that the host has.
    Outside of articles, text that is mostly links is a menu.
    """
    within |= region.tag in ARTICLES
    places = {}
    if slot is not None:
        runs = region.runs()
        pairs = match_regions([region], slot, lambda run: run[0].label, lambda run: run[0].runs())[1]
        if len(pairs) < len(runs):
            pairs += _moved(pairs, [run[0].label for run in runs], [s[0] for s in slot[3]])
        places = {id(part): slot[3][j] for i, j in pairs for part in runs[i]}
        if slot[6] >= 0:
            labels = {s[0] for s in slot[3]}
            for run in (run for run in runs if run[0].label not in labels):
                places |= dict.fromkeys(map(id, run), _slot_of(run, ""))
    size = sum(map(len, region.texts()))
    for part in region.parts:
        if isinstance(part, str):
            if within or 2 * region.linked <= size:
                yield part
            continue
        place = places.get(id(part))
        if not part.skip and (within or not (_is_template(place) or _is_aside(place, slot))):
            yield from content(part, place, within)


def _same_label(slot: list | None, label: str) -> list | None:
    """The first slot with this label."""
    return next((s for s in slot[3] if s[0] == label), None) if slot is not None else None


def _articles(region: Region, slot: list | None) -> Iterator[tuple[Region, list | None]]:
    for part in region.regions():
        if part.skip:
            continue
        place = _same_label(slot, part.label)
        if part.tag in ARTICLES:
            yield part, place
        else:
            yield from _articles(part, place)


def main_text(page: str, wrapper: list | None) -> str:
    """The text of a page's articles, or of all its content regions if it marks no article."""
    return _text_of(parse_page(page), wrapper)


def _text_of(root: Region, wrapper: list | None) -> str:
    articles = list(_articles(root, wrapper)) or [(root, wrapper)]
    return " ".join(block for region, slot in articles for block in content(region, slot))


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def shared_labels(pages: DataFrame) -> DataFrame:
    """``host, shared``: for hosts with many kinds of regions, the labels found on several of their pages, one a line.

    ``pages`` has the columns ``host`` and ``html``.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "html")):
            counts = Counter((host, label) for host, page in zip(*(batch.column(c).to_pylist() for c in ("host", "html")))
                             for label in _labels(parse_page(page)))
            hosts, labels = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(labels, pa.string()), pa.array(counts.values(), pa.int64())],
                ["host", "label", "pages"])

    labels = pages.select("host", "html").mapInArrow(listed, "host string, label string, pages long")
    return (labels.groupBy("host", "label").agg(F.sum("pages").alias("pages")).groupBy("host")
            .agg(F.count("*").alias("kinds"), F.collect_list(F.when(F.col("pages") > 1, F.col("label"))).alias("shared"))
            .where(F.col("kinds") > _MANY_KINDS).select("host", F.array_join("shared", "\n").alias("shared")))


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper``: one wrapper per host, from all its pages.

    Tasks merge the pages they read before anything is shuffled, so a host with
    very many pages costs no more than one with few.  A wrapper grows with the
    regions that pages share, not with those that each page has for itself.
    """
    ship_package(pages.sparkSession)

    def merged(known: dict[str, list], host: str, wrapper: list) -> None:
        known[host] = merge_wrappers(known[host], wrapper) if host in known else wrapper

    def batch_of(known: dict[str, list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(known), pa.string()), pa.array([json.dumps(w) for w in known.values()], pa.string())],
            ["host", "wrapper"])

    def from_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}
        last: tuple[str | None, frozenset[str] | None] = (None, None)
        for batch in (part for whole in batches for part in slices(whole, "html")):
            for host, page, lines in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "shared"))):
                if lines != last[0]:
                    last = lines, None if lines is None else frozenset(lines.split("\n"))
                root = parse_page(page)  # pages with the same text count as one
                merged(known, host, wrapper_of(root, hashlib.md5(_text_of(root, None).encode()).hexdigest()[:16], last[1]))
                if len(known) > _MAX_HOSTS:
                    yield batch_of(known)
                    known = {}
        yield batch_of(known)

    def from_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}
        for batch in batches:
            for host, wrapper in zip(batch.column("host").to_pylist(), batch.column("wrapper").to_pylist()):
                if host not in known and len(known) > _MAX_HOSTS:  # rows are sorted by host
                    yield batch_of(known)
                    known = {}
                merged(known, host, json.loads(wrapper))
        yield batch_of(known)

    schema = "host string, wrapper string"
    hosted = pages.where("html is not null").select(_host(F.col("url")).alias("host"), "html").where("host != ''")
    parts = (hosted.join(written(shared_labels(hosted), "shared-labels"), "host", "left").select("host", "html", "shared")
             .mapInArrow(from_pages, schema))
    return parts.repartition("host").sortWithinPartitions("host").mapInArrow(from_wrappers, schema)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``: the main text of every page, one row per input row.

    Blocks are joined by one space in page order, white space inside them is
    turned into one space, and character references are decoded.  A NULL page is
    empty; a page without a host is judged without a wrapper.
    """
    wrappers = written(induce_wrappers(pages), "wrappers")
    rows = pages.select("page_id", "url", "html", _host(F.col("url")).alias("host")).join(wrappers, "host", "left")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[str | None, list | None] = (None, None)
        for batch in (part for whole in batches for part in slices(whole, "html")):
            texts = []
            for page, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist()):
                if wrapper != last[0]:
                    last = wrapper, json.loads(wrapper) if wrapper else None
                texts.append(main_text(page or "", last[1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return (rows.select("page_id", "url", "html", "wrapper")
            .mapInArrow(extracted, f"page_id {id_type}, url string, text string"))
