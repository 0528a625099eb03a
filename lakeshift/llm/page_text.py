"""Main text of web pages, taken from the containers that their host's pages agree on.

Pages of one host are built alike, so they can vouch for each other. Each page finds the container
that holds its whole article and votes for its path, written as tags and classes without numbers.
The votes are counted per host, and every page is then read again. A page built in a way that many
of its host's pages share keeps its own choice; another takes the host's most usual container. If it
has none, or only a small part of its text lies there, or it has no host, its own choice stands.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.tables import written
from lakeshift.session import load_table

# A comment, an element whose content is no text, a tag with its attributes, or text.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>
    |<[!?][^>]*>
    |(?P<text>[^<]+|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# HTML elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot "
    "th thead tr ul".split()
)
# Elements that a new one of the given kinds ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("article body div main section td".split())
# Elements, and words in the names of elements, that mark text beside the article.
BESIDE = frozenset("aside button dialog footer head menu nav search select".split())
BESIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies discussion disqus footer masthead menu modal nav navbar navigation newsletter notice notices pager pagination "
    "popup promo promoted promotion related replies respond share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
# Words in the names of elements that hold an article; a header in one of them is the article's own.
ARTICLE_NAMES = frozenset("article entry hentry post story".split())
# Elements of the text itself: a name hides one only as a whole class, as their ids come from their words.
TEXT_ELEMENTS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
# A path with this share of a host's votes is a usual way to build its pages.
USUAL_VOTES = 0.2
# Links up to this share of a container's text are few.
MOST_LINKS = 0.1
# A host's container counts on a page only if it holds this share of the page's text.
LEAST_HELD = 0.1
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _holds_article(step: str) -> bool:
    """Whether an element on a path, written as tag and classes, is made for an article."""
    tag, *classes = step.split(".")
    if tag in ("article", "main"):
        return True
    return tag not in ("html", "body") and any(word.lower() in ARTICLE_NAMES for name in classes for word in _WORDS.findall(name))


def _is_beside(tag: str, path: list[str]) -> bool:
    return tag in BESIDE or tag == "header" and not any(map(_holds_article, path))


def _beside_names(tag: str, attributes: str) -> frozenset[str]:
    """The words in an element's names that mark text beside the article; a form is marked by its kind."""
    if tag == "form":
        return frozenset(["form"])
    if tag in ("html", "body", "article", "main") or "=" not in attributes:
        return frozenset()
    if tag in TEXT_ELEMENTS:
        named = _CLASS.search(attributes)
        return BESIDE_NAMES.intersection((named[1] or named[2] or named[3] or "").lower().split()) if named else frozenset()
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    return BESIDE_NAMES.intersection(word.lower() for word in _WORDS.findall(names))


def _pieces(html: str) -> Iterator[tuple[tuple[str, ...], list[tuple[str, frozenset[str], bool]]]]:
    """The text blocks of a page, without elements that by their kind lie beside the article.

    Each comes with the paths of the containers around it, outermost first. Its pieces of text come
    with the names around them that may mark text beside the article, and whether they are in a link.
    """
    tags: list[str] = []  # open elements, and for each its step of the path and whether it is left out
    path: list[str] = []
    hidden: list[bool] = []
    names: list[frozenset[str]] = []
    around: list[str | None] = []
    text: list[tuple[str, frozenset[str], bool]] = []

    def finished():
        block = text.copy()
        text.clear()
        return [(tuple(a for a in around if a), block)] if block else []

    def close(to: int):
        for stack in (tags, path, hidden, names, around):
            del stack[to:]

    for found in _MARKUP.finditer(html):
        if found["text"] is not None:
            if not (hidden and hidden[-1]):
                text.append((found["text"], names[-1] if names else frozenset(), "a" in tags))
            continue
        if found["tag"] is None:
            continue
        tag = found["tag"].lower()
        if tag in BLOCKS:
            yield from finished()
        if found["close"]:
            if tag in tags:
                close(len(tags) - 1 - tags[::-1].index(tag))
            continue
        if tag == "br":
            text.append((" ", frozenset(), False))
        if tag in VOID:
            continue
        if tag in BLOCKS and "p" in tags:
            close(len(tags) - 1 - tags[::-1].index("p"))
        for at in range(len(tags) - 1, -1, -1) if tag in ENDED_BY else ():
            if tags[at] in ("ul", "ol", "dl", "table", "select"):
                break
            if tags[at] in ENDED_BY[tag]:
                close(at)
        attributes = found["attributes"]
        named = _CLASS.search(attributes) if "=" in attributes else None
        classes = sorted({re.sub(r"\d+", "", c) for c in (named[1] or named[2] or named[3] or "").split()} - {""}) if named else []
        tags.append(tag)
        path.append(".".join([tag, *classes]))
        hidden.append(bool(hidden and hidden[-1]) or _is_beside(tag, path[:-1]))
        named_beside = _beside_names(tag, attributes)
        names.append(names[-1] | named_beside if names else named_beside)
        around.append("/".join(path) if tag in CONTAINERS else None)
    yield from finished()


def _blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The text blocks of a page outside of what lies beside the article.

    Each comes with the paths of the containers around it, outermost first, and its characters in
    links. A name that most of the page's text lies under is part of the layout and hides nothing, nor
    does a form around the whole page.
    """
    pieces = list(_pieces(html))
    total, under = 0, defaultdict(int)
    for _, block in pieces:
        for text, names, _ in block:
            size = len(text.strip())
            total += size
            for name in names:
                under[name] += size
    beside = {name for name, size in under.items() if 2 * size <= total}
    found = []
    for around, block in pieces:
        shown = [(text, linked) for text, names, linked in block if not names & beside]
        joined = " ".join(unescape("".join(text for text, _ in shown)).split())
        if joined:
            found.append((around, joined, sum(len(text.strip()) for text, linked in shown if linked)))
    return found


def _article_path(blocks: list[tuple[tuple[str, ...], str, int]]) -> str | None:
    """The path of the container that holds a page's whole article, or None without any container.

    It begins with the one that has most text close to it. Wider ones that add text take its place,
    until one adds mainly links and not just a few. An article element is complete.
    """
    scores: dict[str, float] = defaultdict(float)
    held: dict[str, int] = defaultdict(int)
    linked: dict[str, int] = defaultdict(int)
    outside: dict[str, tuple[str, ...]] = {}
    for around, block, in_links in blocks:
        for i, path in enumerate(around):
            scores[path] += len(block) / 2 ** (len(around) - 1 - i)
            held[path] += len(block)
            linked[path] += in_links
            outside[path] = around[:i]
    if not scores:
        return None
    chosen = max(sorted(scores), key=scores.__getitem__)
    for path in reversed(outside[chosen]):
        if chosen.rsplit("/", 1)[-1].split(".")[0] == "article":
            break
        links = linked[path] - linked[chosen]
        plain = held[path] - held[chosen] - links
        if links > max(plain, MOST_LINKS * held[path]):
            break
        if plain > 0:
            chosen = path
    return chosen


def _text(html: str, usual: list[str] | None) -> str:
    """The article of a page; `usual` are the usual paths of its host, the most frequent one first."""
    blocks = _blocks(html)
    chosen = _article_path(blocks)
    if usual and chosen not in usual:
        held = sum(len(block) for around, block, _ in blocks if usual[0] in around)
        if held and held >= LEAST_HELD * sum(len(block) for _, block, _ in blocks):
            chosen = usual[0]
    return "\n\n".join(block for around, block, _ in blocks if chosen is None or chosen in around)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pages of a batch have their article under each path, by host."""
    for batch in batches:
        votes: dict[tuple[str, str], int] = defaultdict(int)
        for host, html in zip(batch.column(0), batch.column(1)):
            path = _article_path(_blocks(html.as_py()))
            if path is not None:
                votes[host.as_py(), path] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([h for h, _ in votes], pa.string()), pa.array([p for _, p in votes], pa.string()), pa.array(votes.values(), pa.int64())],
            ["host", "path", "vote"],
        )


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            texts = [_text(html.as_py() or "", path.as_py()) for html, path in zip(part.column(2), part.column(3))]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["id", "url", "text", "n_chars"],
            )


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Per input row: the id, url, text (the article) and n_chars (its characters).

    Blocks of text follow each other in page order, two line feeds apart; white space within a block
    becomes one space and character references are decoded. Text is empty where there is none, as for
    null html. Pages with a null or hostless address are read by their own best container. Rows are
    read one by one, so repeated rows give repeated results.
    """
    host = F.lower(F.regexp_extract(url_column, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"), F.nullif(host, F.lit("")).alias("host"))
    votes = pages.where("host IS NOT NULL AND html IS NOT NULL").select("host", "html").mapInArrow(_votes, "host string, path string, vote bigint")
    votes = written(votes.groupBy("host", "path").agg(F.sum("vote").alias("vote")), "path-votes")
    # With equal votes the shorter path wins: it holds the other if they lie in each other.
    rank = F.struct("vote", -F.length("path"), "path")
    hosts = votes.groupBy("host").agg(F.max_by("path", rank).alias("first"), F.sum("vote").alias("total"))
    usual = votes.join(hosts, "host").where((F.col("path") == F.col("first")) | (F.col("vote") >= USUAL_VOTES * F.col("total")))
    usual = usual.groupBy("host").agg(F.sort_array(F.collect_list(rank), asc=False)["path"].alias("paths"))  # 5 at most
    usual = written(usual, "host-paths")
    id_type = pages.schema["id"].dataType.simpleString()
    return (
        pages.join(usual, "host", "left").select("id", "url", "html", "paths")
        .mapInArrow(_extracted, f"id {id_type}, url string, text string, n_chars bigint")
        .withColumnsRenamed({"id": id_column, "url": url_column})
    )


def page_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of the `pages` table."""
    return extract_main_text(load_table(spark, tables, "pages"))
