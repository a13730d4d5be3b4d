"""Main text of web pages, found by agreement among the pages of a host.

Pages of one site share a template.  Every page scores its containers by the
prose they hold and names the best one by its generalised path of tags and
classes.  The paths are voted on per host in Spark, and each page is then read
again at the path its host chose; a page without that path uses its own best.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import read

# Comments, declarations, elements whose content is no text, and tags; the rest is text.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+(?:>|\Z)
  | <(?P<skip>script|style|template|noscript|textarea|select|button|svg|iframe|object|title)\b(?:"[^"]*+"|[^"<>])*+>.*?(?:</(?P=skip)\s*>|\Z)
  | <(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>(?:"[^"]*+"|'[^']*+'|[^'"<>])*+)>""", re.I | re.S | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
CONTAINERS = frozenset("html body main article section div td th table tbody tr aside nav header footer form fieldset "
                       "ul ol dl figure details center".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption address hr summary".split())
VOID = frozenset("hr br img input meta link col area base embed source track wbr".split())
CLUTTER_TAGS = frozenset("nav aside footer menu dialog head".split())
LONGEST_PATH = 2000  # characters; a path beyond that is named by its digest
HOLDS_BLOCKS = CONTAINERS | CLUTTER_TAGS | {"li", "dd", "blockquote"}
CLUTTER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?\w*|consent|gdpr|notices?|alert|popup|modal|overlay|"
    r"newsletter|subscri\w+|signup|login|nav\w*|menu\w*|breadcrumbs?|pag(?:er|ination)|side-?bar\w*|rail|widgets?|footer|"
    r"masthead|site-header|page-header|header|topbar|toolbar|share\w*|sharing|social\w*|related\w*|recommend\w*|"
    r"comments?\w*|comment-?list|repl(?:y|ies)|responses?|disqus\w*|discussion|search\w*|skip-?link|print-only)(?=$|[\s_-])", re.I)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comment|repl(?:y|ies)|responses?|disqus|discussion)", re.I)
OWN_HEADER = re.compile(r"(?:^|(?<=\s))(?:post|entry|article|story|content)[_-]+header(?=$|\s)", re.I)  # holds a text's heading


@lru_cache(4096)
def described(tag: str, rest: str) -> tuple[str, int, bool]:
    """Generalised label of an element, whether its name marks clutter (2: readers' comments), and whether it is hidden."""
    names = " ".join("".join(n) for n in NAMES.findall(rest))
    label = ".".join([tag, *sorted(set(re.sub(r"\d+", "", names).lower().split()))])
    named = tag not in ("html", "body", "main") and bool(CLUTTER_NAMES.search(OWN_HEADER.sub("", names)))
    return label, (2 if COMMENTS.search(names) else 1) if named else 0, bool(HIDDEN.search(rest))


Block = tuple[int, str, int]  # innermost container, text, characters inside links


class Page:
    """A page as its blocks of text, each with the containers around it.

    An element whose name or tag marks clutter is left out unless the page's
    prose and main heading are inside it: some sites wrap whole articles in a
    form, or give them names such as ``search-article``.  Readers' comments,
    menus and the like never count.
    """

    def __init__(self, html: str):
        self.paths: list[str] = [""]  # generalised path of each container
        self.tags: list[str] = [""]
        self.parents: list[int] = [-1]
        self.blocks: list[Block] = []
        self.heading: int | None = None  # container of the main heading
        self._read(html)

    def _read(self, html: str) -> None:
        # Open block, its container, whether it is clutter, and the doubtful element around it.
        stack: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]
        opened: Counter[str] = Counter()
        doubtful = [-1]  # for each such element, the next one around it
        found: list[tuple[Block, int, bool]] = []
        parts: list[str] = []
        linked = in_link = end = 0

        def close_block() -> None:
            nonlocal linked
            text = " ".join(unescape("".join(parts)).split())
            tag, container, clutter, doubt = stack[-1]
            if text and not clutter:
                found.append(((container, text, linked), doubt, tag == "h1"))
            parts.clear()
            linked = 0

        def leave(depth: int) -> None:
            opened.subtract(t for t, *_ in stack[depth:])
            del stack[depth:]

        for match in MARKUP.finditer(html):
            if match.start() > end:
                parts.append(html[end:match.start()])
                linked += (match.start() - end) * in_link
            end = match.end()
            tag = (match["tag"] or "").lower()
            if tag == "a":
                in_link = int(not match["close"])
            elif tag == "br":
                parts.append(" ")
            if tag not in BLOCKS and tag not in CLUTTER_TAGS:
                continue
            close_block()
            if match["close"]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0) if opened[tag] else 0
                if depth and not any(t in CONTAINERS for t, *_ in stack[depth + 1:] if tag not in CONTAINERS):
                    leave(depth)
                continue
            while len(stack) > 1 and stack[-1][0] not in HOLDS_BLOCKS:
                leave(len(stack) - 1)  # a new block ends an open paragraph or heading
            if tag in VOID:
                continue
            if tag == "li" and stack[-1][0] == "li":
                leave(len(stack) - 1)
            _, parent, clutter, doubt = stack[-1]
            label, named, hidden = described(tag, match["rest"])
            if tag == "header":  # that of an article holds its heading, that of a page its menu
                named = int(not (opened["article"] or opened["main"]))
            clutter = clutter or tag in CLUTTER_TAGS or named == 2 or hidden
            if named == 1 or tag == "form":
                doubtful.append(doubt)
                doubt = len(doubtful) - 1
            if tag in CONTAINERS:
                path = f"{self.paths[parent]}>{label}"
                self.paths.append(path if len(path) <= LONGEST_PATH else blake2b(path.encode(), digest_size=16).hexdigest())
                self.tags.append(tag)
                self.parents.append(parent)
                parent = len(self.paths) - 1
            stack.append((tag, parent, clutter, doubt))
            opened[tag] += 1
        parts.append(html[end:])
        close_block()
        self._keep(found, doubtful)

    def _keep(self, found: list[tuple[Block, int, bool]], doubtful: list[int]) -> None:
        """Keep the blocks outside doubtful elements, and inside those that hold the page's prose."""
        prose, headed = [0] * len(doubtful), [False] * len(doubtful)
        for (_, text, linked), doubt, heading in found:
            prose[doubt] += max(0, len(text) - 2 * linked)
            headed[doubt] |= heading
        for i in range(len(doubtful) - 1, 0, -1):
            prose[doubtful[i]] += prose[i]
            headed[doubtful[i]] |= headed[i]
        kept = [True]
        for i in range(1, len(doubtful)):
            share = 0.5 if headed[i] else 1.0 if headed[0] else 0.9
            kept.append(kept[doubtful[i]] and prose[i] > share * prose[0])
        for block, doubt, heading in found:
            if kept[doubt]:
                self.blocks.append(block)
                if heading and self.heading is None:
                    self.heading = block[0]

    def around(self, container: int) -> list[int]:
        """The containers around one, itself included, from outside in."""
        chain = []
        while container >= 0:
            chain.append(container)
            container = self.parents[container]
        return chain[::-1]

    def best(self) -> str:
        """Path of the container that holds the prose."""
        scores: Counter[int] = Counter()
        for container, text, linked in self.blocks:
            prose = max(0, len(text) - 2 * linked)
            for share in (1.0, 0.6, 0.3):
                if container >= 0:
                    scores[container] += share * prose
                    container = self.parents[container]
        if not scores:
            return ""
        top = max(scores, key=lambda c: (scores[c], -c))
        around = self.around(top)
        for tag in ("article", "main"):
            if named := [c for c in around if self.tags[c] == tag]:
                return self.paths[named[0]]
        if self.heading is not None:  # a heading just outside belongs to the text
            heading = set(self.around(self.heading))
            shared = [c for c in around if c in heading]
            if top not in heading and self.tags[shared[-1]] not in ("", "html", "body"):
                top = shared[-1]
        return self.paths[top]

    def text(self, path: str) -> str | None:
        """Text of all containers with this path, or None if the page has none."""
        inside = []
        for own, parent in zip(self.paths, self.parents):
            inside.append(own == path or parent >= 0 and inside[parent])
        return "\n\n".join(t for container, t, _ in self.blocks if inside[container]) if any(inside) else None


@F.arrow_udf(T.StringType())
def best_path(pages: pa.Array) -> pa.Array:
    return pa.array([Page(h or "").best() for h in pages.to_pylist()], pa.string())


@F.arrow_udf(T.StringType())
def text_at(pages: pa.Array, paths: pa.Array) -> pa.Array:
    texts = []
    for html, path in zip(pages.to_pylist(), paths.to_pylist()):
        page = Page(html or "")
        texts.append((page.text(path) if path else None) or page.text(page.best()) or "")
    return pa.array(texts, pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """Every page with its main text; a page without any, or a null one, has an empty text.

    Votes are counted per host and path before any page moves; of paths with
    equally many votes the alphabetically first wins.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    votes = pages.select(host.alias("host"), best_path("html").alias("path")).groupBy("host", "path").count()
    # An empty path is no vote; a filter would be moved below and read every page twice.
    winners = votes.groupBy("host").agg(F.expr("min_by(path, if(path = '', NULL, struct(-count, path)))").alias("path"))
    located = pages.select("page_id", "url", "html", host.alias("host")).join(winners, "host", "left")
    found = located.select("page_id", "url", text_at("html", "path").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read(spark, folder, "pages"))
