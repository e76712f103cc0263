"""Main text of web pages: known page furniture goes, and so does what a site's style tree shows to be its template."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadonce.llm.common import ready, small_batches, written

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"""
                   r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title iframe noembed noframes xmp".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements and roles that never hold a page's main text.
FURNITURE = set("""head nav footer aside header form button select dialog menu template noscript object svg math canvas
    audio video map""".split()) | RAW
ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())
#: Words that mark the same things in class names and ids.
NAMES = set("""nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager header masthead topbar toolbar
    footer sidebar aside widget widgets ad ads advert adverts advertisement adsense sponsor sponsored promo promotion
    cookie cookies consent gdpr notice notification alert banner popup modal overlay newsletter subscribe subscription
    login signup search share sharing social related recommended teaser comment comments disqus respond reply
    replies""".split())
#: With these beside them, such words describe the content's surroundings instead.
AROUND = set("has no with without content article entry wrapper container layout".split())
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")

#: Pages of a host from which on its style tree is trusted, and the importance below which a branch goes.
LEAST_PAGES, LEAST_IMPORTANCE, CONTENT_SHARE = 10, 0.3, 0.9
#: Paths of elements inside an article, of which a template names single texts: path, zero byte, digest.
IN_ARTICLE = r"/(article|main)[./]"
#: Elements that carry an article's own text. They and what holds them stay in it, however often their text recurs.
PROSE = set("h1 h2 h3 h4 h5 h6 p li dt dd td th caption figcaption blockquote pre".split())


@dataclass
class Node:
    """An element; ``begin`` and ``end`` delimit its texts among the page's."""

    tag: str
    path: str
    parent: int
    begin: int
    furniture: bool
    end: int = -1
    children: list[str] = field(default_factory=list)


def _is_furniture(tag: str, attributes: str, within: Node | None, in_article: bool) -> bool:
    if tag in ("html", "body"):
        return False
    if within and within.furniture:
        # Some sites put the whole page into one form.
        return not (within.tag == "form" and tag in ("main", "article"))
    if tag in FURNITURE and not (tag == "header" and in_article):
        return True
    if attributes.strip():
        for name, value in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'")
            if name == "hidden" or name == "role" and value.lower() in ROLES:
                return True
            if name in ("class", "id"):
                for one in value.split():
                    words = {w.lower() for w in WORD.findall(one)}
                    marks = words & NAMES
                    if marks and not words & AROUND and (tag not in ("main", "article") or marks & {"comment", "comments", "teaser", "ad"}):
                        return True
    return False


def parse(page: str) -> tuple[list[Node], list[tuple[str, int, bool]]]:
    """The page's elements, and its texts as (text, element, whether a block begins), in page order.

    Missing end tags are implied as browsers do for paragraphs, list items and table cells; stray ones are ignored.
    """
    nodes, texts, at, fresh = [Node("", "", -1, 0, False)], [], 0, True
    open_, articles = [0], 0
    end = len(page)

    def close(depth: int) -> None:
        nonlocal articles
        for node in open_[depth:]:
            nodes[node].end = len(texts)
            articles -= nodes[node].tag in ("article", "main")
        del open_[depth:]

    while at < end:
        token = TOKEN.search(page, at)
        text = page[at:token.start() if token else end]
        if text:
            texts.append((text, open_[-1], fresh))
            fresh = False
        if not token:
            break
        at = token.end()
        closing, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            texts.append((" ", open_[-1], fresh))
            continue
        if tag not in INLINE:
            fresh = True
        if closing:
            depth = next((d for d in range(len(open_) - 1, 0, -1) if nodes[open_[d]].tag == tag), 0)
            if depth:
                close(depth)
            continue
        if tag not in INLINE:
            ends = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
                    "option": ("option",)}.get(tag, ("p",))
            stops = ("ul", "ol", "dl", "table") if ends != ("p",) else ("table", "button", "object")
            for depth in range(len(open_) - 1, 0, -1):
                if nodes[open_[depth]].tag in ends:
                    close(depth)
                    break
                if nodes[open_[depth]].tag in stops:
                    break
        if tag in VOID:
            continue
        parent = nodes[open_[-1]]
        marks = "".join(sorted(v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes) if k.lower() == "class")) if attributes else ""
        name = f"{tag}.{marks}" if marks else tag
        if tag not in INLINE:
            parent.children.append(name)
        nodes.append(Node(tag, f"{parent.path}/{name}", open_[-1], len(texts), _is_furniture(tag, attributes, parent, articles > 0)))
        if tag in RAW:
            stop = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.I).search(page, at)
            at = stop.start() if stop else end
            nodes[-1].end = len(texts)
            if stop:
                at = page.find(">", at) + 1 or end
            continue
        open_.append(len(nodes) - 1)
        articles += tag in ("article", "main")
    close(0)
    return nodes, texts


def _digest(texts: list[tuple[str, int, bool]], node: Node) -> int:
    text = "".join(t for t, _, _ in texts[node.begin:node.end])
    return xxhash.xxh64_intdigest(" ".join(text.split()).encode("utf-8", "replace")) >> 1


def main_text(page: str | None, template: frozenset[str] = frozenset()) -> str:
    """Text of the page's article, one line a block, without furniture and the branches whose paths are in ``template``.

    A page without an article or main element gives all text that is left.
    """
    nodes, texts = parse(page or "")
    gone, inside = [False] * len(nodes), [False] * len(nodes)
    repeating = {path.partition("\0")[0] for path in template if "\0" in path}
    for i, node in enumerate(nodes[1:], 1):
        whole = node.tag in ("html", "body", "main", "article")
        gone[i] = node.furniture or not whole and (gone[node.parent] or node.path in template or
                                                  node.path in repeating and f"{node.path}\0{_digest(texts, node)}" in template)
        inside[i] = inside[node.parent] or node.tag in ("main", "article") and not gone[i]
    only = any(inside)
    blocks: list[list[str]] = []
    fresh = True
    for text, node, begins in texts:
        fresh |= begins
        if gone[node] or only and not inside[node]:
            fresh = True
            continue
        if fresh or not blocks:
            blocks.append([])
            fresh = False
        blocks[-1].append(text)
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def _host(url: str) -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def style_tree(pages: DataFrame, least_pages: int = LEAST_PAGES, least: float = LEAST_IMPORTANCE) -> DataFrame:
    """(host, template): paths of the branches of a host's merged page trees that matter too little.

    ``pages`` has host and html. For each element path, the presentation is the sequence of its child elements and the
    content its text. Either one's importance is its entropy over the host's occurrences: 0 if all are the same, 1 if
    all differ. A path's importance is nine tenths content, one tenth presentation. Inside an article, headings,
    paragraphs and the like always stay with what holds them; of other elements the text that most of a path's occurrences
    share goes.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            out: list[tuple[str, str, bool, int]] = []
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                nodes, texts = parse(page or "")
                gone, prose = [False] * len(nodes), [node.tag in PROSE for node in nodes]
                for i in range(len(nodes) - 1, 0, -1):
                    prose[nodes[i].parent] |= prose[i] and not nodes[i].furniture
                for i, node in enumerate(nodes[1:], 1):
                    gone[i] = node.furniture or gone[node.parent]
                    if gone[i] or node.tag in INLINE or node.tag in ("html", "body", "main", "article"):
                        continue
                    if prose[i] and re.search(IN_ARTICLE, node.path):
                        continue
                    out.append((host, node.path, True, _digest(texts, node)))
                    out.append((host, node.path, False, xxhash.xxh64_intdigest(" ".join(node.children)) >> 1))
            columns = list(zip(*out)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.bool_(), pa.int64()))],
                                             ("host", "path", "content", "feature"))

    seen = pages.select("host", "html").mapInArrow(features, "host string, path string, content boolean, feature bigint")
    alike = seen.groupBy("host", "path", "content", "feature").count()
    total, n = F.sum("count"), F.col("count")
    entropy = alike.groupBy("host", "path", "content").agg(
        total.alias("pages"), (1 - F.sum(n * F.log(n)) / (total * F.log(F.greatest(total, F.lit(2))))).alias("entropy"),
        F.max(F.struct("count", "feature")).alias("top"))
    share = F.when(F.col("content"), CONTENT_SHARE).otherwise(1 - CONTENT_SHARE)
    importance = entropy.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.sum(F.col("entropy") * share).alias("importance"),
                                                    F.max(F.when(F.col("content"), F.col("top"))).alias("top"))
    low = importance.where((F.col("pages") >= least_pages) & (F.col("importance") < least))
    text = F.when(2 * F.col("top.count") > F.col("pages"), F.concat("path", F.lit("\0"), F.col("top.feature").cast("string")))
    return low.groupBy("host").agg(F.collect_set(F.when(F.col("path").rlike(IN_ARTICLE), text).otherwise(F.col("path"))).alias("template"))


def extract(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(id, url, text) for every row of ``pages``: its main text, empty if there is none.

    Each host's template comes from all of its different pages, each counted once. It has a few paths, so Spark sends the templates to the pages
    unless there are too many hosts; then pages meet them by host. Null html counts as empty, and pages without a host
    share one. Other columns are not read.
    """
    ready(pages.sparkSession)
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).cast("string").alias("html"))
    rows = rows.withColumn("host", _host("url"))
    rows = rows.join(written(style_tree(rows.select("host", "html").distinct()), "style-trees"), "host", "left").select("id", "url", "html", "template")
    types = dict(rows.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            texts = [main_text(page, frozenset(template or ())) for page, template in
                     zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ("id", "url", "text"))

    found = rows.mapInArrow(run, f"id {types['id']}, url {types['url']}, text string")
    return found.select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text")
