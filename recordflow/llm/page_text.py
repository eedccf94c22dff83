"""Main text of web pages by site style trees.

The pages of one host share their layout.  Merging their elements by path gives a tree
whose nodes know how much the pages differ there: in presentation (which elements stand
inside) and in content (which text).  A node whose presentation and content are nearly
the same on all pages carries no information and is cut from every page, with all below
it.  Nothing is cut that way inside an article, nor a heading or paragraph that stands
beside others that differ from page to page: recipes share headings, too.  Elements that
HTML or their own names mark as menus, adverts, notices, forms or comments are cut as
well.  Where a page marks its article, text outside it is kept only from nodes that
clearly differ from page to page, and from headings and paragraphs beside them.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import checkpointed, read_corpus

# A node is judged when at least so many different pages of its host have it.
LEAST_PAGES = 5
# Nodes under this importance (0: the same everywhere, 1: different on every page) are cut.
LEAST_IMPORTANCE = 0.2
# Nodes outside a page's article are kept from this importance on.
OUTSIDE_IMPORTANCE = 0.4
# The judged nodes of all hosts are sent to every task up to this size, and joined by a shuffle beyond it.
BROADCAST_BYTES = 32_000_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
# Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot "
    "thead tr caption ul".split()
)
# Elements that are never part of an article's text.
ASIDE = frozenset(
    "head script style noscript template svg canvas iframe object audio video form button select textarea datalist nav "
    "footer aside menu dialog search title".split()
)
# An element closes an open one of these kinds when it starts.
CLOSES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
KEEPS_OPEN = frozenset("table ul ol dl div article section main body blockquote".split())
NEVER_ASIDE = frozenset(("html", "body", "main"))
HEAD = frozenset("title script style meta link base noscript template".split())
# Elements that hold one heading or paragraph of a text.
LINES = ("h1", "h2", "h3", "h4", "h5", "h6", "p", "blockquote", "pre", "dt", "dd", "figcaption")
SPACES = frozenset("br td th img input".split())
# Parts of class names, ids and roles that mark what is not the article.
LABELS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice notices alert popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs footer "
    "header masthead comment comments disqus respond newsletter subscribe subscription signup login share sharing social "
    "related recommended widget pagination pager toolbar complementary contentinfo search".split()
)
NOT_LABELS = frozenset("has with without no is not".split())
HEADLINE = frozenset("article entry post page content section story".split())

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL,
)
NAMES = re.compile(r"""(?:^|[\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def _is_label(name: str) -> bool:
    parts = re.split(r"[-_:]+", name.lower())
    if parts[0] in NOT_LABELS or (parts[0] in HEADLINE and parts[-1] == "header"):
        return False
    return not LABELS.isdisjoint(parts)


class Node(NamedTuple):
    """A place in a page's tree: elements with the same names all the way up share one.

    ``key`` is a hash of the names on the way, so it is the same on every page.
    ``parent`` is a position in the page's list of nodes, where parents come first.
    """

    key: int
    parent: int
    tag: str
    name: str
    in_article: bool


def read_blocks(html: str) -> tuple[int, list[Node], list[tuple[int, int, str]]]:
    """The nodes of a page, and its text blocks in order, each with the position of its node and its landmark.

    The landmark is 2 within an article, 1 within the main part and 0 elsewhere; the
    highest one of the page comes first.  Text in elements that are asides by their tag
    or names is left out.  Elements that are not closed, closed twice or cut off at the
    end of the page are tolerated as browsers do.
    """
    nodes = [Node(0, 0, "", "", False)]
    places = {0: 0}
    # Open elements: tag, node, landmark, aside.  Inline elements matter only within asides.
    stack: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]
    is_open: Counter[str] = Counter()
    blocks: list[tuple[int, int, str]] = []
    pieces: list[str] = []
    highest = at = 0

    def end_block() -> None:
        if text := " ".join("".join(pieces).split()):
            blocks.append((stack[-1][1], stack[-1][2], text))
        pieces.clear()

    def close(depth: int) -> None:
        """Close all elements from this depth of the stack on."""
        is_open.subtract(x[0] for x in stack[depth:])
        del stack[depth:]

    while at < len(html):
        match = TAG.search(html, at)
        text = html[at : match.start() if match else len(html)]
        if text and not stack[-1][3]:
            pieces.append(unescape(text) if "&" in text else text)
        if not match:
            break
        at = match.end()
        closing, tag, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            if tag in BLOCKS:
                end_block()
            if is_open[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
            continue
        if tag in SPACES:
            pieces.append(" ")
        if stack[-1][0] == "head" and tag not in HEAD:
            close(len(stack) - 1)
        if tag in BLOCKS:
            end_block()
            closes = CLOSES.get(tag, frozenset()) | {"p"}
            for depth in range(len(stack) - 1, 0, -1) if any(is_open[x] > 0 for x in closes) else ():
                if stack[depth][0] in closes:
                    close(depth)
                    break
                if stack[depth][0] in KEEPS_OPEN:
                    break
        if tag in RAW:
            at = _raw_end(html, tag, at)
            continue
        if tag in VOID:
            continue
        _, node, landmark, aside = stack[-1]
        names, role, label = _names(attributes) if attributes else ("", "", False)
        if not aside:
            article = "article" in (tag, role)
            landmark = 2 if article else max(landmark, 1) if "main" in (tag, role) else landmark
            aside = label and not article and tag not in NEVER_ASIDE or tag in ASIDE or tag == "header" and landmark < 2
            highest = highest if aside else max(highest, landmark)
        if aside or tag in BLOCKS or tag in ("html", "body"):
            if not aside:
                name = tag + names
                digest = blake2b(f"{nodes[node].key} {name}".encode("utf-8", "surrogatepass"), digest_size=8).digest()
                key = int.from_bytes(digest, signed=True)
                if key not in places:
                    places[key] = len(nodes)
                    nodes.append(Node(key, node, tag, name, landmark == 2))
                node = places[key]
            stack.append((tag, node, landmark, aside))
            is_open[tag] += 1
    end_block()
    return highest, nodes, blocks


def _raw_end(html: str, tag: str, at: int) -> int:
    """Where the page goes on after an element whose content is not markup."""
    end = re.compile(f"</{tag}[^>]*>?", re.IGNORECASE).search(html, at)
    return end.end() if end else len(html)


def _names(attributes: str) -> tuple[str, str, bool]:
    """The class as part of a path, the role, and whether class, id or role mark an aside."""
    names = role = ""
    label = False
    for found in NAMES.finditer(attributes):
        value = (found[2] or found[3] or found[4] or "").split()
        label = label or any(map(_is_label, value))
        if found[1].lower() == "class":
            names = "".join(f".{x}" for x in value)
        elif found[1].lower() == "role" and value:
            role = value[0].lower()
    return names, role, label


def page_nodes(html: str) -> Iterator[tuple[int, int, str, int, int]]:
    """Every node with text outside the articles of a page: key, parent's key, tag, and checksums of its
    presentation (elements inside) and of its content (text)."""
    _, nodes, blocks = read_blocks(html)
    styles, contents = [0] * len(nodes), [0] * len(nodes)
    for node, _, text in blocks:
        styles[node] += 1
        contents[node] += zlib.crc32(text.encode("utf-8", "surrogatepass"))
    for i in range(len(nodes) - 1, 0, -1):
        if styles[i]:
            key, parent, tag, name, in_article = nodes[i]
            styles[parent] += 1 + zlib.crc32(f"{name} {styles[i]}".encode("utf-8", "surrogatepass"))
            contents[parent] += contents[i]
            if not in_article:
                yield key, nodes[parent].key, tag, styles[i], contents[i]


def main_text(html: str | None, cut: frozenset[int] = frozenset(), keep: frozenset[int] = frozenset()) -> str:
    """The blocks of a page, one to a line: those of its article (or main part, or whole body) and of nodes to keep.

    Blocks outside articles are left out where their node or one above it is to be cut.
    """
    highest, nodes, blocks = read_blocks(html or "")
    is_cut = [False] * len(nodes)
    for i, node in enumerate(nodes):
        is_cut[i] = is_cut[node.parent] or node.key in cut
    return "\n".join(
        text
        for node, landmark, text in blocks
        if (landmark == highest or nodes[node].key in keep) and (landmark == 2 or not is_cut[node])
    )


def host_of(url: F.Column) -> F.Column:
    """The host of a URL in lower case without port and ``www.`` or ``m.``; empty if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.|m\.)?([^/:?#]*)", 1), F.lit(""))


def style_tree(pages: DataFrame) -> DataFrame:
    """One row per node of each host's tree: ``host, node, parent, tag, pages, importance``, from ``url, html``.

    The importance is the mean of two entropies over the host's different pages, each
    divided by the most it could be: of the presentations found at the node, and of its
    contents.  Copies of a page count once.  Nodes inside articles have no row.
    """
    fields = {"node": pa.int64(), "parent": pa.int64(), "tag": pa.string(), "style": pa.int64(), "content": pa.int64(), "page": pa.int64()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                page = zlib.crc32(html.encode("utf-8", "surrogatepass"))
                if rows := [(*node, page) for node in page_nodes(html)]:
                    hosts = pa.array([host] * len(rows), pa.string())
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), fields.values(), strict=True)]
                    yield pa.RecordBatch.from_arrays([hosts, *columns], ["host", *fields])

    nodes = pages.where("html is not null").select(host_of(F.col("url")).alias("host"), "html")
    nodes = nodes.mapInArrow(scan, "host string, node long, parent long, tag string, style long, content long, page long").distinct()
    place = ["host", "node", "parent", "tag"]
    values = nodes.select(*place, F.posexplode(F.array("style", "content")).alias("side", "value")).groupBy(*place, "side", "value").count()
    n = F.sum("count")
    entropy = F.log2(n) - F.sum(F.col("count") * F.log2("count")) / n
    sides = values.groupBy(*place, "side").agg(n.alias("pages"), F.when(n > 1, entropy / F.log2(n)).otherwise(1.0).alias("e"))
    return sides.groupBy(*place).agg(F.max("pages").alias("pages"), F.avg("e").alias("importance"))


def judged_nodes(
    tree: DataFrame, least_pages: int = LEAST_PAGES, least_importance: float = LEAST_IMPORTANCE, outside_importance: float = OUTSIDE_IMPORTANCE
) -> DataFrame:
    """Per host, the nodes to cut, and those to keep though they are in no article: ``host, cut, keep``.

    A heading or paragraph is as important as the most important one beside it.  Main
    parts and whole pages are never cut.
    """
    tree = checkpointed(tree.where(F.col("pages") >= least_pages))
    is_line = F.col("tag").isin(*LINES)
    texts = tree.where(is_line).groupBy(F.col("host").alias("h"), F.col("parent").alias("p")).agg(F.max("importance").alias("beside"))
    tree = tree.join(texts, (F.col("host") == F.col("h")) & (F.col("parent") == F.col("p")), "left")
    importance = F.when(is_line, F.col("beside")).otherwise(F.col("importance"))
    is_whole = F.col("tag").isin("html", "body", "main")
    cut, keep = (importance < least_importance) & ~is_whole, (importance >= outside_importance) & ~is_whole
    return tree.where(cut | keep).groupBy("host").agg(F.collect_list(F.when(cut, F.col("node"))).alias("cut"), F.collect_list(F.when(keep, F.col("node"))).alias("keep"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page of ``pages`` (``page_id, url, html``; more columns are ignored).

    Returns ``page_id, url, text``, one row per page.  Character references are decoded,
    white space within a block becomes one space, and blocks are joined by line breaks in
    page order.  The text is empty for a null or empty page and one without an article's
    text; pages without a host share one tree.
    """
    cuts = checkpointed(judged_nodes(style_tree(pages)))
    size = cuts.agg(F.sum(8 * (F.size("cut") + F.size("keep")) + F.length("host"))).first()[0] or 0
    cuts = cuts.withColumnRenamed("host", "cut_host")
    cuts = F.broadcast(cuts) if size <= BROADCAST_BYTES else cuts
    rows = pages.select("page_id", "url", "html").join(cuts, host_of(F.col("url")) == F.col("cut_host"), "left")
    kind = pages.schema["page_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(html.as_py(), frozenset(cut.as_py() or ()), frozenset(keep.as_py() or ()))
                for html, cut, keep in zip(*batch.columns[2:], strict=True)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return rows.select("page_id", F.col("url").cast("string").alias("url"), "html", "cut", "keep").mapInArrow(
        scan, f"page_id {kind}, url string, text string"
    )


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of a corpus folder, with its length in code points."""
    return extract_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
