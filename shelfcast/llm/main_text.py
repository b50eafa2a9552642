"""The main text of web pages, by templates induced from the pages of each host.

The pages of a host share one frame.  Their element trees are aligned by simple tree matching and
merged: nodes whose text is the same everywhere are template, slots that vary hold content.  The
article is the main or article element, or else the innermost box around all varying text; what stays
constant beside it is left out.
Articles may repeat passages, so headings and paragraphs inside the article are always kept.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lineage import settle

#: Characters of all hosts' rules up to which they are sent to every executor.
BROADCAST = 20_000_000

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that part blocks of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header html "
    "li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements that are never part of an article.
FRAME = frozenset("aside button dialog footer head header menu nav option select title".split())
#: The same by words of a class, an id or a role, unless most of the text lies inside; forms too.
FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices notification pagination popup promo promoted related replies respond "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say nothing on their own: with them, a name made of frame words still names a frame.
NEUTRAL = frozenset(
    "area articles bar block bottom box btn button buttons container content count form group holder icon icons inner item items label left link links list module "
    "panel posts right section signup slot stories strip thread top unit wrap wrapper".split()
)
#: Elements that are no frame whatever their names say.
NEVER_FRAME = frozenset("html body main article".split())
#: An open element of the first kind ends where one of the others begins.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: Parts of an article that hold no running text of their own.
BOXES = frozenset("div section ul ol table dl".split())
#: Elements that may hold a whole article.
WRAPPERS = frozenset("html body form div section table tbody tr td center".split())

VARIES = "*"

#: Levels of elements that are told apart.  Deeper ones belong to the deepest of these.
DEPTH = 200
#: Children of a template node that are told apart; rarer ones are summed up by tag.
SLOTS = 64


class Node:
    __slots__ = ("tag", "label", "frame", "named", "wholly", "parts", "box")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.parts, self.box = tag, [], 0  # texts and nodes in order
        named = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(attributes)] if attributes else []
        names = [set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower())) - {""} for _, v in named for name in v.split()]
        self.frame = tag in FRAME
        self.named = tag == "form" or tag not in NEVER_FRAME and any(words & FRAME_NAMES for words in names)
        # Inside an article a name must say nothing else: "share-buttons" is frame, "share-price" isn't.
        self.wholly = self.named and (tag == "form" or any(words & FRAME_NAMES and words <= FRAME_NAMES | NEUTRAL for words in names))
        self.label = tag + "".join(sorted("." + re.sub(r"[\d/>]+", "", v) for k, v in named if k == "class")) + "!" * self.named


def parse(page: str) -> Node:
    """The element tree of a page, however badly its tags are nested."""
    root = Node("")
    open_nodes, done, held = [root], 0, Counter()

    def close(at: int) -> None:
        """End the open elements from ``at`` on."""
        if any(n.tag in BLOCKS for n in open_nodes[max(at, DEPTH) :]):
            open_nodes[-1].parts.append(Node("p"))  # an empty block parts the text around it
        held.subtract(n.tag for n in open_nodes[at:])
        del open_nodes[at:]
    for m in MARKUP.finditer(page):
        if m.start() > done:
            open_nodes[-1].parts.append(page[done : m.start()])
        done = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if m[2]:
            if held[tag] > 0:
                close(next(i for i in range(len(open_nodes) - 1, 0, -1) if open_nodes[i].tag == tag))
            continue
        if tag in BLOCKS:
            for i in range(len(open_nodes) - 1, 0, -1):
                if tag in CLOSED_BY.get(open_nodes[i].tag, ()):
                    close(i)
                    break
                if open_nodes[i].tag in BLOCKS:
                    break
        node = Node(tag, m[4])
        if tag == "main":
            for above in open_nodes:
                above.named = above.wholly = False
        if len(open_nodes) < DEPTH or tag in VOID:
            open_nodes[-1].parts.append(node)
        else:
            if tag in BLOCKS:
                open_nodes[-1].parts.append(Node("p"))
            node.parts = open_nodes[-1].parts
        if tag not in VOID and not m[4].endswith("/"):
            open_nodes.append(node)
            held[tag] += 1
    if done < len(page):
        open_nodes[-1].parts.append(page[done:])
    return root


def digest(*parts: bytes) -> bytes:
    return blake2b(b"\n".join(parts), digest_size=8).digest()


def mark_boxes(node: Node, place: str = "") -> bytes:
    """Give every box with text a number for its place and whole text.  Returns a digest of the
    node's text, empty without any."""
    found: list[bytes] = []
    own: list[str] = []

    def close() -> None:
        text = " ".join("".join(own).split())
        if text:
            found.append(text.encode())
        own.clear()

    def walk(parts: list) -> None:
        for part in parts:
            if isinstance(part, str):
                own.append(part)
            elif part.frame:
                continue
            elif part.tag in BLOCKS:
                close()
                if below := mark_boxes(part, f"{place}>{part.label}"):
                    found.append(below)
            else:
                walk(part.parts)

    walk(node.parts)
    close()
    if not found:
        return b""
    content = digest(node.label.encode(), *found)
    if node.tag in BOXES:
        node.box = int.from_bytes(digest(place.encode(), content), "little", signed=True)
    return content


def boxes(node: Node) -> Iterator[int]:
    """The numbers of all marked boxes."""
    for part in node.parts:
        if not isinstance(part, str):
            if part.box:
                yield part.box
            yield from boxes(part)


# A template node is [label, pages, text, characters, children]; text is VARIES or a digest of what
# all pages say.


def template(node: Node) -> list:
    """The frame of one page: blocks only, with neighbours of one label folded into one."""
    kids: list[list] = []
    own: list[str] = []

    def walk(parts: list) -> None:
        for part in parts:
            if isinstance(part, str):
                own.append(part)
            elif part.tag in BLOCKS:
                if not part.frame:
                    kid = template(part)
                    if kids and kids[-1][0] == kid[0]:
                        kids[-1] = merge(kids[-1], kid, True)
                    else:
                        kids.append(kid)
            elif not part.frame:
                walk(part.parts)

    walk(node.parts)
    text = " ".join("".join(own).split())
    return [node.label, 1, digest(text.encode()).hex() if text else "", len(text), sum_up(kids)]


def sum_up(kids: list[list]) -> list[list]:
    """At most SLOTS of the children, those of the most pages, and one more for the rest of each tag."""
    if len(kids) <= SLOTS:
        return kids
    size = lambda node: node[3] + sum(map(size, node[4]))
    often = set(sorted((k for k, kid in enumerate(kids) if ".*" not in kid[0]), key=lambda k: -kids[k][1])[:SLOTS])
    rest: dict[str, list] = {}
    for k, kid in enumerate(kids):
        if k not in often:
            label = re.split(r"[.!]", kid[0])[0] + ".*" + "!" * kid[0].endswith("!")
            slot = rest.setdefault(label, [label, 0, VARIES, 0, []])
            slot[1], slot[3] = max(slot[1], kid[1]), slot[3] + size(kid)
    return [kid for k, kid in enumerate(kids) if k in often] + list(rest.values())


def matches(a: list, b: list) -> int:
    """Simple tree matching: the most nodes that two trees share in order."""
    if a[0] != b[0]:
        return 0
    row = [0] * (len(b[4]) + 1)
    for x in a[4]:
        new = [0]
        for j, y in enumerate(b[4]):
            new.append(max(new[j], row[j + 1], row[j] + matches(x, y)))
        row = new
    return row[-1] + 1


def merge(a: list, b: list, fold: bool = False) -> list:
    """One template for the pages of two whose roots have the same label, or for two neighbours on
    one page."""
    if fold:
        return [a[0], 1, digest(a[2].encode(), b[2].encode()).hex() if a[2] or b[2] else "", a[3] + b[3], sum_up(align(a[4], b[4], True))]
    return [a[0], a[1] + b[1], a[2] if a[2] == b[2] else VARIES, a[3] + b[3], sum_up(align(a[4], b[4], False))]


def align(xs: list[list], ys: list[list], fold: bool) -> list[list]:
    if [x[0] for x in xs] == [y[0] for y in ys]:
        return [merge(x, y, fold) for x, y in zip(xs, ys, strict=True)]
    score = [[0] * (len(ys) + 1) for _ in range(len(xs) + 1)]
    for i, x in enumerate(xs):
        for j, y in enumerate(ys):
            score[i + 1][j + 1] = max(score[i][j + 1], score[i + 1][j], score[i][j] + matches(x, y))
    i, j, out = len(xs), len(ys), []
    while i or j:
        if i and score[i][j] == score[i - 1][j]:
            i -= 1
            out.append(xs[i])
        elif j and score[i][j] == score[i][j - 1]:
            j -= 1
            out.append(ys[j])
        else:
            i, j = i - 1, j - 1
            out.append(merge(xs[i], ys[j], fold))
    return out[::-1]


def weight(node: list, pages: int) -> int:
    """Characters below a template node in slots that vary or that some of so many pages lack."""
    return (node[3] if node[2] == VARIES or node[1] < pages else 0) + sum(weight(k, pages) for k in node[4])


def outermost(node: list, tag: str, place: str) -> Iterator[tuple[str, list]]:
    """The places of all elements of a tag that stand in no other one of it.  Comments can be
    articles too, so those inside of what is named as frame do not count."""
    for kid in node[4]:
        below = f"{place}>{kid[0]}"
        if kid[0].split(".")[0] == tag:
            yield below, kid
        elif tag == "main" or not kid[0].endswith("!"):
            yield from outermost(kid, tag, below)


def article_places(node: list) -> list[str]:
    """Where a host's articles stand: its main elements, or article elements with most of the text.
    If their names differ too much to list them all, the tag alone says it, as ``<article>``.

    Without them it is the innermost box that holds all that varies.
    """
    pages = node[1]
    if not weight(node, pages):
        pages += 1  # one page or copies of it: all text counts
    whole = weight(node, pages)
    for tag, least in (("main", 0), ("article", whole / 2)):
        found = {place: weight(n, pages) for place, n in outermost(node, tag, node[0])}
        if sum(found.values()) > least:
            return [f"<{tag}>"] if any(".*" in place for place in found) else list(found)
    place = node[0]
    while whole:
        inner = next((k for k in node[4] if weight(k, pages) == whole), None)
        if inner is None or re.split(r"[.!]", inner[0])[0] not in WRAPPERS:
            break
        node, place = inner, f"{place}>{inner[0]}"
    return [place]


def open_wrappers(root: Node, constant: set[int]) -> None:
    """Clear the frame names of elements that hold over half of a page's text outside the constant
    boxes, unless an article stands beside them."""
    sizes: dict[int, tuple[int, int]] = {}

    def measure(node: Node) -> tuple[int, int]:
        """Characters in the node, and those of them in main and article elements."""
        size = inside = 0
        for part in node.parts:
            if isinstance(part, str):
                size += len(part.strip())
            elif not part.frame and part.box not in constant:
                below = measure(part)
                size, inside = size + below[0], inside + below[1]
        sizes[id(node)] = size, size if node.tag in ("main", "article") else inside
        return sizes[id(node)]

    whole, articles = measure(root)
    node: Node | None = root
    within = False
    while node:
        node = next((p for p in node.parts if not isinstance(p, str) and 2 * sizes.get(id(p), (0, 0))[0] > whole), None)
        if node and node.named:
            if not within and sizes[id(node)][1] < articles:
                break
            node.named = node.wholly = False
        within = within or bool(node) and node.tag in ("main", "article")


def article_text(page: str, places: list[str], constant: set[int]) -> str:
    """The blocks of a page's article, one per line, without the constant boxes.  Without its place
    on this page, all that is not frame counts."""
    root = parse(page)
    if constant:
        mark_boxes(root)
    open_wrappers(root, constant)

    def collect(articles: list[str]) -> str:
        out, now = [], []

        def close() -> None:
            text = " ".join(html.unescape("".join(now)).split())
            if text:
                out.append(text)
            now.clear()

        def walk(node: Node, place: str, inside: bool) -> None:
            for part in node.parts:
                if isinstance(part, str):
                    if inside:
                        now.append(part)
                elif part.tag == "br":
                    now.append(" ")
                elif part.frame or (part.wholly if inside else part.named):
                    if part.tag in BLOCKS:
                        close()
                elif part.tag not in BLOCKS:
                    walk(part, place, inside)
                elif part.box not in constant:
                    close()
                    below = f"{place}>{part.label}"
                    walk(part, below, inside or below in articles or f"<{part.tag}>" in articles)
                    close()
                else:
                    close()

        walk(root, "", "" in articles)
        close()
        return "\n".join(out)

    return collect(places) or collect([""])


def _induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One merged template per host and task, and of every page a digest and its boxes."""
    task, found = TaskContext.get().partitionId() % 64, {}

    def write(hosts: list, templates: list, pages: list, held: list) -> pa.RecordBatch:
        columns = [pa.array(hosts, pa.string()), pa.array([task] * len(hosts), pa.int32()), pa.array(templates, pa.string()), pa.array(pages, pa.int64()), pa.array(held, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["host", "part", "template", "page", "boxes"])

    def write_templates() -> pa.RecordBatch:
        return write(list(found), [json.dumps(t) for t in found.values()], [None] * len(found), [None] * len(found))

    for batch in batches:
        pages, held = [], []
        hosts = batch.column(0).to_pylist()
        for host, page in zip(hosts, batch.column(1), strict=True):
            root = parse(page.as_py())
            new = template(root)
            found[host] = merge(found[host], new) if host in found else new
            pages.append(int.from_bytes(mark_boxes(root), "little", signed=True))
            held.append(list(set(boxes(root))))
            if len(found) > 5000:
                yield write_templates()
                found.clear()
        yield write(hosts, [None] * len(hosts), pages, held)
    yield write_templates()


def _merge_templates(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.head(1).assign(template=json.dumps(reduce(merge, map(json.loads, pdf["template"]))))


def _find_places(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.head(1)[["host"]].assign(places=json.dumps(article_places(reduce(merge, map(json.loads, pdf["template"])))))


def constant_boxes(seen: DataFrame) -> DataFrame:
    """(host, constant): the boxes that most of a host's distinct pages hold, three at least.

    ``seen`` has the host, a digest and the boxes of every page.
    """
    held = seen.dropDuplicates(["host", "page"]).select("host", F.explode(F.concat(F.array(F.lit(0).cast("long")), "boxes")).alias("box"))
    counts = settle(held.groupBy("host", "box").agg(F.count("*").alias("n")).where("n > 2"))
    hosts = counts.where("box = 0").select("host", F.col("n").alias("pages"))
    often = counts.where("box <> 0").join(hosts, "host").where("2 * n > pages")
    return often.groupBy("host").agg(F.array_join(F.sort_array(F.collect_list("box")), " ").alias("constant"))


def _extract(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    known: dict[tuple, tuple] = {}
    for pages, places, constant in batches:
        out = []
        for page, *rule in zip(pages, places, constant, strict=True):
            key = tuple(rule)
            if key not in known:
                if len(known) > 5000:
                    known.clear()
                known[key] = json.loads(key[0] or '[""]'), set(map(int, (key[1] or "").split()))
            out.append(article_text(page or "", *known[key]))
        yield pd.Series(out, dtype=object)


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars): the article of every page, without menus, notices and markup.

    White space inside a block becomes one space, blocks are joined by a line feed.  A null or
    empty page has an empty text.  Pages without a readable host share one template.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^\s*[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#\s]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    induced = settle(rows.where("html is not null").select("host", "html").mapInArrow(_induce, "host string, part int, template string, page long, boxes array<long>"))
    parts = induced.where("template is not null").select("host", "part", "template")
    parts = parts.groupBy("host", "part").applyInPandas(_merge_templates, "host string, part int, template string")
    places = parts.groupBy("host").applyInPandas(_find_places, "host string, places string")
    found = settle(places.join(constant_boxes(induced.where("page is not null").select("host", "page", "boxes")), "host", "left"))
    if (found.agg(F.sum(F.length("places") + F.coalesce(F.length("constant"), F.lit(0)))).first()[0] or 0) < BROADCAST:
        found = F.broadcast(found)
    extract = F.pandas_udf(_extract, "string")
    texts = rows.join(found, "host", "left").select("id", "url", extract("html", "places", "constant").alias("text"))
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
