"""Extract the main text of web pages with a wrapper that is inferred for each host.

A page is a tree of blocks with text between them. A wrapper is such a tree for
all pages of a host, a regular expression without alternatives: elements in
order, each of them once, optional or repeated, and text slots. It starts as one
page, in which equal neighbours become one repeated element, and is aligned with
page after page: what only one side has becomes optional, and where texts differ,
a slot. Wrappers of parts of a host align in the same way, so each task first
makes one per host of its pages.

Menus, headers, footers, sidebars, notices, adverts, forms and reader comments
are known by their element or by words in its class or id. Such words are a hint
only: they never hide the page's main part, which is its article with the most
text (else its main element, else the page), nor what holds it or most of it. The
main text is what stands in article or main elements. On a page that has none, it is all
other text but what is the same on all of at least `SAME_PAGES` pages of the host.
Pages that differ only in what stands around count as one, so a host of nothing but
copies of a page keeps its text.

Nulls and odd rows: a null or empty page has an empty text; unclosed elements end
with their parent; pages whose URL has no host share a wrapper; repeated rows are
extracted each on their own; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.llm.text import table, text_of
from retainwise.llm.url_filters import host_and_path
from retainwise.sources.store import stored

#: Elements that start a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is no text of the page, besides scripts and styles. An annotation repeats a formula in another notation.
SKIPPED = frozenset("noscript template svg annotation annotation-xml object select button".split())
#: Such elements that hold only characters, even if these look like tags; each with a pattern of its next tag.
PLAIN = {x: re.compile(rf"<(/?){x}(?=[\s/>])[^>]*>", re.I) for x in ("title", "textarea", "iframe")}
VOID = frozenset({"hr"})
#: An element that ends when another of its kind starts; a paragraph ends at any block.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

AROUND = frozenset("nav aside footer form menu dialog search".split())
#: Words in a class, id or role that mark an element as no part of the main text.
AROUND_WORDS = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisements?|advertising|sponsor(ed)?|promo(tion)?|banner|cookies?|consent|notices?|alerts?|popup|modal|"
    r"sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|comments?|replies|disqus|share|sharing|social|related|"
    r"newsletter|subscribe|subscription|login|signup|search|toolbar|widget|complementary|contentinfo)(?![a-z])"
)
#: Classes and ids, with hyphens for underscores, of reader comments.
COMMENTS = re.compile(
    r"((user|reader|post|article)-?)?(comments?|reply|replies|disqus)(-?(list|section|area|thread|body|content|wrapper|wrap|box|form|respond|\d+))*"
)
MAIN = frozenset({"article", "main"})

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: The end of a tag's attributes where a slash is part of a value.
VALUE_END = re.compile(r"""=\s*[^\s"'=]*/$""")

SLOT = "#"

SAME_PAGES = 3

#: What is nested deeper than this counts as content of that level, but for what bears a mark or is an article: that nests further.
DEEPEST = 150
DEEPEST_MARKED = 220


def element_name(tag: str, attributes: str) -> str:
    """The tag, with one mark if the element seems to stand around the main text, and two for reader comments.

    What is only called a header has the name of that element, as it may head the article.
    """
    if tag in AROUND:
        return f"-{tag}"
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).replace("_", "-").lower() if attributes else ""
    if not names:
        return tag
    if any(map(COMMENTS.fullmatch, names.split())):
        return f"--{tag}"
    # Articles often have their category in the class, so there only whole names count.
    words = {x for x in names.split() if AROUND_WORDS.fullmatch(x)} if tag in MAIN else {x[0] for x in AROUND_WORDS.finditer(names)}
    return tag if not words else "header" if words == {"header"} else f"-{tag}"


def uncovered(page: list) -> list:
    """The page tree without marks on its main part and on what holds it, or most of it."""
    sizes: dict[int, int] = {}
    found: dict[str, tuple[int, list]] = {}

    def measure(element: list, holders: tuple) -> int:
        name = element[0]
        if name == SLOT:
            return len(element[1])
        tag = name.lstrip("-")
        if name.startswith("--") or tag in AROUND and tag != "form":
            return 0
        holders = (*holders, element)
        size = sizes[id(element)] = sum([measure(x, holders) for x in element[1]])
        if tag in MAIN and size > found.get(tag, (0,))[0]:
            found[tag] = size, holders
        return 0 if tag == "form" else size

    def clear(element: list) -> None:
        element[0] = "div" if element[0] == "header" else element[0].lstrip("-")

    measure(page, ())
    _, holders = found.get("article") or found.get("main") or (0, (page,))
    for element in holders:
        clear(element)
    at = holders[-1]
    while inner := next((x for x in at[1] if x[0] != SLOT and x[0] != "-form" and 2 * sizes.get(id(x), 0) > sizes[id(at)]), None):
        clear(inner)
        at = inner
    return page


def markup(page: str) -> list[list]:
    """[start, end, tag, whether it closes, attributes] of all markup in order; what is no element has an empty tag.

    An opening tag whose content is no text of the page ends where its element does. One that closes itself or is
    never closed has no content.
    """
    found: list[list] = []
    opened: dict[str, list] = {}
    at = 0
    while token := TOKEN.search(page, at):
        at = token.end()
        tag, closes, attributes = (token[3] or "").lower(), bool(token[2]), token[4] or ""
        part = [token.start(), at, tag, closes, attributes]
        found.append(part)
        if tag not in SKIPPED and tag not in PLAIN:
            continue
        if closes:
            if opened.get(tag):
                opened[tag].pop()[1] = at
        elif attributes.endswith("/") and not VALUE_END.search(attributes):
            continue
        elif tag in SKIPPED:
            opened.setdefault(tag, []).append(part)
        elif (following := PLAIN[tag].search(page, at)) and following[1]:
            part[1] = at = following.end()
    return found


def page_tree(page: str) -> list:
    """Nested [name, children] of the page's blocks; a text is [SLOT, text]."""
    root: list = ["html", []]
    # Open elements with their tag and how deep they nest in the tree.
    open_, text, at = [(root, "html", 0)], [], 0

    def flush() -> None:
        words = html.unescape("".join(text)).split()
        text.clear()
        if words:
            open_[-1][0][1].append([SLOT, " ".join(words)])

    for start, end, tag, closes, attributes in markup(page):
        if start < at:
            continue
        text.append(page[at:start])
        at = end
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS or tag in ("html", "body"):
            continue
        flush()
        if closes:
            begin = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][1] == tag), None)
            if begin:
                del open_[begin:]
            continue
        while len(open_) > 1 and (last := open_[-1][1]) and (last == "p" or last in SIBLINGS.get(tag, ())):
            open_.pop()
        element = [element_name(tag, attributes), []]
        parent, _, depth = open_[-1]
        if depth < (DEEPEST_MARKED if tag in MAIN or element[0] != tag else DEEPEST):
            parent[1].append(element)
            depth += 1
        else:
            element[1] = parent[1]
        if tag not in VOID:
            open_.append((element, tag, depth))
    text.append(page[at:])
    flush()
    return uncovered(root)


# A wrapper node is [name, times, content]: times is "1", "?" (optional), "+" (repeated) or "*" (both); the
# content of an element is its nodes, and that of a text slot its text where all pages agree, else null, and
# then the digests of up to SAME_PAGES different pages that have this text.


def times(a: str, b: str, optional: bool = False, repeated: bool = False) -> str:
    optional |= a in "?*" or b in "?*"
    repeated |= a in "+*" or b in "+*"
    return "1+?*"[2 * optional + repeated]


def joined(a: list, b: list, repeated: bool = False) -> list:
    """One node for two of the same name."""
    if a[0] == SLOT:
        same = a[2] is not None and a[2] == b[2]
        pages = sorted({*a[3], *b[3]})[:SAME_PAGES] if same else []
        return [SLOT, times(a[1], b[1], repeated=repeated), a[2] if same else None, pages]
    return [a[0], times(a[1], b[1], repeated=repeated), aligned(a[2], b[2])]


def aligned(a: list, b: list) -> list:
    """One sequence for two: nodes of the same name meet in order, the rest is optional."""
    if [x[0] for x in a] == [x[0] for x in b]:
        return [joined(x, y) for x, y in zip(a, b)]
    # Equal beginnings and ends meet anyway.
    shorter = min(len(a), len(b))
    head = next((i for i in range(shorter) if a[i][0] != b[i][0]), shorter)
    tail = next((i for i in range(shorter - head) if a[-1 - i][0] != b[-1 - i][0]), shorter - head)
    begin, end = ([joined(x, y) for x, y in zip(a[part], b[part2])] for part, part2 in (
        (slice(head), slice(head)), (slice(len(a) - tail, None), slice(len(b) - tail, None))
    ))
    return folded([*begin, *middle(a[head : len(a) - tail], b[head : len(b) - tail]), *end])


def common_rows(nodes: list, places: dict[str, int], last: int, every: int) -> list[int]:
    """One row of bits for each place in `nodes` and one for their end: how much what follows has in common with another sequence.

    A row has a bit for each node of the other sequence, the last node's first. The zeros among its lowest k bits are
    as many as the nodes that can meet the last k. `places` has the bits of each name, `last` is the row for the end
    of `nodes`, and `every` has all bits.
    """
    rows = [last]
    for node in reversed(nodes):
        row = rows[-1]
        met = row & places.get(node[0], 0)
        rows.append((row + met | row - met) & every)
    return rows[::-1]


def middle(a: list, b: list) -> list:
    """One sequence for two that differ at both ends, in which as many nodes as possible meet."""
    places: dict[str, int] = {}
    for k, node in enumerate(reversed(b)):
        places[node[0]] = places.get(node[0], 0) | 1 << k
    every = (1 << len(b)) - 1
    # Long sequences have too many rows to keep: some stay, and those between are made again on the way.
    step = isqrt(len(a)) + 1
    kept = {len(a): every}
    for begin in reversed(range(0, len(a), step)):
        end = min(begin + step, len(a))
        kept[begin] = common_rows(a[begin:end], places, kept[end], every)[0]
    out, i, j, begin, end, rest = [], 0, 0, 0, 0, every
    while i < len(a) and j < len(b):
        if i == end:
            begin, end = i, min(i + step, len(a))
            rows = common_rows(a[begin:end], places, kept[end], every)
        if a[i][0] == b[j][0]:
            out.append(joined(a[i], b[j]))
            i, j, rest = i + 1, j + 1, rest >> 1
        elif (rows[i + 1 - begin] & rest).bit_count() <= (rows[i - begin] & rest >> 1).bit_count() + 1:
            out.append(optional(a[i]))
            i += 1
        else:
            out.append(optional(b[j]))
            j, rest = j + 1, rest >> 1
    return out + [optional(x) for x in a[i:] + b[j:]]


def optional(node: list) -> list:
    return [node[0], times(node[1], "?"), *node[2:]]


def folded(nodes: list) -> list:
    """The sequence with neighbours of the same name as one repeated node."""
    out: list = []
    for node in nodes:
        if out and out[-1][0] == node[0]:
            out[-1] = joined(out[-1], node, repeated=True)
        else:
            out.append(node)
    return out


def inner_texts(element: list) -> Iterator[str]:
    """The texts of a page tree without what stands around."""
    if element[0] == SLOT:
        yield element[1]
    elif element[0] != "header" and element[0][0] != "-":
        for child in element[1]:
            yield from inner_texts(child)


def wrapper_of(page: list) -> list:
    """The wrapper that fits one page."""
    digest = xxhash.xxh32_intdigest("\n".join(inner_texts(page)).encode("utf-8", "surrogatepass"))

    def node(element: list) -> list:
        if element[0] == SLOT:
            return [SLOT, "1", element[1], [digest]]
        return [element[0], "1", folded([node(x) for x in element[1]])]

    return node(page)


def has_main(element: list) -> bool:
    """Whether a page tree has an article or main element that isn't part of what stands around."""
    name, content = element
    return name in MAIN or name not in (SLOT, "header") and name[0] != "-" and any(map(has_main, content))


def main_text(page: list, wrapper: list) -> str:
    """The main text of a page tree, by its host's wrapper."""
    by_element = has_main(page)
    blocks: list[str] = []

    def walk(element: list, node: list | None, inside: bool) -> None:
        if element[0] == SLOT:
            # The same text on all pages belongs to the host.
            if inside and (by_element or node is None or node[2] is None or len(node[3]) < SAME_PAGES):
                blocks.append(element[1])
            return
        if element[0][0] == "-" or element[0] == "header" and not (inside and by_element):
            return
        inside |= element[0] in MAIN
        at, nodes = 0, node[2] if node else []
        for child in element[1]:
            found = next((i for i in range(at, len(nodes)) if nodes[i][0] == child[0]), None)
            walk(child, None if found is None else nodes[found], inside)
            at = at if found is None else found

    walk(page, wrapper, not by_element)
    return "\n\n".join(blocks)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper as JSON) of `pages` (host and html)."""
    schema = "host string, wrapper string"

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                own = wrapper_of(page_tree(page))
                found[host] = joined(found[host], own) if host in found else own
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(map(json.dumps, found.values()), pa.string())], ["host", "wrapper"])

    def merge(parts: pa.Table) -> pa.Table:
        first, *rest = map(json.loads, sorted(parts.column("wrapper").to_pylist()))
        for part in rest:
            first = joined(first, part)
        return pa.table({"host": parts.column("host").slice(0, 1), "wrapper": [json.dumps(first)]})

    return pages.mapInArrow(infer, schema).groupBy("host").applyInArrow(merge, schema)


def extracted(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: its id, url and main `text`; blocks are joined by empty lines."""
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), host_and_path(F.col(url_col))[0].alias("host"), text_of(F.col(html_col)).alias("html")
    )
    wrappers = stored(host_wrappers(rows.select("host", "html")), "host_wrappers")
    # Spark sends the wrappers to all tasks where their stored size allows, and deals both sides out by host where not.
    rows = rows.join(wrappers, "host")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}
        for batch in batches:
            texts = []
            for page, wrapper in zip(batch.column("html"), batch.column("wrapper")):
                key = wrapper.as_py()
                if key not in known:
                    known = known if len(known) < 1000 else {}
                    known[key] = json.loads(key)
                texts.append(main_text(page_tree(page.as_py()), known[key]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    kind = {c: rows.schema[c].dataType.simpleString() for c in ("id", "url")}
    out = rows.select("id", "url", "html", "wrapper").mapInArrow(extract, f"id {kind['id']}, url {kind['url']}, text string")
    return out.withColumnsRenamed({"id": id_col, "url": url_col})


def pages_text(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every page and its length."""
    return extracted(table(spark, location, "pages")).withColumn("n_chars", F.length("text").cast("long"))
