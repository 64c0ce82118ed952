"""Main text of web pages by composite text density.

The page is read into a tree of block elements. The density of a block is its characters
per tag, lowered by the part of the text that stands in links. The block whose children have
the largest sum of densities holds the article; from there the choice climbs towards the
body while the enclosing block is still denser than the body as a whole. Navigation, adverts,
forms, reader comments and the like are left out of the tree wherever they stand, unless the
article itself stands in them: pages wrap it in forms and in blocks named after their layout.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z""", re.S)
_RAW = {name: re.compile(rf"</{name}\s*>?", re.I)
        for name in ("script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "noframes")}
_BLOCKS = frozenset("""html body address article aside blockquote center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol option p pre section summary
    table tbody td tfoot th thead tr ul caption""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LEFT_OUT = frozenset("nav footer aside menu dialog button select head object".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
           "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_SCOPES = {"li": ("ul", "ol", "menu"), "tr": ("table",), "td": ("table", "tr"), "th": ("table", "tr"),
           "dt": ("dl",), "dd": ("dl",)}
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
# Words in a class, id or role that mark what does not belong to an article.
_MARKS = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion sidebar
    comment comments disqus cookie cookies consent gdpr notice notices alert banner popup modal nav navbar navigation
    menu breadcrumb breadcrumbs pagination pager share sharing social related recommended newsletter subscribe signup
    login search footer header masthead copyright complementary contentinfo widget toolbar""".split())


class _Block:
    __slots__ = ("tag", "parent", "children", "chars", "links", "tags", "link_tags", "parts", "skip", "density", "marked", "size",
                 "titled")

    def __init__(self, tag: str, parent: _Block | None, skip: bool):
        self.tag, self.parent, self.skip = tag, parent, skip
        self.children: list[_Block] = []
        self.parts: list[str | _Block] = []
        self.chars = self.links = self.link_tags = 0
        self.tags, self.density = 1, 0.0
        self.marked = self.titled = False
        self.size = 0


def _left_out(tag: str, attributes: dict[str, str], inside_article: bool) -> bool:
    """Whether a block is left out whatever it holds."""
    if tag in _LEFT_OUT or tag == "header" and not inside_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    return (not attributes.get("hidden", "false").lower().startswith(("false", "until"))
            or attributes.get("aria-hidden", "").strip().lower() == "true"
            or _NOT_SHOWN.search(attributes.get("style", "")) is not None)


def _marked(tag: str, attributes: dict[str, str]) -> bool:
    """Whether a block is left out unless it belongs to the article."""
    if tag == "form":
        return True
    if tag in _HEADINGS or tag in ("html", "body", "article", "main"):
        return False
    values = " ".join(attributes[x] for x in ("class", "id", "role") if x in attributes)
    return bool(values) and not _MARKS.isdisjoint(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", values).lower()))


def _above(block: _Block) -> Iterator[_Block]:
    while block.parent is not None:
        block = block.parent
        yield block


def _leave_out_marked(root: _Block) -> None:
    """Set ``skip`` for marked blocks, save those that hold the article and the sections within it."""
    order, todo = [], [root]
    while todo:
        block = todo.pop()
        if not block.skip:
            order.append(block)
            todo += reversed(block.children)
    for block in reversed(order):
        block.size += block.chars
        block.titled |= block.tag == "h1"
        if block.parent is not None:
            block.parent.size += block.size
            block.parent.titled |= block.titled
    articles = [b for b in order if b.tag in ("article", "main") and b.size]
    # Comments and teasers may be article elements too, so one outside all marked blocks goes first.
    article = max([b for b in articles if not any(x.marked for x in _above(b))] or articles, key=lambda b: b.size, default=root)
    for block in _above(article):
        block.marked = False
    outer = {id(x) for b in articles for x in _above(b)}
    for block in order:
        if not block.marked:
            continue
        around = next((x for x in _above(block) if x.tag in ("article", "main")), None)
        if block.tag == "section" and around is not None and (around.tag == "article" or id(around) not in outer):
            continue
        # A wrapper holds most of the text with its title, or nearly all; comments may be long, but not that.
        share = 0.5 if block.tag == "form" or block.titled else 0.9
        block.skip = not (block.size > share * article.size and (article is root or article in _above(block)))


def _tree(page: str) -> _Block:
    """Blocks of the page with their text; ``skip`` flags blocks that are left out with all they hold."""
    root = current = _Block("html", None, False)
    at, links, marked = 0, 0, False
    while at < len(page):
        found = _TOKEN.search(page, at)
        text = page[at:found.start()] if found else page[at:]
        if text:
            text = html.unescape(text)
            current.parts.append(text)
            if not current.skip:
                size = len(text) - text.count(" ")
                current.chars += size
                current.links += size if links else 0
        if not found:
            break
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        if not name:
            continue
        attributes = found[3] if found[2] else found[6]
        if found[1] or found[4]:
            if name == "a":
                links = 0
            elif name in _BLOCKS:
                opened = current
                while opened is not root and opened.tag != name:
                    opened = opened.parent
                if opened is not root:
                    current = opened.parent
                elif name == "p":
                    current.parts.append(_Block("p", current, True))
            continue
        if name in _RAW:
            end = _RAW[name].search(page, at)
            at = end.end() if end else len(page)
        elif name in _BLOCKS:
            links = 0
            closes, scope = _CLOSES.get(name, ("p",)), _SCOPES.get(name, ("td", "th", "table"))
            opened = current
            while opened is not root and opened.tag not in closes and opened.tag not in scope:
                opened = opened.parent
            if opened is not root and opened.tag in closes:
                current = opened.parent
            if name in ("html", "body"):
                continue
            values: dict[str, str] = {}
            for key, *value in _ATTRIBUTE.findall(attributes):
                values.setdefault(key.lower(), "".join(value))
            block = _Block(name, current, current.skip or _left_out(name, values, _inside(current)))
            block.marked = not block.skip and _marked(name, values)
            marked |= block.marked
            current.children.append(block)
            current.parts.append(block)
            if name not in _VOID:
                current = block
        else:
            if name == "a":
                links = 1
                current.link_tags += 1
            elif name == "br":
                current.parts.append(" ")
            current.tags += 1
    if marked:
        _leave_out_marked(root)
    return root


def _inside(block: _Block | None) -> bool:
    while block is not None:
        if block.tag in ("article", "main"):
            return True
        block = block.parent
    return False


def _measure(root: _Block) -> list[_Block]:
    """Add up characters and tags from the leaves and set every density; returns the blocks in page order."""
    order, todo = [], [root]
    while todo:
        block = todo.pop()
        if not block.skip:
            order.append(block)
            todo += reversed(block.children)
    for block in reversed(order):
        if block.parent is not None:
            for field in ("chars", "links", "tags", "link_tags"):
                setattr(block.parent, field, getattr(block.parent, field) + getattr(block, field))
    share = root.links / max(root.chars, 1)
    for block in order:
        if block.chars:
            links, plain = max(block.links, 1), max(block.chars - block.links, 1)
            base = math.log(block.chars / plain * block.links + share * block.chars + math.e)
            ratio = block.chars / links * block.tags / max(block.link_tags, 1)
            block.density = block.chars / block.tags * max(math.log(max(ratio, 1.0)), 0.0) / max(math.log(base + 1), 1.0)
    return order


def _blocks_of_text(top: _Block) -> list[str]:
    out: list[str] = []
    pending: list[str] = []

    def flush() -> None:
        line = " ".join("".join(pending).split())
        pending.clear()
        if line:
            out.append(line)

    todo: list[str | _Block | None] = [top]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            pending.append(part)
            continue
        flush()
        if part is not None and not part.skip:
            todo.append(None)
            todo += reversed(part.parts)
    flush()
    return out


def main_text(page: str | None) -> str:
    """The article of an HTML page: one line per block, white space collapsed; "" when there is none."""
    if not page:
        return ""
    root = _tree(page)
    order = _measure(root)
    best = max(order, key=lambda b: sum(c.density for c in b.children if not c.skip) or b.density)
    while best.parent is not None and best.parent is not root and best.parent.density >= root.density:
        best = best.parent
    if best.parent is not None and best.tag not in ("article", "main"):
        inside = best
        while inside is not None and inside.tag not in ("article", "main"):
            inside = inside.parent
        best = inside or best
    return "\n".join(_blocks_of_text(best))


def extract_main_text(pages: DataFrame, id_cols: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """``id_cols``, ``text`` and ``n_chars`` (code points) of every page, one row per input row.

    A null or empty page, or one without an article, gives the empty text. Other columns
    of ``pages`` are ignored.
    """
    keys = pages.select(*id_cols).schema
    schema = T.StructType([*keys, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=schema.names)

    return pages.select(*id_cols, F.col(html_col)).mapInArrow(extract, schema)
