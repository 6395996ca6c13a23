"""Main text of web pages, by the template that pages of a host share.

Elements and texts whose number of occurrences is the same on every page of a
host form an equivalence class.  A text in one class with an element that most
pages have belongs to the host's template and is removed.  Of what varies, the
innermost element that holds most is the main slot; titles, leads and sections
often stand in others, so those stay unless they only link.  Tags and names
that mark page furniture hide an element only if the main slot is not in it,
and never words inside a block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.scratch import stored

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold blocks of text, but no article on their own.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote table thead tbody tfoot tr td th figure figcaption address hr".split()) | INLINE
#: Elements whose text is not shown as such.
UNSEEN = frozenset("head title script style noscript template button select textarea iframe svg object".split())
#: Elements that a head holds; any other ends it.
HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that are furniture unless they hold the main slot.
FURNITURE = frozenset("nav footer aside form menu dialog".split())
#: Words in class, id or role that mark the same.
_MARKS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe)(?=$|[\s_-])", re.I)
_CLOSES_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDS = frozenset("ul ol dl table article section div body main".split())

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Share of the text that the main slot holds at least.
MAIN_SHARE = 0.5
#: Characters that the pages of a host must share of a text, all in all, before it counts as repeated; short ones recur by chance.
SHARED = 32
#: Elements that never hold the main slot.
NEVER_MAIN = frozenset("nav footer aside menu".split())
#: Begins the path segment of an element that is marked as furniture.
MARK = "!"


class Blocks(HTMLParser):
    """The blocks of text of a page: the path of the element, the text, and whether it only links.

    A heading is text of its own, also if it is a link.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, str, bool, str]] = []
        self.blocks: list[tuple[str, str, bool]] = []
        self.elements: dict[str, int] = {}
        self.words: list[str] = []
        self.links = True
        self.feed(html)
        self.close()
        self.cut()

    def path(self) -> str:
        return self.stack[-1][1] if self.stack else ""

    def cut(self) -> None:
        """End the current block of text."""
        if text := " ".join("".join(self.words).split()):
            self.blocks.append((self.path(), text, self.links))
        self.words, self.links = [], True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        unseen = bool(self.stack) and self.stack[-1][2]
        if unseen and self.stack[-1][0] == "head" and tag not in HEAD:  # its end tag may be left out
            self.stack.pop()
            unseen = False
        if tag in VOID:
            if tag in INLINE:
                self.words.append(" ")
            elif not unseen:
                self.cut()
            return
        if not unseen and tag not in INLINE | UNSEEN:
            self.cut()
        if closes := _CLOSES_ITSELF.get(tag):
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i][0] in closes:
                    del self.stack[i:]
                elif self.stack[i][0] in _HOLDS | UNSEEN:
                    break
        names = dict(attrs)
        marks = " ".join(names.get(k) or "" for k in ("class", "id", "role"))
        marked = tag in FURNITURE or tag == "header" and not any(t in ("article", "main") for t, *_ in self.stack) or tag not in ("html", "body", "main", "article") and bool(_MARKS.search(marks))
        hidden = tag in UNSEEN or "hidden" in names
        path = self.path()
        if tag not in LEAVES or marked and tag not in INLINE:
            classes = ".".join((names.get("class") or "").replace("/", "|").split())
            path = f"{path}/{MARK if marked else ''}{tag}.{classes}".rstrip(".")
            self.elements[path] = self.elements.get(path, 0) + 1
        _, _, above, role = self.stack[-1] if self.stack else ("", "", False, "")
        role = "heading" if tag in _HEADINGS else role or ("link" if tag == "a" else "")
        self.stack.append((tag, path, hidden or above, role))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and not (self.stack and self.stack[-1][2]):
            self.cut()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                break
            if tag in LEAVES and self.stack[i][0] in _HOLDS - LEAVES:
                break

    def handle_data(self, data: str) -> None:
        if not (self.stack and self.stack[-1][2]):
            self.words.append(data)
            if self.links and not (self.stack and self.stack[-1][3] == "link") and not data.isspace():
                self.links = False


def within(path: str, slot: str) -> bool:
    return path == slot or path.startswith(slot + "/")


def owner(path: str) -> str:
    """The innermost element on the path that is marked as furniture, or nothing."""
    at = path.rfind("/" + MARK)
    end = path.find("/", at + 1)
    return "" if at < 0 else path if end < 0 else path[:end]


def may_be_main(mark: str) -> bool:
    """Whether an article may stand in this element, as one marked by its class names alone."""
    return mark.rpartition("/" + MARK)[2].partition(".")[0] not in NEVER_MAIN


def text_key(path: str, text: str) -> int:
    return int.from_bytes(blake2b(f"{path}\n{text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def main_text(html: str | None, slot: str | None, template: list[int] | None) -> str:
    """The page's own blocks with an empty line between them.

    Texts of the template go, and so do furniture around the slot and elements
    outside it that hold links alone.  A page with nothing else keeps the
    texts that are not marked as furniture.
    """
    slot, template = slot or "", frozenset(template or ())
    blocks = Blocks(html or "").blocks
    shown = [b for b in blocks if not (mark := owner(b[0])) or within(slot, mark)]
    if not shown and (sizes := Counter(mark for path, text, links in blocks if not links and may_be_main(mark := owner(path)) for _ in text)):
        slot = max(sizes, key=sizes.get)  # a page of another layout than most of its host
        shown = [b for b in blocks if not (mark := owner(b[0])) or within(slot, mark)]
    varied = [b for b in shown if text_key(b[0], b[1]) not in template] if template else shown
    worded = {path for path, _, links in varied if not links}
    inside = [text for path, text, _ in varied if path in worded or slot and within(path, slot)]
    return "\n\n".join(inside or [text for _, text, _ in shown])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each page has each element, and each text in its element."""
    for batch in batches:
        rows = []
        for host, page, html in zip(*(batch[c].to_pylist() for c in ("host", "page", "html"))):
            found = Blocks(html or "")
            texts = Counter((path, text) for path, text, _ in found.blocks)
            rows += [(host, page, path, None, n, 0) for path, n in found.elements.items()]
            rows += [(host, page, path, text_key(path, text), n, n * len(text)) for (path, text), n in texts.items()]
        columns = list(zip(*rows)) or [[]] * 6
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()))], ["host", "page", "path", "text", "n", "size"])


def templates(pages: DataFrame) -> DataFrame:
    """host, slot (path of the element that holds most of what varies) and template (keys of the texts that don't)."""
    found = pages.select("host", "page", "html").mapInArrow(_occurrences, "host string, page long, path string, text long, n long, size long")
    # Equal occurrence vectors have equal sums of page and count.
    vectors = stored(found.groupBy("host", "path", "text").agg(F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.count("*").alias("pages"), F.sum("size").alias("size")), "vectors")
    elements, texts = vectors.where("text is null"), vectors.where("text is not null")
    most = elements.groupBy("host").agg(F.max("pages").alias("most"))
    shared = F.col("pages") > 1
    classes = elements.where(shared).select("host", "vector", "pages").distinct().join(most, "host").where(2 * F.col("pages") >= F.col("most"))
    fixed = texts.where(shared & (F.col("size") >= SHARED)).join(classes, ["host", "vector"], "left_semi")
    # Of n pages, a template holds at most (n - 1) / n of the text: two that share more are copies of one article.
    held = fixed.groupBy("host").agg(F.sum("size").alias("held")).join(texts.groupBy("host").agg(F.sum("size").alias("whole")), "host").join(most, "host")
    fixed = fixed.join(held.where(F.col("held") * F.col("most") <= F.col("whole") * (F.col("most") - 1)), "host", "left_semi").select("host", "text")
    template = fixed.groupBy("host").agg(F.collect_set("text").alias("template"))

    varied = texts.where(~shared).unionByName(texts.where(shared).join(fixed, ["host", "text"], "left_anti").select(texts.columns))
    places = varied.groupBy("host", "path").agg(F.sum("size").alias("size")).withColumn("owner", F.regexp_extract("path", f"^(.*/{MARK}[^/]*)", 1))
    places = places.where(~F.col("owner").rlike(f"/{MARK}({'|'.join(sorted(NEVER_MAIN))})([.][^/]*)?$"))
    # An article or main element without a mark outdoes longer texts in marked elements.
    places = places.withColumn("named", (F.col("owner") == "") & F.col("path").rlike("/(article|main)([./]|$)"))
    owners = places.groupBy("host", "owner").agg(F.sum("size").alias("whole"), F.bool_or("named").alias("named"))
    main = owners.groupBy("host").agg(F.max_by(F.struct("owner", "whole"), F.struct("named", "whole", "owner")).alias("main")).select("host", "main.*")
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.struct(i.alias("depth"), F.array_join(F.slice(parts, 1, i), "/").alias("path")))
    held = (places.join(main, ["host", "owner"]).select("host", "whole", "size", F.inline(above))
            .groupBy("host", "whole", "depth", "path").agg(F.sum("size").alias("size")).where(F.col("size") >= MAIN_SHARE * F.col("whole")))
    slots = held.groupBy("host").agg(F.max_by("path", F.struct("depth", "size", "path")).alias("slot"))
    return slots.join(template, "host", "full")


def extracted(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and text.

    Character references are decoded, and white space in a block is one space.
    Null html gives an empty text; pages without url are taken for one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", F.col("html").cast("string"), host.alias("host"), F.xxhash64("page_id", "url").alias("page"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(*row) for row in zip(*(batch[c].to_pylist() for c in ("html", "slot", "template")))]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})

    found = rows.join(templates(rows), "host", "left").select("page_id", "url", "html", "slot", "template")
    return found.mapInArrow(work, found.select("page_id", "url", F.col("html").alias("text")).schema)
