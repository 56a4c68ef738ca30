"""Main text of web pages by belief propagation on the page's element tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import table
from ledgerline.llm.labelled_pages import labelled_pages

MARKUP = re.compile(
    r"""<(?:!--.*?(?:--!?>|\Z)|!\[CDATA\[.*?(?:\]\]>|\Z)|[!?/][^a-zA-Z>][^>]*(?:>|\Z)|!?>"""
    r"""|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)|![^>]*(?:>|\Z))""", re.S
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile(r"[a-z]{2,}")
# Elements whose content is not text of the page, and those that hold nothing.
HIDDEN = frozenset("script style noscript template iframe textarea title svg math object canvas audio video xmp".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# These may end at once with a slash, unless it belongs to a value without quotes.
CLOSABLE = frozenset(("svg", "math"))
SLASH_IN_VALUE = re.compile(r"""=\s*[^\s"']+/\Z""")
# Elements that run within a line of text; all others start a block of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rb rp rt ruby s samp small span"
    " strike strong sub sup time tt u var".split()
)
# An opening element ends these open ones, up to the nearest element of the second set.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}


@dataclass
class Page:
    """The tree of a page: elements and blocks of text, each after its parent."""

    parents: list[int] = field(default_factory=lambda: [-1])
    kinds: list[tuple] = field(default_factory=lambda: [("root",)])
    attributes: list[str] = field(default_factory=lambda: [""])
    texts: dict[int, str] = field(default_factory=dict)

    def add(self, parent: int, kind: tuple, attributes: str = "") -> int:
        self.parents.append(parent)
        self.kinds.append(kind)
        self.attributes.append(attributes)
        return len(self.parents) - 1


def size_class(n: int) -> int:
    return min(n, 1 << 12).bit_length() // 2


def parse_page(html: str) -> Page:
    """Read any markup, however broken: missing end tags are supplied, stray ones ignored."""
    page, open_, run, linked, in_link, at = Page(), [("root", 0)], [], 0, False, 0

    def close_block() -> None:
        nonlocal run, linked
        if run:
            whole = "".join(run)
            text = " ".join((unescape(whole) if "&" in whole else whole).split())
            if text:
                share = 2 if linked * 2 > len(whole) else int(linked > 0)
                page.texts[page.add(open_[-1][1], ("text", size_class(text.count(" ") + 1), share))] = text
            run, linked = [], 0

    while at < len(html):
        tag = MARKUP.search(html, at)
        text = html[at: tag.start() if tag else len(html)]
        if text:
            run.append(text)
            linked += len(text) if in_link else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in INLINE:
            in_link = (name == "a" and not tag[1]) or (in_link and name != "a")
        elif name in EMPTY:
            if name in ("br", "wbr"):
                run.append(" " if name == "br" else "")
            elif name == "hr":
                close_block()
        elif tag[1]:
            close_block()
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth][0] == name:
                    del open_[depth:]
                    break
        elif name in CLOSABLE and tag[3].endswith("/") and not SLASH_IN_VALUE.search(tag[3]):
            continue
        elif name in HIDDEN:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(html, at)
            at = html.find(">", end.end()) + 1 or len(html) if end else len(html)
        else:
            close_block()
            in_link = False
            if open_[-1][0] == "p":
                open_.pop()
            ended, limit = ENDS.get(name, ((), ()))
            for depth in range(len(open_) - 1, 0, -1) if ended else ():
                if open_[depth][0] in limit:
                    break
                if open_[depth][0] in ended:
                    del open_[depth:]
            names = " ".join(x for m in NAMES.findall(tag[3]) for x in m) if "=" in tag[3] else ""
            open_.append((name, page.add(open_[-1][1], (name, *sorted(set(NAME_PART.findall(names.lower())))), tag[3])))
    close_block()
    return page


@dataclass
class MainTextModel:
    """Odds that a node is main text, from its kind, and potentials between a node and its parent."""

    evidence: dict[object, float]
    step: tuple[tuple[float, float], tuple[float, float]]
    known: dict[tuple, float] = field(default_factory=dict)

    def odds(self, kind: tuple) -> float:
        if kind not in self.known:
            parts = [kind] if kind[0] == "text" else [("tag", kind[0]), *kind[1:]]
            found = 1.0
            for part in parts:
                found *= self.evidence.get(part, 1.0)
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[kind] = min(max(found, 1e-6), 1e6)
        return self.known[kind]

    def marginals(self, page: Page) -> list[float]:
        """Probability of each node being main text: one sweep of messages up the tree, one down."""
        (stay_out, enter), (leave, stay_in) = self.step
        parents = page.parents
        belief = [self.odds(k) for k in page.kinds]
        belief[0] = 1e-6  # the page as a whole is never main text
        message = [1.0] * len(belief)
        for i in range(len(belief) - 1, 0, -1):
            b = belief[i]
            message[i] = m = (leave + stay_in * b) / (stay_out + enter * b)
            p = parents[i]
            belief[p] = min(max(belief[p] * m, 1e-200), 1e200)
        for i in range(1, len(belief)):
            above = belief[parents[i]] / message[i]
            b = belief[i] * (enter + stay_in * above) / (stay_out + leave * above)
            belief[i] = min(max(b, 1e-200), 1e200)
        return [b / (1 + b) for b in belief]


def train_main_text(pages: Iterable[str]) -> MainTextModel:
    """Count kinds of nodes and parent-child pairs on labelled pages (see ``labelled_pages``)."""
    kinds: tuple[Counter, Counter] = (Counter(), Counter())
    steps, totals = [[1.0, 1.0], [1.0, 1.0]], [0, 0]
    for html in pages:
        page = parse_page(html)
        labels = [0] * len(page.parents)
        for i in range(1, len(labels)):
            inside = labels[page.parents[i]] or "data-main" in page.attributes[i]
            labels[i] = int(inside and "data-aside" not in page.attributes[i])
            steps[labels[page.parents[i]]][labels[i]] += 1
            totals[labels[i]] += 1
            kind = page.kinds[i]
            kinds[labels[i]].update([kind] if kind[0] == "text" else [("tag", kind[0]), *kind[1:]])
    smooth = 0.5
    evidence = {
        k: (kinds[1][k] + smooth) / (totals[1] + smooth) * (totals[0] + smooth) / (kinds[0][k] + smooth)
        for k in kinds[0].keys() | kinds[1].keys()
    }
    return MainTextModel(evidence, tuple(tuple(x / sum(row) for x in row) for row in steps))


def main_text(model: MainTextModel, html: str) -> str:
    """The blocks of main text in page order, one per line."""
    page = parse_page(html)
    sure = model.marginals(page)
    return "\n".join(text for i, text in page.texts.items() if sure[i] >= 0.5)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page (id, html): id and text.

    A null or empty page, or one without main text, gives an empty text. Nothing is cut:
    pages of any length are read whole.
    """
    trained = train_main_text(labelled_pages())
    evidence, step = trained.evidence, trained.step

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = MainTextModel(evidence, step)
        for batch in batches:
            texts = [main_text(model, h.as_py() or "") for h in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    kind = pages.schema["id"].dataType.simpleString()
    return pages.select("id", "html").mapInArrow(extract, f"id {kind}, text string")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page, with its length in code points."""
    pages = table(spark, data_dir, "pages").select(F.struct("page_id", "url").alias("id"), "html")
    return extract_main_text(pages).select("id.page_id", "id.url", "text", F.length("text").cast("long").alias("n_chars"))
