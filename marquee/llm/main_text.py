"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element leaves a line and everything
that is plainly not text (menus, adverts, forms, scripts and so on) leaves a
gap of empty lines.  Text lengths are summed over a sliding window of lines.
Where the sums leave zero a surge begins, where they fall back to zero it
dives; stretches that hold a window of enough text are the main text, and all
their lines are kept.  Elements named as main text only set their lines apart
from those around them; text outside them is judged by its lengths too.

Names are hints.  Where an element that looks like a menu or a form spans most
of the page and nothing outside it is long enough, the text is looked for inside
it.  Lists of links and copyright lines are gaps whatever they are called.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines in a window; a removed element leaves as many empty lines.
WINDOW = 3
#: Characters that a window must hold for its stretch to count as main text.
LEAST_TEXT = 80

#: Lines of links in a row that make a menu, and the share of such a line's characters within links.
MENU_LINES, LINKED = 3, 0.7
#: Times that an element is opened that wrongly looked like one beside the main text.
MOST_WRAPPERS = 8

#: Elements whose content is raw or never shown.
HIDDEN = "script style noscript template svg math iframe object canvas audio video textarea title head"
#: Elements beside the main text.
ASIDE = "nav header footer aside form menu dialog button select"
#: Elements that start a new line.
BLOCK = (
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html "
    "li main ol p pre section summary table tbody td tfoot th thead tr ul"
)
#: Words in a class, id or role that mark an element beside the main text.
ASIDE_NAMES = (
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related respond "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
)
#: Elements, and words in the class or id of any other, that hold the main text.
MAIN = "article main"
MAIN_NAMES = "article content entry main post story"

_HIDDEN, _ASIDE, _BLOCK, _MAIN = (frozenset(x.split()) for x in (HIDDEN, ASIDE, BLOCK, MAIN))
_ASIDE_NAMES, _MAIN_NAMES = frozenset(ASIDE_NAMES.split()), frozenset(MAIN_NAMES.split())
_ASIDE_ENDS = tuple(name for name in ASIDE_NAMES.split() if len(name) > 3)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An unclosed tag ends where the next begins, so no part of a page is read again and again.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|(?=<)|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S
)
_OWNER = re.compile(r"(?:©|\(c\)|copyright\b)", re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _role(name: str, attributes: str) -> str:
    """``aside`` for an element beside the main text, ``main`` for one that holds it, else nothing."""
    if name in _ASIDE:
        return "aside"
    if name in ("html", "body") or name in _VOID:
        return ""
    parts = {part.lower() for values in _NAMED.findall(attributes) for part in _PARTS.findall(" ".join(values))}
    if any(part in _ASIDE_NAMES or part.endswith(_ASIDE_ENDS) for part in parts):
        return "aside"
    return "main" if name in _MAIN or parts & _MAIN_NAMES else ""


class _Lines:
    """Collects text into lines; removed elements leave empty ones."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.marked: list[bool] = []
        self.linked: list[bool] = []
        self.pieces: list[str] = []
        self.in_links = 0
        #: Characters in each removed element outside links, its start and its end.
        self.removed: list[tuple[int, int, int]] = []

    def add(self, text: str, in_link: bool) -> None:
        self.pieces.append(text)
        self.in_links += in_link * len(text.strip())

    def end(self, marked: bool, gap: bool = False) -> None:
        """End the line; ``marked`` tells whether an element that holds the main text is open."""
        lines = [line] if (line := " ".join("".join(self.pieces).split())) else []
        self.linked += [self.in_links >= LINKED * len(line)] * len(lines)
        if gap:
            lines += [""] * WINDOW
            self.linked += [False] * WINDOW
        self.lines += lines
        self.marked += [marked] * len(lines)
        self.pieces.clear()
        self.in_links = 0

    def parted(self) -> list[str]:
        """The lines, with gaps for menus and copyright lines, and around marked lines.

        Marks count only if their lines hold enough text to be the main text.
        """
        sizes = [len(line) for line, marked in zip(self.lines, self.marked) if marked]
        trusted = max((sum(sizes[i : i + WINDOW]) for i in range(len(sizes))), default=0) >= LEAST_TEXT
        parted: list[str] = []
        i = 0
        while i < len(self.lines):
            marked = trusted and self.marked[i]
            if trusted and i and self.marked[i] != self.marked[i - 1]:
                parted.extend([""] * WINDOW)
            menu = i
            while not marked and menu < len(self.lines) and self.linked[menu] and not (trusted and self.marked[menu]):
                menu += 1
            if menu - i >= MENU_LINES:
                parted.extend([""] * WINDOW)
                i = menu
                continue
            # A run of links that is too short for a menu is kept whole.
            for line in self.lines[i : max(menu, i + 1)]:
                parted.extend([""] * WINDOW if not marked and len(line) < 2 * LEAST_TEXT and _OWNER.match(line) else [line])
            i = max(menu, i + 1)
        return parted


def _read(page: str, wrappers: set[int]) -> _Lines:
    """Collect the page's lines; elements that start at ``wrappers`` are never beside the main text.

    Elements removed within one that holds the main text leave no gap.
    """
    found = _Lines()
    removed, main = ["", 0, 0, 0], ["", 0]  # name of the open element, and how often that name is open in it
    at, link, endless = 0, False, set()
    for tag in _TAG.finditer(page):
        if tag.start() < at:
            continue
        if removed[1]:
            removed[3] += 0 if link else len(page[at : tag.start()].strip())
        else:
            found.add(html.unescape(page[at : tag.start()]), link)
        at = tag.end()
        name, closing = (tag[2] or "").lower(), bool(tag[1])
        if not name:
            continue
        if name == "a":
            link = not closing
        if name in _HIDDEN and not closing:
            stop = None if name in endless else re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            if not stop:
                endless.add(name)
            at = stop.end() if stop else at if name in ("head", "title") else len(page)
            continue
        role = "" if closing else _role(name, tag[3])
        if removed[1]:
            if role == "main" and name in _MAIN and not main[1]:
                removed[1] = 0  # an element that was never closed ends where the main text begins
            else:
                if name == removed[0]:
                    removed[1] += -1 if closing else 1
                    if not removed[1]:
                        found.removed.append((removed[3], removed[2], at))
                continue
        elif role == "aside" and tag.start() not in wrappers:
            found.end(bool(main[1]), gap=not main[1])
            removed = [name, 1, tag.start(), 0]
            continue
        if name == "br":
            found.pieces.append(" ")
        elif name in _BLOCK:
            found.end(bool(main[1]))
        if main[1] and name == main[0]:
            main[1] += -1 if closing else 1
            if not main[1]:
                found.end(True)
        elif role == "main" and not main[1]:
            found.end(False)
            main = [name, 1]
    if removed[1]:
        found.removed.append((removed[3] + len(page[at:].strip()), removed[2], len(page)))
    else:
        found.add(html.unescape(page[at:]), link)
    found.end(bool(main[1]))
    return found


def _stretches(lines: list[str]) -> list[tuple[int, list[str]]]:
    """The lines between each surge and dive, with the most text that a window in them holds."""
    lengths = [0] * (WINDOW - 1) + [len(line) for line in lines] + [0] * WINDOW
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lines) + WINDOW)]
    found: list[tuple[int, list[str]]] = []
    surge = None
    for i, total in enumerate(sums):
        if total and surge is None:
            surge = i
        elif not total and surge is not None:
            found.append((max(sums[surge:i]), [line for line in lines[max(0, surge - WINDOW + 1) : i] if line]))
            surge = None
    return found


def main_text(page: str | None) -> str:
    """The text between surges and dives of the page's line lengths; empty if the page has none."""
    page, wrappers = page or "", set()
    for _ in range(MOST_WRAPPERS):
        found = _read(page, wrappers)
        stretches = _stretches(found.parted())
        most = max((size for size, _ in stretches), default=0)
        text, start, end = max(found.removed, default=(0, 0, 0))
        if most >= LEAST_TEXT or text < LEAST_TEXT or 2 * (end - start) < len(page):
            break
        wrappers.add(start)
    return " ".join(line for size, stretch in stretches if size >= min(LEAST_TEXT, most) for line in stretch)


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Main text of every whole page: id, url, ``text`` and ``n_chars``, its code points.

    Blocks are joined by single spaces in page order, character references are
    decoded and white space within a block becomes one space.  Null, empty and
    textless pages have an empty text.  Pages of any length count whole, rows that
    repeat an id are read each, and an empty table gives no rows.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            counts = pa.array([len(text) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), counts], ["id", "url", "text", "n_chars"]
            )

    chosen = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html")
    )
    found = chosen.mapInArrow(
        extracted, f"id {chosen.schema['id'].dataType.simpleString()}, url string, text string, n_chars bigint"
    )
    return found.withColumnsRenamed({"id": id_col, "url": url_col})
