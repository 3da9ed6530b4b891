"""Main text of web pages, by deducing the template that a site's pages share.

Pages of one host come from a few templates. What belongs to a template, be it an element or a
line of text, occurs the same number of times, page by page, as the template's other parts:
they share one occurrence vector. Elements are told apart by their path, which names all open
elements with their class. A vector that elements have on enough different pages is a valid
equivalence class, however few of the host's pages that is. Text with the vector of such a
class is constant text of the template and left out, inside an article too; so is text whose
tags say that it is a menu, an advert and the like. What remains is the page's own text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velofleet.llm.tables import materialise, read

# Elements that share a vector are a template if they are on this many different pages.
TEMPLATE_PAGES = 3
# Elements nested deeper than this keep the path of their parent.
DEEPEST = 200

# Elements that never hold main text, and elements that hold nothing else.
FURNITURE_TAGS = frozenset(
    "head nav header footer aside form button dialog menu iframe".split()
)
MAIN_TAGS = frozenset("article main".split())

# Words in a class, id or role that mark furniture.
FURNITURE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer header masthead menu modal nav
    navbar navigation newsletter notice notices pager pagination popup promo promotion related
    replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget widgets""".split()
)

# Elements that hold the whole page.
_PAGE_TAGS = frozenset(["html", "body"])

# Elements that structure a page, elements that only separate words, and those without content.
_PATH_TAGS = FURNITURE_TAGS | MAIN_TAGS | frozenset("html body div section ul ol dl table".split())
_BREAK_TAGS = frozenset(
    """address blockquote br caption dd details dt fieldset figure h1 h2 h3 h4 h5 h6 hr legend li
    p pre summary tbody td tfoot th thead tr option""".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = _PATH_TAGS | _BREAK_TAGS

# Open elements that a start tag ends, and the elements around them where the search stops.
_LISTS, _TABLE = frozenset("ul ol menu".split()), frozenset(["table"])
_ENDS = {tag: (frozenset("p"), _BLOCK_TAGS - {"p"}) for tag in _BLOCK_TAGS} | {
    "body": (frozenset(["head"]), frozenset()),
    "li": (frozenset(["li"]), _LISTS),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "td": (frozenset(["td", "th"]), _TABLE | {"tr"}),
    "th": (frozenset(["td", "th"]), _TABLE | {"tr"}),
    "tr": (frozenset(["tr"]), _TABLE),
    "tbody": (frozenset(["thead", "tbody"]), _TABLE),
    "tfoot": (frozenset(["thead", "tbody"]), _TABLE),
}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HEADING = re.compile(r"/h[1-6](?![^./])")
_PROSE = re.compile(r"/(?:p|h[1-6])(?![^./])")


def _cut(path: list[tuple[str, str]], tags: frozenset[str], stops: frozenset[str]) -> None:
    """End the innermost open element of ``tags``, unless one of ``stops`` is inside it."""
    for i in range(len(path) - 1, 0, -1):
        if path[i][0] in tags:
            del path[i:]
            return
        if path[i][0] in stops:
            return


def page_slots(page: str) -> Iterator[tuple[str, str, int]]:
    """Path, raw text and line number of every run of text of a page, in page order.

    A path lists the open elements, each with the words of its class, id and role. Every
    element that starts gives its path with an empty text. Runs start with a space where an
    element boundary separates words; a new line begins there.
    """
    path: list[tuple[str, str]] = [("", "")]
    at, gap, line = 0, "", 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            yield path[-1][1], gap + page[at : found.start()], line
            gap = ""
        at = found.end()
        tag = (found[3] or "").lower()
        if tag in _BLOCK_TAGS or found[1]:
            gap = " "
            line += 1
        if not tag or tag in _VOID_TAGS:
            continue
        if found[2]:
            inner = tag not in _PATH_TAGS
            _cut(path, frozenset([tag]), _ENDS.get(tag, ("", _BLOCK_TAGS))[1] if inner else frozenset())
            continue
        if tag in _ENDS:
            _cut(path, *_ENDS[tag])
        names = _NAMES.findall(found[4]) if found[4] else ()
        marks = sorted({w.lower() for n in names for w in _WORDS.findall("".join(n))})
        step = f"{path[-1][1]}/{'.'.join([tag, *marks])}" if len(path) <= DEEPEST else path[-1][1]
        yield step, "", line
        if not found[4].endswith("/"):
            path.append((tag, step))
    if at < len(page):
        yield path[-1][1], gap + page[at:], line


def _part(path: str, text: str) -> int:
    """Id of an element, or of a line of text with its place, as a part of a template."""
    return xxhash.xxh64_intdigest(f"{path}\0{' '.join(text.split())}") - (1 << 63)


def _line_parts(slots: list[tuple[str, str, int]]) -> dict[int, int]:
    """The part that every line with text is. Inline elements do not divide a line."""
    lines: dict[int, tuple[str, list[str]]] = {}
    for path, text, line in slots:
        if line in lines:
            lines[line][1].append(text)
        elif text and not text.isspace():
            lines[line] = path, [text]
    return {line: _part(path, "".join(texts)) for line, (path, texts) in lines.items()}


def _steps(path: str) -> list[list[str]]:
    return [step.split(".") for step in path.split("/")[1:]]


def is_furniture(path: str, around: str = "") -> bool:
    """Whether a path says by itself that its text is not the page's own.

    ``around`` is a path that holds more than furniture: marks on its elements don't count, nor
    does a form among them. Marks on the whole page never do.
    """
    shared = len(_steps(around)) if f"{path}/".startswith(f"{around}/") else 0
    return any(
        step[0] in FURNITURE_TAGS and not (step[0] == "form" and i < shared)
        or i >= shared and step[0] not in _PAGE_TAGS and not FURNITURE_WORDS.isdisjoint(step[1:])
        for i, step in enumerate(_steps(path))
    )


def is_main(path: str) -> bool:
    return any(step[0] in MAIN_TAGS for step in _steps(path))


def _longest(slots: list[tuple[str, str, int]], tags: frozenset[str]) -> str:
    """Path of the element of ``tags`` that holds the most text; empty if there is none."""
    sizes: Counter[str] = Counter()
    for path, text, _ in slots:
        steps = path.split("/") if text else ()
        for i, step in enumerate(steps):
            if step.split(".")[0] in tags:
                sizes["/".join(steps[: i + 1])] += len(text)
    return max(sizes, key=sizes.get, default="")


def _kept(slots: list[tuple[str, str, int]], constant: set[int], around: str) -> tuple[str, str]:
    """Text outside furniture and template: that of the whole page, and that of its articles."""
    kinds: dict[str, tuple[bool, bool]] = {}
    for path, text, _ in slots:
        if text and path not in kinds:
            kinds[path] = is_furniture(path, around), is_main(path)
    parts = _line_parts(slots)
    dropped = {line for line, part in parts.items() if part in constant} if constant else set()
    if dropped:
        # A heading that articles share belongs to them if text of their own follows it.
        places = {line: path for path, text, line in reversed(slots) if text and line in parts}
        follows = False
        for line in sorted(places, reverse=True):
            furniture, inside = kinds[places[line]]
            if follows and inside and _HEADING.search(places[line]):
                dropped.discard(line)
            follows = not furniture and line not in dropped
    own, main = [], []
    for path, text, line in slots:
        if not text:
            continue
        furniture, inside = kinds[path]
        if furniture or line in dropped:
            text = " "
        own.append(text)
        if inside or furniture:
            main.append(text)
    return "".join(own), "".join(main)


def main_text(page: str, constant: set[int]) -> str:
    """Main text of a page whose host's templates have the texts ``constant``.

    If the page has an article, that is its text; otherwise every slot that is not furniture
    is. Constant text is left out of both, unless that leaves nothing: a page is not its own
    template. White space counts as one space.

    Marks like "sidebar" may stand on an element around the article and describe the layout. If
    they leave no article, those around the longest one don't count, provided that it is longer
    than what is left of the page without it. So it is with a form around paragraphs.
    """
    slots = list(page_slots(page))
    for known in (constant, set()) if constant else (constant,):
        own, main = _kept(slots, known, "")
        if main and not main.isspace():
            break
        article = _longest(slots, MAIN_TAGS)
        written = [slot for slot in slots if _PROSE.search(slot[0])]
        around = article.rpartition("/")[0] if article else _longest(written, frozenset(["form"]))
        if around:
            wider, inside = _kept(slots, known, around)
            main = inside if article else wider
            if len(main.split()) <= len(own.split()):
                main = own
        else:
            main = own
        if not main.isspace():
            break
    return " ".join(html.unescape(main).split())


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often every element and every line of text occurs on each page."""
    for batch in batches:
        rows: tuple[list, ...] = ([], [], [], [], [])
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            page = page or ""
            slots = list(page_slots(page))
            parts = Counter((_part(path, ""), False) for path, text, _ in slots if not text)
            parts.update((part, True) for part in _line_parts(slots).values())
            page_key = xxhash.xxh64_intdigest(page) - (1 << 63)
            for (part, is_text), n in parts.items():
                for column, value in zip(rows, (host, page_key, part, is_text, n)):
                    column.append(value)
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(rows, kinds)],
            names=["host", "page", "part", "is_text", "n"],
        )


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``constant``: ids of the texts that belong to the host's templates.

    ``pages`` has ``host`` and ``html``. Copies of a page count once. Occurrence vectors are
    never gathered: a vector is an order-free fingerprint, summed up map-side, so one host may
    hold most of the pages.
    """
    found = pages.mapInArrow(
        _occurrences, "host string, page long, part long, is_text boolean, n long"
    )
    parts = materialise(
        found.distinct()
        .groupBy("host", "part", "is_text")
        .agg(F.expr("bit_xor(xxhash64(page, n))").alias("vector"), F.count("*").alias("n_pages"))
        .where(F.col("n_pages") >= TEMPLATE_PAGES)
        .select("host", "part", "is_text", "vector"),
        "page-parts",
    )
    templates = parts.where(~F.col("is_text")).select("host", "vector").distinct()
    constant = parts.where("is_text").join(templates, ["host", "vector"], "left_semi")
    return constant.groupBy("host").agg(F.collect_set("part").alias("constant"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, added or replaced.

    Pages are grouped by the host in ``url``; a NULL or odd url counts as one more host. NULL
    and empty pages have an empty text. Repeated rows are extracted alike.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    templates = materialise(
        deduce_templates(pages.select(host.alias("host"), "html")), "templates"
    ).select(F.col("host").alias("__host"), F.col("constant").alias("__constant"))

    @F.arrow_udf("string")
    def extract(column: pa.Array, constant: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(p.as_py() or "", set(c.as_py() or ())) for p, c in zip(column, constant)],
            pa.string(),
        )

    kept = [c for c in pages.columns if c != "text"]
    return pages.join(templates, host == F.col("__host"), "left").select(
        *kept, extract("html", "__constant").alias("text")
    )


def page_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    found = extract_pages(read(spark, root, "pages"))
    return found.select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )
