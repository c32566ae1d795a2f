"""Main text of web pages, with each site's template removed.

Every block element of a page is hashed with all it contains. Spark counts, per
host, on how many different pages each hash occurs; subtrees that recur across
a large share of them belong to the site's template and are deleted. Elements
that say what they are (menus, forms, adverts, comments) are left out by name.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from wirewatch.session import store_table

TEMPLATE_SHARE = 0.6  # of a host's different pages that a template subtree is on, at least
TEMPLATE_PAGES = 10  # and so many pages

BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never main text.
ASIDES = set("aside button dialog footer head iframe menu nav noscript object select svg template title".split())
# A class, id or role with one of these words marks menus, headers, footers, sidebars, notices, adverts, forms and comments.
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form login menu modal nav navbar navigation newsletter notice notices popup "
    "promo promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# With one of these it tells of a page's layout instead, as in "has-sidebar" or "content-sidebar-wrap".
LAYOUT_WORDS = set("disabled enabled has hide layout no with without wrap wrapper".split())
# Words that may stand beside "header".
NEUTRAL_WORDS = set("body box block container list site".split())
HEADER_WORDS = {"header", "masthead"}  # the head of an article holds its title

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea)\b[^>]*>.*?(?:</(?P=raw)\b[^>]*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>"']++|"[^"]*"|'[^']*')*+)>|</?[a-z!?][^>]*>""",
    re.I | re.S,
)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class _Element:
    __slots__ = ("tag", "aside", "barred", "wraps", "main", "parts", "digest")

    def __init__(self, tag: str, aside: bool = False, barred: bool = False, wraps: int = 0, main: bool = False):
        self.tag, self.aside, self.main = tag, aside, main
        self.barred = barred  # in an element that is never main text
        self.wraps = wraps  # forms and elements named as asides around it
        self.parts: list[str] = []
        self.digest = 0


def _named_aside(tag: str, attrs: str, in_main: bool) -> bool:
    if not attrs or tag in ("html", "body"):
        return False
    for label in _LABELS.finditer(attrs):
        for name in (label[1] or label[2] or label[3] or "").lower().split():
            words = {w for w in re.split(r"[^a-z]+", name) if w}
            if words & ASIDE_WORDS and not words & LAYOUT_WORDS or not in_main and words & HEADER_WORDS and words <= HEADER_WORDS | NEUTRAL_WORDS:
                return True
    return False


def _opened(top: _Element, tag: str, attrs: str, skip_forms: bool) -> _Element:
    """The element that a start tag opens inside ``top``."""
    barred = top.barred or tag in ASIDES or tag == "header" and not top.main
    own = tag == "form" and skip_forms or _named_aside(tag, attrs, top.main)
    starts_main = tag in ("article", "main")
    # Only its own name keeps an article out, as a form or a layout's name may be around a whole page.
    return _Element(tag, barred or own or top.aside and not starts_main, barred, top.wraps + own, top.main or starts_main)


def page_blocks(html: str) -> list[tuple[str, list[int]]]:
    """The text blocks of a page in order, each with the digests of the block elements around it.

    If the page has article or main elements, only their text counts, and of these
    only such as lie in the fewest forms and named asides: an article in a list of
    related ones is none of the page's own. A form that holds all text is no aside."""
    return _blocks(html, True) or _blocks(html, False)


def _blocks(html: str, skip_forms: bool) -> list[tuple[str, list[int]]]:
    blocks: list[tuple[str, _Element, list[_Element]]] = []
    root = _Element("")
    stack, run = [root], []

    def flush() -> None:
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            blocks.append((text, stack[-1], [e for e in stack if e.tag in BLOCKS]))
            stack[-1].parts.append(text)

    def close(count: int) -> None:
        flush()
        for _ in range(count):
            element = stack.pop()
            element.digest = xxhash.xxh64_intdigest("\0".join(element.parts), 7) >> 1
            if element.parts:
                stack[-1].parts.append(f"<{element.tag}>{element.digest}")

    def depth(tags: set[str] | tuple[str, ...]) -> int:
        return next((i for i, e in enumerate(reversed(stack), 1) if e.tag in tags), 0)

    def text(value: str) -> None:
        if value and not stack[-1].aside:
            run.append(unescape(value) if "&" in value else value)

    done = 0
    for token in _TOKEN.finditer(html):
        text(html[done : token.start()])
        done = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in VOID:
            if tag == "hr":
                flush()
            elif tag == "br":
                text(" ")
        elif token["end"]:
            found = depth((tag,))
            if found and tag in BLOCKS | ASIDES:
                close(found)
            elif found and not any(e.tag in BLOCKS for e in stack[len(stack) - found :]):
                del stack[len(stack) - found :]
        else:
            top = stack[-1]
            if tag in BLOCKS:
                flush()
                same = {"li": ("li", "ul", "ol"), "tr": ("tr", "table"), "td": ("td", "th", "tr"), "th": ("td", "th", "tr"), "dt": ("dt", "dd", "dl"), "dd": ("dt", "dd", "dl")}.get(tag)
                open_one = depth(same) if same else 0
                if open_one and stack[-open_one].tag in (tag, "td", "th", "dt", "dd"):
                    close(open_one)
                open_p = depth(("p",))
                if open_p and not any(e.tag in BLOCKS for e in stack[len(stack) - open_p + 1 :]):
                    close(open_p)
                top = stack[-1]
            if not token["attrs"].endswith("/") or tag in BLOCKS:
                stack.append(_opened(top, tag, token["attrs"], skip_forms))
    text(html[done:])
    close(len(stack) - 1)
    flush()
    fewest = min((e.wraps for _, e, _ in blocks if e.main), default=None)
    return [(t, [e.digest for e in around]) for t, own, around in blocks if fewest is None or own.main and own.wraps == fewest]


def _subtrees():
    """Column function: a digest of the page's text and the digests of its block elements."""
    result = StructType([StructField("page", LongType()), StructField("parts", ArrayType(LongType()))])

    def compute(pages: pa.Array) -> pa.Array:
        rows = []
        for html in pages:
            blocks = page_blocks(html.as_py() or "")
            rows.append({"page": xxhash.xxh64_intdigest("\0".join(t for t, _ in blocks)) >> 1, "parts": list({d for _, around in blocks for d in around})})
        return pa.array(rows, pa.struct({"page": pa.int64(), "parts": pa.list_(pa.int64())}))

    compute.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, result)


def _main_text():
    """Column function of (html, template digests): the text blocks outside the template."""

    def compute(pages: pa.Array, templates: pa.Array) -> pa.Array:
        texts = []
        for html, template in zip(pages, templates):
            gone = set(template.as_py() or ())
            texts.append("\n\n".join(t for t, around in page_blocks(html.as_py() or "") if gone.isdisjoint(around)))
        return pa.array(texts, pa.string())

    compute.__annotations__ = {"pages": pa.Array, "templates": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, StringType())


def site_templates(pages: DataFrame, share: float = TEMPLATE_SHARE, least: int = TEMPLATE_PAGES) -> DataFrame:
    """Per host the digests of the subtrees on at least ``share`` of its different pages.

    Copies of a page count once, so an article that is stored often is no
    template. A host has at most 1 / share times as many of these as a page has elements."""
    seen = store_table(pages.select("host", _subtrees()("html").alias("s")).select("host", "s.page", "s.parts").where(F.size("parts") > 0), "subtrees")
    sizes = seen.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= least)
    counts = seen.select("host", "page", F.explode("parts").alias("part")).distinct().groupBy("host", "part").agg(F.count(F.lit(1)).alias("n"))
    common = counts.where(F.col("n") >= least).join(sizes, "host").where(F.col("n") >= share * F.col("pages"))
    return common.groupBy("host").agg(F.collect_list("part").alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Returns page_id, url, text (blocks joined by an empty line) and n_chars for every page.

    A NULL or empty page has an empty text. Pages without a host share one template."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    templates = store_table(site_templates(rows), "templates")
    return rows.join(templates, "host", "left").select("page_id", "url", _main_text()("html", "template").alias("text")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of all stored pages."""
    return extract_main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
