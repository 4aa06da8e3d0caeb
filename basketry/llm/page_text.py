"""Main text of web pages, found with the template that pages of a host share.

Pages of one host come from one template. Its tokens, tags in their place and
fixed texts, occur equally often on the same pages, so tokens with equal
occurrence vectors form classes. A class of several tokens, tags among them, on
most of a host's pages belongs to the template. Its tags nest the page into
slots; its texts are the same on every page and go. What stands in the slots
is the article, apart from those that hold menus, notices, adverts and the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.operators.lookups import looked_up

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)(?:>|\Z)|<[/!?][^>]*(?:>|\Z)|[^<]+|<""", re.S
)
#: Elements whose content is text for the machine.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "object", "svg", "math", "canvas"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that start where another of their kind would have to end.
ENDS_ITSELF = {"p", "li", "tr", "td", "th", "dt", "dd", "option"}
#: Elements of navigation, notices and forms.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "head", "menu"}
#: Words in class names, ids and roles of what isn't the article, and words that say nothing about it.
ASIDE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies disqus footer menu "
    "modal nav navigation newsletter notice notices popup promo related replies reply respond search share sharing sidebar social sponsored "
    "subscribe toolbar widget".split()
)
LAYOUT_WORDS = set(
    "area articles bar block bottom box button buttons col column consent container form global hidden icons inner item items left link links "
    "list outer page panel posts primary region right row secondary section sections signup site slot the thread top unit wrap wrapper".split()
)
NAMES = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[^\W\d_]+")
HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)


#: Arrow types of host, page, blocks and tokens.
KINDS = [
    pa.string(), pa.int64(), pa.list_(pa.struct([("token", pa.int64()), ("text", pa.string())])),
    pa.list_(pa.struct([("token", pa.int64()), ("times", pa.int32()), ("fixed", pa.bool_())])),
]


class Block(NamedTuple):
    token: int
    text: str
    aside: bool
    article: bool


@lru_cache(10_000)
def named_aside(attributes: str) -> bool:
    """Whether a class name, id or role says that an element isn't the article.

    All words of the name must do so or say nothing: ``share-buttons`` does,
    ``share-price`` doesn't.
    """
    for found in NAMES.finditer(attributes):
        for name in "".join(filter(None, found.groups())).split():
            words = {word.lower() for word in WORD.findall(name)}
            if words & ASIDE_WORDS and words <= ASIDE_WORDS | LAYOUT_WORDS:
                return True
    return False


def token(*parts: str | int) -> int:
    """A signed 64-bit hash."""
    value = xxhash.xxh64_intdigest("\n".join(map(str, parts)))
    return value - 2**64 if value >= 2**63 else value


def parse(source: str) -> tuple[list[Block], list[int]]:
    """Text blocks of a page in order, and its tags, each with the place it stands in.

    References are decoded and white space inside a block becomes one space.
    """
    blocks: list[Block] = []
    tags: list[int] = []
    parts: list[str] = []
    # Open elements: name, place, whether inside something that isn't the article, whether inside article or main.
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
    raw = ""

    def flush() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                _, place, aside, article = stack[-1]
                blocks.append(Block(token(place, text), text, aside, article))

    for found in TOKEN.finditer(source):
        closing, name, rest = found.groups()
        if name is None:
            if not raw and (found[0][0] != "<" or found[0] == "<"):
                parts.append(found[0])
            continue
        name = name.lower()
        if raw:
            if closing and name == raw:
                raw = ""
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        flush()
        if closing:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if at:
                del stack[at:]
            continue
        if name in RAW:
            raw = "" if rest.endswith("/") else name
            continue
        if name in ENDS_ITSELF and stack[-1][0] == name:
            stack.pop()
        _, place, aside, article = stack[-1]
        names = "".join("".join(filter(None, n)) for n in NAMES.findall(rest)) if rest else ""
        place = token(place, name, names)
        tags.append(place)
        if name in VOID:
            continue
        aside = aside or name in ASIDE or (name == "header" and not article)
        if rest and not aside and name not in ("html", "body", "main"):
            aside = named_aside(rest) or bool(HIDDEN.search(rest))
        stack.append((name, place, aside, article or name in ("article", "main")))
    flush()
    return blocks, tags


def host(url: str | None) -> str:
    return re.sub(r"^[a-z]+://|[/?#].*$", "", (url or "").strip().lower(), flags=re.S).removeprefix("www.")


def parsed(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by what the page holds: host, page (a hash of it), blocks outside menus and the like, and tokens.

    If the page has an article or main element with text, only its blocks count.
    Tokens are the tags and blocks, how often each occurs and whether it is text.
    """
    source, address = pages.columns.index("html"), pages.columns.index("url")
    added = "host string, page long, blocks array<struct<token:long,text:string>>, tokens array<struct<token:long,times:int,fixed:boolean>>"
    schema = tables.extended(pages.drop("html"), added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                rows = []
                for url, text in zip(batch.column(address).to_pylist(), batch.column(source).to_pylist()):
                    blocks, tags = parse(text or "")
                    blocks = [b for b in blocks if not b.aside]
                    if any(b.article for b in blocks):
                        blocks = [b for b in blocks if b.article]
                    texts, tags = Counter(b.token for b in blocks), Counter(tags)
                    tokens = [(t, n, False) for t, n in tags.items()] + [(t, n, True) for t, n in texts.items()]
                    rows.append((host(url), token(text or ""), [(b.token, b.text) for b in blocks], tokens))
                kept = batch.drop_columns(["html"]).columns
                values = [pa.array(c, kind) for c, kind in zip(zip(*rows), KINDS)]
                yield pa.RecordBatch.from_arrays([*kept, *values], names=schema.names)

    return pages.mapInArrow(run, schema)


def template_texts(pages: DataFrame, least_tokens: int = 3, least_pages: int = 5) -> DataFrame:
    """Per host, the tokens of texts that belong to its template: host and fixed.

    Tokens of one class are on the same pages equally often; the sums of two
    hashes over (page, times) stand for the vector, so partial results of a very
    large host combine before they are shuffled. A class is part of the template
    if it has ``least_tokens`` tokens, tags among them, on more than half of the
    host's pages, and the host has ``least_pages``. So a host has no more such
    tokens than two of its pages hold on average.
    """
    each = pages.select("host", "page", F.inline("tokens"))
    lanes = [F.pmod(F.xxhash64("page", "times", F.lit(lane)), F.lit(1 << 32)) for lane in (0, 1)]
    vector = ["pages", "times", "lane0", "lane1"]
    tokens = each.groupBy("host", "token").agg(
        F.max("fixed").alias("text"), F.count(F.lit(1)).alias("pages"), F.sum("times").alias("times"),
        *[F.sum(lane).alias(f"lane{i}") for i, lane in enumerate(lanes)],
    )
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages")).filter(F.col("host_pages") >= least_pages)
    tokens = tables.stored(looked_up(tokens.filter("pages > 1"), sizes, ["host"]).filter("2 * pages > host_pages"), "tokens")
    classes = tokens.groupBy("host", *vector).agg(F.count(F.lit(1)).alias("tokens"), F.min("text").alias("only_text"))
    valid = classes.filter((F.col("tokens") >= least_tokens) & ~F.col("only_text"))
    return tokens.filter("text").join(valid, ["host", *vector]).groupBy("host").agg(F.collect_set("token").alias("fixed"))


def extract(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the article's blocks joined by line breaks; '' if there are none.

    ``pages`` needs url and html. Null urls share a host of their own, null html
    is empty. Other columns pass through, but for an older ``text``. Where a
    page has nothing but the template's texts, these are its text.
    """
    names = {c: f"own_{i}" for i, c in enumerate(pages.columns) if c not in ("url", "html", "text")}
    back = {private: c for c, private in names.items()}
    found = tables.stored(parsed(pages.drop("text").withColumnsRenamed(names)), "blocks")
    # Once stored, a small table of templates is known to be small, and the texts need no shuffle.
    joined = found.drop("tokens").join(tables.stored(template_texts(found), "templates"), "host", "left")
    slots = F.filter("blocks", lambda b: ~F.array_contains(F.coalesce("fixed", F.array().cast("array<long>")), b.token))
    texts = F.transform(F.when(F.size(slots) > 0, slots).otherwise(F.col("blocks")), lambda b: b.text)
    kept = [F.col(c).alias(back.get(c, c)) for c in found.columns if c not in ("host", "page", "blocks", "tokens")]
    return joined.select(*kept, F.array_join(texts, "\n").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page and its length."""
    found = extract(tables.read(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
