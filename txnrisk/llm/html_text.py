"""The main text of web pages.

Pages of one host are filled in from a template, so it can be deduced from them:

1. Tokens are the elements of a page, named by their path from the root, and
   the texts in them.  The occurrence vector of a token says how often it
   stands in each page of the host.
2. Tokens with the same vector form a class.  A class is valid for a text if
   the element around the text belongs to it too: then the element has never
   held anything else, and the text is part of the template.  Texts of copied
   articles stand in paragraphs that hold other texts elsewhere.
3. What the template leaves open are slots.  Slots that mostly hold links are
   menus.

Of the other slots those in an article are the main text, or if a page marks no
article, those outside of menus, headers, footers and the like.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from txnrisk.llm.shared import broadcast_up_to, free_name, written

#: Pages, and the share of a host's pages, that a class must stand in.
LEAST_PAGES = 10
LEAST_SHARE = 0.01
#: Hosts whose templates are sent to all tasks; more are joined by a shuffle.
BROADCAST_HOSTS = 10_000

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*>?"""
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""", re.S)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is no markup or not shown.
UNREAD = frozenset("script style title textarea noscript iframe noframes noembed template svg object canvas".split())
#: Elements that stand inside a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are no part of an article, and words in class, id or role that say the same.
ASIDE = frozenset("nav aside footer form menu dialog button select fieldset".split())
ASIDE_WORDS = frozenset("""nav navbar navigation menu breadcrumb breadcrumbs pagination footer contentinfo sidebar aside
    complementary notice notices cookie cookies consent popup modal newsletter subscribe ad ads advert adverts advertisement
    advertisements sponsor sponsored promo search login share sharing social related comment comments disqus replies""".split())
#: The same for the head of a page; in an article this is its headline.
HEAD_WORDS = frozenset("header masthead banner".split())
COMMENT_WORDS = frozenset("comment comments disqus replies".split())

OPEN, ARTICLE, OUT = range(3)


class Run(NamedTuple):
    """Text between two block elements: the path of its element, the part of
    the page, the text with single spaces, and how much of it is in links."""
    path: int
    part: int
    text: str
    linked: int


@lru_cache(1 << 16)
def _kind(name: str, rest: str) -> tuple[str, frozenset[str]]:
    """What an element is called in paths, and the words in its class, id and role."""
    values = [v.strip("\"'") for _, v in _NAMED.findall(rest)]
    words = {w.lower() for v in values for w in (*_WORD.findall(v), *re.findall("[a-zA-Z]+", v))}
    return f"{name} {' '.join(sorted(words))}", frozenset(words)


def _part(name: str, words: frozenset[str], around: int, seen: bool) -> int:
    """The part of the page that an element opens."""
    if name in ("article", "main") or "main" in words and name == "div":
        # The first article counts even if a form or the like is wrapped around the page.
        return OUT if words & COMMENT_WORDS or around == OUT and seen else ARTICLE
    if around == OUT or name in ASIDE or words & ASIDE_WORDS and name not in ("html", "body"):
        return OUT
    if around == OPEN and (name == "header" or words & HEAD_WORDS and name not in ("html", "body")):
        return OUT
    return around


def read_page(html: str) -> tuple[list[Run], Counter]:
    """The texts of a page in order, and how often each element path occurs.

    Markup may be broken: elements end with the one around them, paragraphs and
    list items also with the next one.
    """
    runs, paths = [], Counter()
    stack = [("", 0, OPEN)]
    pieces: list[str] = []
    links, linked, at, seen = 0, 0, 0, False

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            runs.append(Run(stack[-1][1], stack[-1][2], text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    while at < len(html):
        found = _MARKUP.search(html, at)
        piece = html[at:found.start() if found else len(html)]
        if piece:
            piece = unescape(piece) if "&" in piece else piece
            pieces.append(piece)
            linked += len(piece) if links else 0
        if not found:
            break
        at, name = found.end(), (found["name"] or "").lower()
        if not name:
            continue
        if found["end"]:
            if name == "a":
                links = 0
            if any(name == s[0] for s in stack):
                finish()
                while stack.pop()[0] != name:
                    pass
            elif name not in INLINE:
                finish()
            continue
        if name in UNREAD:
            end = re.compile(f"</{name}(?![a-z])[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name == "a":
            links = 1
        if name in EMPTY:
            if name not in INLINE:
                pieces.append(" ")
            continue
        label, words = _kind(name, found["rest"]) if "=" in found["rest"] else (name, frozenset())
        if name in INLINE and not words & ASIDE_WORDS:
            continue
        finish()
        if stack[-1][0] == "p" or name == stack[-1][0] == "li":
            stack.pop()
        part = _part(name, words, stack[-1][2], seen)
        seen = seen or part == ARTICLE
        path = xxhash.xxh3_64_intdigest(label, stack[-1][1]) >> 1
        paths[path] += 1
        stack.append((name, path, part))
    finish()
    return runs, paths


def _text_token(run: Run) -> int:
    return xxhash.xxh3_64_intdigest(run.text, run.path) >> 1


def _tokens(pages: DataFrame) -> DataFrame:
    """Tokens of each host with their occurrence vector, added up for each batch of pages.

    Elements have no ``text``.  The vector is a fingerprint: the sum without
    carry of a hash of each page and the number of times.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = defaultdict(lambda: [0, 0, 0, 0, 0])
            for host, html in zip(batch["host"].to_pylist(), batch["html"]):
                html = html.as_py() or ""
                runs, paths = read_page(html)
                page = xxhash.xxh3_64_intdigest(html)
                texts = Counter((r.path, _text_token(r)) for r in runs)
                tokens = {(path, None): n for path, n in paths.items()} | {(0, None): 1}
                # A text that its element holds less often than it occurs is no part of a template.
                tokens |= {key: n for key, n in texts.items() if n >= paths[key[0]]}
                for (path, text), n in tokens.items():
                    sums = found[host, path, text]
                    sums[0] += 1
                    sums[1] += n
                    sums[2] ^= xxhash.xxh3_64_intdigest(n.to_bytes(4), page) >> 1
                for r in runs:
                    found[host, r.path, None][3] += len(r.text)
                    found[host, r.path, None][4] += r.linked
            keys, sums = zip(*((k, v) for k, v in found.items() if k[0])) if found else ((), ())
            columns = [*zip(*keys), *zip(*sums)] or [()] * 8
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    ddl = "host string, path long, text long, pages long, times long, vector long, letters long, linked long"
    schema = to_arrow_schema(pages.sparkSession.createDataFrame([], ddl).schema)
    return (pages.mapInArrow(run, ddl).groupBy("host", "path", "text")
            .agg(*[F.sum(c).alias(c) for c in ("pages", "times", "letters", "linked")], F.bit_xor("vector").alias("vector")))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host``, ``fixed``, the texts of its template, and ``menus``, the
    elements that mostly hold links, from pages with ``host`` and ``html``.

    Hosts whose pages have neither are left out.
    """
    tokens = written(_tokens(pages), "page-tokens")
    hosts = tokens.where("path = 0").select("host", F.greatest(
        F.lit(LEAST_PAGES), F.col("pages") * LEAST_SHARE).alias("least"))
    common = tokens.where((F.col("path") != 0) & (F.col("pages") >= LEAST_PAGES)).join(hosts, "host").where(
        F.col("pages") >= F.col("least"))
    classes = common.groupBy("host", "path", "pages", "times", "vector").agg(
        F.count_if(F.col("text").isNull()).alias("elements"), F.collect_list("text").alias("texts"),
        F.coalesce(F.max(F.col("linked") * 2 > F.col("letters")), F.lit(False)).alias("menu"))
    fixed = F.when(F.col("elements") > 0, F.col("texts")).otherwise(F.array().cast("array<bigint>"))
    templates = classes.groupBy("host").agg(
        F.flatten(F.collect_list(fixed)).alias("fixed"), F.collect_set(F.when(F.col("menu"), F.col("path"))).alias("menus"))
    return written(templates.where("size(fixed) > 0 OR size(menus) > 0"), "page-templates")


def main_text(html: str | None, fixed: set[int], menus: set[int]) -> str:
    """The texts in the slots of an article, or of the whole page if it marks none."""
    runs, _ = read_page(html or "")
    part = ARTICLE if any(r.part == ARTICLE for r in runs) else OPEN
    kept = [r.text for r in runs if r.part == part and not (fixed and _text_token(r) in fixed)
            and not (part == OPEN and r.path in menus)]
    return " ".join(kept)


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` without their HTML, with the main text in ``out_col`` instead.

    White space counts as one space, and blocks are joined by one.  Pages
    without HTML or without an article's text give an empty text.  Pages
    without a host are read without a template; equal rows each give a row.
    """
    host, found = free_name(pages, "host"), free_name(pages, "template")
    named = pages.withColumn(host, F.lower(F.regexp_extract(url_col, "://([^/?#]*)", 1)))
    templates = deduce_templates(named.where(F.col(host) != "").select(F.col(host).alias("host"), F.col(html_col).alias("html")))
    templates = templates.select(F.col("host").alias(host), F.struct("fixed", "menus").alias(found))
    joined = named.join(broadcast_up_to(templates, BROADCAST_HOSTS), host, "left")
    others = [c for c in pages.columns if c not in (html_col, out_col)]
    result = pages.select(*others).withColumn(out_col, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(64)
        def as_sets(template: pa.Scalar) -> tuple[set, set]:
            template = template.as_py() or {"fixed": (), "menus": ()}
            return set(template["fixed"]), set(template["menus"])

        for batch in batches:
            texts = [main_text(h.as_py(), *as_sets(t)) for h, t in zip(batch[html_col], batch[found])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(texts, pa.string())], [*others, out_col])

    return joined.select(*others, html_col, found).mapInArrow(run, result)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
