"""Main text of web pages, by their site's template and their elements.

Pages of one host are filled-in copies of its template, so the tokens that occur
equally often on each page (their occurrence vectors are equal) belong to it,
markup and text alike. Equal tokens are told apart by their path of elements, and
then by the token of the template they follow, until no more are found. A page's
text lies in slots: its articles and, outside them, its sections. Slots that hold
nothing but text of the template are left out. Where the page names its article,
menus or notices, the names choose among the slots.

Occurrence vectors are compared by fingerprints that add up over pages in any
order, so a host with a third of all pages is counted where its pages lie.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.workspace import ensure_checkpoint_dir

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<svg\b(?:[^>"']|"[^"]*"|'[^']*')*/>"""
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<[!/?]?[a-z](?:[^>"']|"[^"]*"|'[^']*')*>""",
    re.S | re.I,
)
NAME = re.compile(r"<([!/?]?[a-z][a-z0-9:-]*)", re.I)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that flow within a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose start ends an open paragraph, and those that end one of their own kind.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
ENDS_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: An open element within one of these is not ended from outside it.
HOLDS = frozenset("ul ol dl table select article main section div td th body".split())
#: Elements that are judged by parts of their class names; others only by whole names.
CONTAINERS = frozenset("div section ul ol dl table span a".split())
#: Elements whose text is left out or kept together.
SLOTS = frozenset("article main section div".split())
#: Elements that never hold article text.
ASIDE = frozenset("nav header footer aside form menu button select dialog head".split())
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
ASIDE_MARKS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " header login menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies reply"
    " search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Whole classes, ids or roles that mark an element within an article as no part of it.
NOTICES = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments comment-form comment-list consent cookie cookies"
    " cookie-banner cookie-notice disqus disqus_thread menu nav navbar newsletter newsletter-signup notice notices pagination"
    " popup promo related replies share sidebar social sponsored subscribe".split()
)
#: Fewer pages do not tell a template from repeated articles.
LEAST_PAGES = 3
#: Template tokens of all hosts that are sent to every executor, 8 bytes each.
MAX_BROADCAST_TOKENS = 4_000_000
STATS = "host string, token long, is_text boolean, pages long, vector long"


@lru_cache(50_000)
def token_of(markup: str) -> str:
    """An element's name with its class, id and role, or ``/name`` for its end."""
    found = NAME.match(markup)
    if not found:
        return ""
    name = found[1].lower()
    if name[0] == "/":
        return name
    return ".".join([name, *sorted(w.lower() for m in MARKS.findall(markup) for w in "".join(m).split())])


def is_aside(token: str) -> bool:
    name, *marks = token.split(".")
    loose = name in CONTAINERS and any(not ASIDE_MARKS.isdisjoint(re.split(r"[-_]+", m)) for m in marks)
    return loose or is_notice(token)


def is_notice(token: str) -> bool:
    """Within an article only whole names count, so that headers of tables and sections stay."""
    name, *marks = token.split(".")
    return name in ASIDE or not NOTICES.isdisjoint(marks)


def is_article(token: str) -> bool:
    name, *marks = token.split(".")
    return name in ("article", "main") or "main" in marks


def fingerprint(data: str) -> int:
    return int.from_bytes(hashlib.blake2b(data.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little") >> 1


token_fingerprint = lru_cache(50_000)(fingerprint)


def follow(before: int, token: int) -> int:
    """A token's number, given what stands before or around it."""
    return (before * 0x9E3779B97F4A7C15 + token) & 0x7FFFFFFFFFFFFFFF


class Part(NamedTuple):
    """An element's start, without text, or a block of text."""

    token: int
    text: str
    slot: int
    in_article: bool


def read_parts(html: str) -> list[Part]:
    """Elements and blocks of text in page order, without what menus, notices and the like hold."""
    parts: list[Part] = []
    words: list[str] = []
    # Open elements with whether they are aside, whether they are in an article, their path and their slot.
    stack: list[tuple[str, bool, bool, int, int]] = [("", False, False, 1, 0)]
    opened: Counter[str] = Counter()
    at = 0

    def close() -> None:
        text = " ".join(unescape("".join(words)).split())
        if text:
            _, _, article, path, slot = stack[-1]
            # Outside all sections each block is a slot of its own.
            parts.append(Part(follow(path, fingerprint(text)), text, slot or -1 - len(parts), article))
        words.clear()

    def end(names: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        """End the nearest open element of these names, and all that it holds."""
        if not any(opened[n] for n in names):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                opened.subtract(s[0] for s in stack[i:])
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    for found in MARKUP.finditer(html):
        if not stack[-1][1]:
            words.append(html[at : found.start()])
        at = found.end()
        token = token_of(found[0])
        name = token.split(".")[0]
        if not name or name[0] in "!?" or found[1] or (name == "svg" and found[0].endswith("/>")):
            continue
        if name == "br":
            words.append(" ")
            continue
        if name.lstrip("/") not in INLINE:
            close()
        if name[0] == "/":
            if stack[-1][1]:
                close()
            end({name[1:]})
            continue
        if name in ENDS_PARAGRAPH:
            end({"p"}, HOLDS)
        if name in ENDS_SIBLING:
            end(ENDS_SIBLING[name], HOLDS - ENDS_SIBLING[name])
        if name not in VOID:
            _, aside, article, path, slot = stack[-1]
            if not aside and name not in ("html", "body") and (is_notice if article else is_aside)(token):
                close()
                aside = True
            if not stack[-1][1] and name not in INLINE:
                path = follow(path, token_fingerprint("<" + token))
                if not article and (name in SLOTS or is_article(token)):
                    slot = len(parts) + 1
                parts.append(Part(path, "", slot, article))
            stack.append((name, aside, article or is_article(token), path, slot))
            opened[name] += 1
    if not stack[-1][1]:
        words.append(html[at:])
    close()
    return parts


def in_places(tokens: list[int], once: set[int] | frozenset[int], rounds: int) -> Iterator[list[int]]:
    """The tokens told apart more finely each time: by the last one before them that is ``once`` on every page."""
    yield tokens
    for _ in range(rounds):
        last, finer = 0, []
        for token in tokens:
            finer.append(follow(token, last))
            if token in once:
                last = token
        tokens = finer
        yield tokens


def _by_host(hosts: Iterable[str], lists: Iterable[object]) -> Iterator[frozenset[int]]:
    """Lists of tokens as sets, made once for each host."""
    made: dict[str, frozenset[int]] = {}
    for host, tokens in zip(hosts, lists, strict=True):
        if host not in made:
            made[host] = frozenset(() if tokens is None else map(int, tokens))
        yield made[host]


def _count_tokens(pages: DataFrame, rounds: int) -> DataFrame:
    """Per ``host`` and ``token`` the pages that have it, and a fingerprint of its occurrence vector.

    Tokens of fewer than ``LEAST_PAGES`` pages, most of them the pages' own texts, are left out.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums: dict[tuple[str, int, bool], list[int]] = {}
            for row, host, html, once in zip(batch["row"], batch["host"], batch["html"], _by_host(batch["host"], batch["once"]), strict=True):
                parts = read_parts(html)
                if not any(p.text for p in parts):
                    continue
                *_, tokens = in_places([p.token for p in parts], once, rounds)
                times = Counter(zip(tokens, (p.text != "" for p in parts), strict=True))
                times[0, False] = 1  # the page itself
                vectors: dict[int, int] = {}
                for (token, is_text), n in times.items():
                    if n not in vectors:
                        vectors[n] = int.from_bytes(hashlib.blake2b(b"%d %d" % (row, n), digest_size=8).digest(), "little", signed=True)
                    s = sums.setdefault((host, token, is_text), [0, 0])
                    s[0], s[1] = s[0] + 1, s[1] ^ vectors[n]
            yield pd.DataFrame([(*k, *v) for k, v in sums.items()], columns=[f.split()[0] for f in STATS.split(", ")])

    stats = pages.select("row", "host", "html", "once").mapInPandas(count, STATS)
    sums = stats.groupBy("host", "token", "is_text").agg(F.sum("pages").alias("pages"), F.expr("bit_xor(vector)").alias("vector"))
    # Read twice afterwards, by token and by host.
    return sums.filter(F.col("pages") >= LEAST_PAGES).checkpoint()


def _find_classes(stats: DataFrame) -> DataFrame:
    """Per ``host`` the tokens that are ``once`` on every page, and the ``texts`` of all valid equivalence classes.

    A class holds tokens that are on every page and always equally often. It
    is valid if it frames something: its tokens stand once on each page, or
    there are two or more of them. Hosts with fewer than ``LEAST_PAGES`` pages
    with text have no template.
    """
    totals = stats.filter("token = 0").select("host", F.col("pages").alias("of"), F.col("vector").alias("each"))
    classes = (
        stats.filter("token <> 0").join(totals, "host").filter("pages = of")
        .groupBy("host", (F.col("vector") == F.col("each")).alias("single"), "vector")
        .agg(F.collect_list("token").alias("members"), F.expr("collect_list(token) filter (where is_text)").alias("texts"))
        .filter("single or size(members) > 1")
    )
    return classes.groupBy("host").agg(
        F.flatten(F.expr("collect_list(members) filter (where single)")).alias("once"), F.flatten(F.collect_list("texts")).alias("texts")
    )


def _join_templates(pages: DataFrame, templates: DataFrame, how: str) -> DataFrame:
    size = templates.agg(F.sum(F.size("once") + F.size("texts"))).first()[0] or 0
    return pages.join(F.broadcast(templates) if size <= MAX_BROADCAST_TOKENS else templates, "host", how)


def deduce_templates(pages: DataFrame) -> DataFrame:
    """Per ``host`` its template's tokens: those ``once`` on every page, all ``texts``, and the ``rounds`` that told them apart.

    ``pages`` has ``host`` and ``html``. A host is counted again as long as
    telling its tokens apart by their places finds more of the template.
    """
    rows = pages.select(F.monotonically_increasing_id().alias("row"), "host", "html")
    found = _find_classes(_count_tokens(rows.withColumn("once", F.lit(None).cast("array<bigint>")), 0))
    growing = found.select("host", "once", "texts", F.lit(0).alias("rounds"), F.size("once").alias("n")).checkpoint()
    settled, rounds = growing.limit(0), 0
    while not growing.isEmpty():
        rounds += 1
        finer = _find_classes(_count_tokens(_join_templates(rows, growing, "inner"), rounds))
        finer = finer.select("host", F.col("once").alias("more"), F.col("texts").alias("more_texts"))
        both = growing.join(finer, "host", "left").select(
            "host",
            F.concat("once", F.coalesce("more", F.array().cast("array<bigint>"))).alias("once"),
            F.concat("texts", F.coalesce("more_texts", F.array().cast("array<bigint>"))).alias("texts"),
            F.lit(rounds).alias("rounds"),
            F.coalesce(F.size("more"), F.lit(0)).alias("n"),
            (F.coalesce(F.size("more"), F.lit(0)) > F.col("n")).alias("grew"),
        ).checkpoint()
        settled = settled.unionByName(both.filter("not grew").drop("grew"))
        growing = both.filter("grew").drop("grew")
    return settled.drop("n")


def main_text(html: str, once: frozenset[int] = frozenset(), texts: frozenset[int] = frozenset(), rounds: int = 0) -> str:
    """The text of the page's slots that hold more than its site's template.

    If the page names articles, only theirs count. If all is the template's, as
    on pages that are copies of each other, all is kept.
    """
    parts = read_parts(html)
    given = [False] * len(parts)
    if texts:
        for tokens in in_places([p.token for p in parts], once, rounds):
            given = [g or t in texts for g, t in zip(given, tokens, strict=True)]
    filled = {p.slot for p, g in zip(parts, given, strict=True) if p.text and not g}
    blocks = [p for p in parts if p.text]
    blocks = [p for p in blocks if p.in_article] or blocks
    return "\n".join(p.text for p in [p for p in blocks if p.slot in filled] or blocks)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` of the article and ``n_chars``, one row per input row.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line feeds. A NULL, empty or wholly
    boilerplate page has an empty text. Repeated rows are pages of their own,
    and other columns are ignored.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    templates = deduce_templates(rows).filter("size(texts) > 0")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hosts = batch["host"]
            known = zip(batch["html"], _by_host(hosts, batch["once"]), _by_host(hosts, batch["texts"]), batch["rounds"], strict=True)
            texts = [main_text(*page) for page in known]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return (
        _join_templates(rows, templates, "left")
        .select("page_id", "url", "html", "host", "once", "texts", F.coalesce("rounds", F.lit(0)).alias("rounds"))
        .mapInPandas(extract, "page_id long, url string, text string, n_chars long")
    )
