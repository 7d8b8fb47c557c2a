"""Main-text extraction from web pages by deducing each host's page template.

Pages of one host come from a template. Tokens that the template itself writes, tags as
well as fixed texts, occur equally often on the same pages: they share an occurrence vector
and so form an equivalence class. A class that spans most pages of the host and holds tags
is part of the template. The texts that are left are what the site fills in, and of these
the ones with the article are extracted.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userpulse.llm.tables import carried, stored

# Fewer pages than this say nothing about a template.
MIN_PAGES = 3

# Only a quoted value may hold < or >, so a tag that is never closed ends at the next one and
# isn't searched for to the end of the page.
_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>])*+"""
_RAW = "script|style|noscript|template|textarea|iframe|svg|select"
TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<({_RAW})\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>|<[!?][^<>]*>", re.I | re.S)
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Tags within a line of text; all others begin and end blocks.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Tags whose end is often left out.
UNCLOSED = set("p li dt dd tr td th option".split())
ASIDE_TAGS = set("head nav aside footer form button dialog menu".split())
# Tags that hold the page or head a part of it; their names tell how a page looks or link to a heading.
NEVER_ASIDE = set("html body main h1 h2 h3 h4 h5 h6".split())
# Words in class, id or role that mark what isn't part of the article.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies consent disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice popup promo related replies responses search share sharing sidebar social sponsored subscribe toolbar widget".split()
)
# Words before such a name that say where the element is, and words after it that tell the state of what is around it.
PLACES = set("site page main post article entry top bottom left right primary secondary global".split())
# Names that also count as the last word, as in reader-comments, unless the first only says whether there are any.
ASIDE_ENDS = set("ad ads advert adverts advertisement comments replies responses".split())
MENTIONS = set("allow can enable has hide no show with without".split())
STATES = set("open opened closed enabled disabled active inactive on off free hidden visible".split())


def _names(attributes: str) -> set[str]:
    """What an element is called, for each class, id and role.

    The first word of a compound class names the element, as in comment-list; later ones
    often name what it belongs to or has, as in elementor-widget or has-sidebar. An id may
    be a heading's text, so it counts only if all its words do.
    """
    names = set()
    for m in NAMED.finditer(attributes):
        for name in (m[2] or m[3] or m[4] or "").lower().split():
            words = [w for w in re.split(r"[^a-z]+", name) if w]
            if len(words) > 1 and words[0] in PLACES and words[1] != "header":
                del words[0]
            if words and not STATES & set(words[1:]) and (m[1].lower() != "id" or ASIDE_NAMES.issuperset(words[1:])):
                names.add(words[0])
                if words[-1] in ASIDE_ENDS and words[0] not in MENTIONS:
                    names.add(words[-1])
    return names


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE_TAGS or (tag == "header" and not in_article):
        return True
    if tag in NEVER_ASIDE or (tag in INLINE and in_article):
        return False
    if tag in INLINE or tag == "article":
        # Only whole names count here: parts of them are about the text.
        return any(not ASIDE_NAMES.isdisjoint((m[2] or m[3] or m[4] or "").lower().split()) for m in NAMED.finditer(attributes))
    names = _names(attributes)
    return bool(names & ASIDE_NAMES) or ("header" in names and not in_article)


def read_page(html: str) -> tuple[Counter, list[tuple[int, str]], bool]:
    """(how often each template token occurs, the text blocks that may be content, whether the page marks an article).

    Tokens are hashes of a tag or text together with the tags around it. If the page marks
    an article, only its blocks count as content.
    """
    tokens: Counter = Counter()
    blocks: list[tuple[int, str, bool]] = []
    # Open tags: name, a hash of the tags around it, and whether they lie aside, in the article and in preformatted text.
    stack = [("", 0, False, False, False)]
    unended: Counter = Counter()
    text: list[str] = []

    def end_block() -> None:
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        _, path, aside, article, _ = stack[-1]
        if words and not aside:
            token = xxhash.xxh64_intdigest(f"{path}#{words}") >> 1
            tokens[token, True] += 1
            blocks.append((token, words, article))

    def close(tag: str) -> None:
        if not unended[tag]:
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] == tag:
                end_block()
                unended.subtract(name for name, *_ in stack[depth:])
                del stack[depth:]
                return
            if tag in UNCLOSED and stack[depth][0] not in UNCLOSED:
                return

    at = 0
    for m in TAG.finditer(html):
        text.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if not tag or tag in VOID - {"hr"}:
            continue
        if tag in INLINE:
            # Inline tags matter only where they are set apart from the text.
            if m[2] and stack[-1][0] == tag:
                close(tag)
            if m[2] or stack[-1][4] or not _is_aside(tag, m[4], stack[-1][3]):
                continue
        if m[2]:
            close(tag)
            end_block()
            continue
        if tag in UNCLOSED:
            close(tag)
        end_block()
        _, path, aside, article, pre = stack[-1]
        inner = xxhash.xxh64_intdigest(f"{path}/{tag}") >> 1
        tokens[inner, False] += 1
        if tag != "hr":
            stack.append((tag, inner, aside or _is_aside(tag, m[4], article), article or tag in ("article", "main"), pre or tag == "pre"))
            unended[tag] += 1
    text.append(html[at:])
    end_block()
    marked = any(article for _, _, article in blocks)
    return tokens, [(token, words) for token, words, article in blocks if article or not marked], marked


def _parsed(html: str):
    """The tokens and blocks of a column of pages."""
    token = pa.struct([("token", pa.int64()), ("text", pa.bool_()), ("n", pa.int32())])
    block = pa.struct([("token", pa.int64()), ("words", pa.string())])

    @F.arrow_udf("struct<tokens:array<struct<token:bigint,text:boolean,n:int>>,blocks:array<struct<token:bigint,words:string>>,marked:boolean>")
    def parsed(pages: pa.Array) -> pa.Array:
        out = []
        for page in pages:
            tokens, blocks, marked = read_page(page.as_py() or "")
            found = [{"token": t, "text": x, "n": n} for (t, x), n in tokens.items()]
            out.append({"tokens": found, "blocks": [{"token": t, "words": w} for t, w in blocks], "marked": marked})
        return pa.array(out, pa.struct([("tokens", pa.list_(token)), ("blocks", pa.list_(block)), ("marked", pa.bool_())]))

    return parsed(html)


def template_texts(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, fixed): the text tokens that belong to each host's template.

    ``pages`` has host, page (a number for its content) and tokens. An occurrence vector is
    as long as the host has pages, so only its sum of hashes over (page, occurrences) is
    kept: equal vectors have equal sums, and sums are combined before they are shuffled.
    """
    found = pages.select("host", "page", F.inline("tokens"))
    vector = F.sum(F.xxhash64("page", "n").cast("decimal(20,0)"))
    tokens = found.groupBy("host", "token", "text").agg(F.count(F.lit(1)).alias("pages"), vector.alias("vector")).where(F.col("pages") >= min_pages)
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    # Classes on most pages only, so a host has no more fixed texts than a few pages hold.
    frequent = tokens.join(sizes, "host").where(2 * F.col("pages") > F.col("host_pages"))
    classes = frequent.groupBy("host", "vector").agg(F.max(~F.col("text")).alias("has_tags"), F.collect_list(F.when(F.col("text"), F.col("token"))).alias("texts"))
    return classes.where("has_tags and size(texts) > 0").groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("fixed"))


def _copied_pages(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """(host, page) of the pages that have most of their text in common with most of their host.

    Texts weigh by the square of their length, as articles have longer ones than menus.
    """
    sized = pages.select("host", "page", F.transform("blocks", lambda b: F.struct(b["token"].alias("token"), F.length(b["words"]).cast("double").alias("size"))).alias("sized"))
    weight = lambda blocks: F.aggregate(blocks, F.lit(0.0), lambda total, b: total + b["size"] * b["size"])
    fixed = F.filter("sized", lambda b: F.array_contains("fixed", b["token"]))
    return sized.join(templates, "host").where(2 * weight(fixed) > weight(F.col("sized"))).select("host", "page")


def host_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, fixed) as ``template_texts`` gives them if near copies count as one page.

    What near copies share looks like a template, but is their article. Where a host has
    such pages all but one are set aside, and its template is deduced anew from the rest.
    """
    found = []
    while True:
        templates = stored(template_texts(pages, min_pages), "page-templates")
        copied = stored(_copied_pages(pages, templates), "copied-pages")
        groups = stored(copied.groupBy("host").agg(F.min("page").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1"), "copied-hosts")
        found.append(templates.join(groups, "host", "left_anti"))
        if groups.isEmpty():
            return reduce(DataFrame.unionByName, found)
        gone = copied.join(groups, "host").where("page != kept").select("host", "page").distinct()
        rest = pages.join(groups.select("host"), "host", "left_semi").join(gone, ["host", "page"], "left_anti")
        pages = stored(rest.dropDuplicates(["host", "page"]), "distinct-pages")


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", min_pages: int = MIN_PAGES) -> DataFrame:
    """Add ``text``, the main text of each page, to every row of ``pages``.

    Blocks are in page order with an empty line between them; white space within a block
    is one space. Null and empty pages get an empty text. Pages without a host share one
    template. A marked article keeps all its blocks, also those that other pages repeat, and
    a page that consists of template texts only keeps them. Existing columns named ``text``
    are replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    parsed = stored(
        pages.select(carried(pages.drop(html), ["text"]).alias("_page"), host.alias("host"), F.xxhash64(html).alias("page"), _parsed(html).alias("parsed")), "parsed-pages"
    ).select("_page", "host", "page", "parsed.tokens", "parsed.blocks", "parsed.marked")
    # Templates are stored first, so that their size is known when the join is planned: small
    # ones go to the pages, and only larger ones make the pages' texts move.
    joined = parsed.join(stored(host_templates(parsed.drop("_page"), min_pages), "host-templates"), "host", "left")
    own = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("fixed", b["token"]), F.lit(False)))
    slots = F.when(~F.col("marked") & (F.size(own) > 0), own).otherwise(F.col("blocks"))
    return joined.select("_page.*", F.array_join(F.transform(slots, lambda b: b["words"]), "\n\n").alias("text"))
