"""Main text of web pages, by the container that the pages of a host agree on.

Every page scores its containers by the text they hold. The pages of a host
then vote on the path of the best one, written as tags and classes without
numbers, and each page is read again at the winning path.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import arrays
from loglens.session import checkpoint_root

#: So many hosts' winning paths are sent to every task.
FEW_HOSTS = 50_000
#: A page is read at its host's path if that scores at least so much of the page's own best container.
FAIR_SHARE = 1 / 3

# A comment, declaration or tag; a quoted attribute value may hold ">".
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.S)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Their content is not markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "noembed", "xmp"}
# Elements that never belong to the article.
_ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "svg", "canvas", "object",
          "audio", "video", "map", "fieldset", "label", "option"} | _RAW
# Words in a class, id or role that mark the same.
_ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo",
                "banner", "cookie", "cookies", "consent", "notice", "notification", "alert", "popup", "modal",
                "overlay", "sidebar", "side", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs",
                "footer", "comment", "comments", "disqus", "reply", "replies", "respond", "share", "sharing", "social",
                "related", "recommended", "newsletter", "subscribe", "subscription", "signup", "login", "search",
                "widget", "toolbar", "pagination", "pager", "contentinfo", "complementary", "hidden"}
# Those of them that are hardly ever what a text is about; beside them, a name may hold any word.
_PLAIN_WORDS = {"advert", "adverts", "advertisement", "advertising", "sidebar", "navbar", "breadcrumb", "breadcrumbs",
                "comment", "comments", "disqus", "pagination", "contentinfo"}
# Beside the others, only words for the part itself and its place: "search-box" is no text, "search-results" is.
_PART_WORDS = {"area", "bar", "block", "body", "bottom", "box", "button", "buttons", "center", "container", "content",
               "desktop", "fixed", "form", "global", "google", "group", "header", "icons", "inner", "item", "items",
               "left", "links", "list", "main", "message", "mobile", "module", "outer", "page", "panel", "post", "posts",
               "primary", "right", "secondary", "section", "site", "slot", "sticky", "top", "unit", "wrap", "wrapper"}
# Other words of a name that make it tell of the page's layout or state, as in "has-sidebar".
_STATE_WORDS = {"has", "no", "not", "with", "without", "free", "open", "closed", "enabled", "disabled"}
# Readers' words are never the article, however long.
_READER_WORDS = {"comment", "comments", "disqus", "reply", "replies", "respond"}
# Words in the class of a container that opens an article whose text is in the next one.
_OPENING_WORDS = {"headline", "heading", "title", "subtitle", "lead", "lede", "intro", "standfirst", "dek", "summary",
                  "excerpt"}
_BLOCKS = {"address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "figcaption",
           "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre",
           "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "caption", "hgroup"}
_CONTAINERS = {"article", "main", "section", "div", "body", "td"}
# An element that starts ends an open one of these kinds.
_CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_SPACE = re.compile(r"\s+")


@lru_cache(maxsize=4096)
def _names(attributes: str) -> tuple[str, bool, bool]:
    """The classes of a tag without numbers, whether its names mark it as no part of the article, and as readers'."""
    found = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)}
    classes = html.unescape(found.get("class", ""))
    words = set()
    for name in [*classes.split(), found.get("id", ""), found.get("role", "")]:
        parts = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())
        whole = all(p in _ASIDE_WORDS or p in _PART_WORDS or len(p) < 3 for p in parts)
        if _STATE_WORDS.isdisjoint(parts) and (whole or not _PLAIN_WORDS.isdisjoint(parts)):
            words.update(parts)
    general = ".".join(sorted(re.sub(r"\d+", "", c.lower()) for c in classes.split()))
    style = found.get("style", "").replace(" ", "").lower()
    aside = bool(_ASIDE_WORDS.intersection(words)) or "display:none" in style or found.get("aria-hidden") == "true"
    aside = aside or re.search(r"(?:^|\s)hidden(?:\s|$)", _ATTRIBUTE.sub(" ", attributes)) is not None
    return general, aside, not _READER_WORDS.isdisjoint(words)


def blocks(page: str, spared: frozenset[int] = frozenset()) -> list[tuple[str, str]]:
    """The text blocks outside menus, notices and the like: (path, text) in page order.

    A path lists the open containers from the outside, with their classes, and
    ends in h1 for a headline. A form or an element that only its names mark is
    kept when its paragraphs hold most of the page's text; ``spared`` has the
    places of those.
    """
    out, parts, stack, at, skipped = [], [], [], 0, 0  # stack: (tag, step of the path, is aside)
    # Text so far, in elements left out only that of paragraphs; elements that may be kept: (depth, text before, place), and how much they hold.
    told, paragraph, firm, doubtful, held = 0, False, None, [], []

    def end_block():
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            out.append(("/".join(s for _, s, _ in stack if s), text))

    def close(depth):
        nonlocal skipped, firm
        while doubtful and doubtful[-1][0] >= depth:
            _, before, place = doubtful.pop()
            held.append((told - before, place))
        if firm is not None and firm >= depth:
            firm = None
        if any(tag in _BLOCKS for tag, _, _ in stack[depth:]):
            end_block()
        skipped -= sum(aside for _, _, aside in stack[depth:])
        del stack[depth:]

    while at < len(page):
        found = _MARKUP.search(page, at)
        if not skipped:
            parts.append(page[at:found.start() if found else len(page)])
        if firm is None and (paragraph or not skipped):
            told += len(page[at:found.start() if found else len(page)].strip())
        if not found:
            break
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if tag in _BLOCKS:
            paragraph = tag == "p" and not found[1]
        if found[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in _BLOCKS and not skipped:
            end_block()
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in _BLOCKS), None)
            if depth is not None and stack[depth][0] in {"p", *_CLOSES.get(tag, ())}:
                close(depth)
        if tag == "br" and not skipped:
            parts.append(" ")
        if tag in _VOID:
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*[^>]*>|\Z", re.I).search(page, at)
            at = end.end()
            continue
        classes, aside, readers = _names(found[3])
        inside = any(t in ("article", "main") for t, _, _ in stack)
        named = (aside or tag == "form") and tag not in ("html", "body", "article", "main")
        fixed = tag in _ASIDE and tag != "form" or tag == "header" and not inside or named and readers
        aside = fixed or named and found.start() not in spared
        if fixed and firm is None:
            firm = len(stack)
        elif aside and not fixed:
            doubtful.append((len(stack), told, found.start()))
        if aside and not skipped:
            end_block()
        skipped += aside
        step = f"{tag}.{classes}" if tag in _CONTAINERS else tag if tag == "h1" else ""
        stack.append((tag, "" if aside else step, aside))
    end_block()
    close(0)
    most = {place for size, place in held if 2 * size > told}
    return blocks(page, spared | most) if most else out


def container_scores(found: list[tuple[str, str]]) -> dict[str, float]:
    """Score containers: text in paragraphs of their own counts in full, text further down less for each level."""
    scores: dict[str, float] = {}
    for path, text in found:
        weight = float(len(text)) + 20 * text.count(",")
        steps = [s for s in path.split("/") if s and s != "h1"]
        for up in range(len(steps)):
            here = "/".join(steps[:len(steps) - up])
            kind = steps[len(steps) - up - 1].split(".")[0]
            scores[here] = scores.get(here, 0) + weight * 0.75 ** up * {"article": 2.0, "main": 1.5}.get(kind, 1.0)
    return scores


def main_text(docs: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(row, text) of every page; ``row`` is a struct with all its columns.

    The text has the blocks inside the host's winning container, joined by an
    empty line. A page without that container, or with little text in it, is
    read at its own best one, and one without containers as a whole. Null and empty pages have an empty
    text. Hosts are compared in lower case; pages without one vote together.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[^/]*//([^/?#]*)", 1), F.lit("")))
    rows = arrays.small_batches(docs, 1000).select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), host.alias("host"))

    def vote(batches):
        for batch in batches:
            votes: dict[tuple[str, str], float] = {}
            for name, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                scores = container_scores(blocks(page or ""))
                if scores:
                    best = max(scores, key=lambda p: (scores[p], p))
                    votes[name, best] = votes.get((name, best), 0) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string()),
                 pa.array(list(votes.values()), pa.float64())], ["host", "path", "votes"])

    winners = (docs.select(host.alias("host"), F.col(html_col).alias("html"))
               .mapInArrow(vote, "host string, path string, votes double")
               .groupBy("host", "path").agg(F.sum("votes").alias("votes"))
               .groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path")))

    checkpoint_root(docs.sparkSession)
    winners = winners.checkpoint()
    if winners.count() <= FEW_HOSTS:
        winners = F.broadcast(winners)  # otherwise Spark moves the pages to their hosts' winners

    def read(batches):
        for batch in batches:
            pages = batch["row"].combine_chunks() if isinstance(batch["row"], pa.ChunkedArray) else batch["row"]
            texts = [extract(page or "", path) for page, path in
                     zip(pages.field(html_col).to_pylist(), batch["path"].to_pylist())]
            yield pa.RecordBatch.from_arrays([pages, pa.array(texts, pa.string())], ["row", "text"])

    joined = rows.join(winners, "host", "left").select("row", "path")
    return joined.mapInArrow(read, f"row {rows.schema['row'].dataType.simpleString()}, text string")


def _inside(found: list[tuple[str, str]], path: str) -> list[str]:
    """The texts in the container at ``path``, after the headline and lead in containers before it."""
    inside = [at == path or at.startswith(path + "/") for at, _ in found]
    outer = path[:path.rfind("/") + 1]
    if True in inside and path[len(outer):].split(".")[0] not in ("article", "main"):
        for i in range(inside.index(True)):
            steps = found[i][0][len(outer):].split("/")
            inside[i] = found[i][0].startswith(outer) and (
                steps[-1] == "h1" or not _OPENING_WORDS.isdisjoint(re.findall(r"[a-z]+", steps[0])))
    return [text for (_, text), keep in zip(found, inside) if keep]


def extract(page: str, path: str | None) -> str:
    """The text of a page inside the container at ``path``, or in its own best one if that scores far more."""
    found = blocks(page)
    scores = container_scores(found)
    best = max(scores, key=lambda p: (scores[p], p)) if scores else ""
    if path and scores.get(path, 0) >= FAIR_SHARE * scores.get(best, 0) > 0:
        best = path
    return "\n\n".join(_inside(found, best) if best else [text for _, text in found])


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of all ``pages`` and its length in characters."""
    found = main_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))
