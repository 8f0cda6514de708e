"""Main text of web pages by the highest-scoring run of words and tags.

A page is read as a sequence of tags and words. Tags cost a little; words gain in
containers that hold article text and lose in menus, adverts, footers and the
like. One linear scan finds the run with the highest sum, and its words are the
page's text.

What a container's words are worth is learned from pages that mark their content
with ``<article>`` or ``<main>``: for each kind of container, the share of its
words that lies inside the mark. Kinds too rare to judge fall back on what their
names say, and nameless ones on the container around them. Within a mark, where pages
keep share buttons and comments too, names say what is apart, unless containers of
that kind are seen to hold marked content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.encoding import texts_of
from venuelens.llm.words import stored

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?:svg|math)\b(?:[^>"']|"[^"]*"|'[^']*')*?/>
      | <(?P<raw>script|style|textarea|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<skip>template|noscript|svg|math|select|object)\b[^>]*+>.*?</(?P=skip)\s*>
      | <(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"'<]++|"[^"<]*+"|'[^'<]*+'|["'])*+)>
      | <[!?][^>]*+>
      | (?P<text>[^<]++|<)""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose start or end also ends a block of text.
BLOCKS = frozenset("""address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section
    summary table tbody td tfoot th thead title tr ul""".split())
_ITEMS, _CELLS, _ROWS = frozenset(["li"]), frozenset(["td", "th", "caption"]), frozenset(["tr", "td", "th", "caption"])
#: Start tags that end other open elements, whose own end tag may be left out, and where these are looked for.
IMPLIED_ENDS = {
    "li": (_ITEMS, {"ul", "ol", "menu"}), "td": (_CELLS, {"table"}), "th": (_CELLS, {"table"}), "tr": (_ROWS, {"table"}),
    **{name: (_ROWS | {"thead", "tbody", "tfoot"}, {"table"}) for name in ("thead", "tbody", "tfoot")},
    **{name: (frozenset(["dt", "dd"]), {"dl"}) for name in ("dt", "dd")}}
#: Start tags before which an open paragraph ends, unless it lies outside the cell around them.
_AFTER_PARAGRAPH = BLOCKS - frozenset("body br caption head html option tbody td tfoot th thead title tr".split())
#: Elements and names in class, id or role that stand for something other than the article.
APART = frozenset("""ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs button
    comment comments consent cookie cookies copyright dialog disqus footer form gdpr head header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo promoted promotion recommended related
    replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar
    widget aside complementary contentinfo alert""".split())
#: Parts of a name that only say where or in what form: site-footer is a footer, no-sidebar is no sidebar.
_FORMS = frozenset("""area bar block bottom box buttons container content global inner left links list main outer page
    primary right secondary section site top wrap wrapper""".split())
_CONTAINERS = frozenset("article main nav aside footer header form section div head body menu dialog ul ol table".split())
_MARKS = frozenset(["article", "main"])
#: Elements that hold the article whatever their class says.
_WHOLE = _MARKS | {"html", "body"}

_TAG_COST = 0.01
#: Words that a kind of container needs in labelled pages before its share is trusted.
_ENOUGH = 50


def _kind(name: str, rest: str) -> str:
    """The element with the names in its class, id and role, without digits."""
    named = " ".join(a or b or c for a, b, c in _NAMES.findall(rest)) if "=" in rest else ""
    return " ".join([name, *sorted({n.strip("-_") for n in re.sub(r"\d+", "", named.lower()).split()} - {""})])


@lru_cache(maxsize=100_000)
def _apart(kind: str) -> bool:
    """Whether the names of a kind of container say that it is not part of the article."""
    names = [set(re.split("[-_]+", name)) for name in kind.split(" ")]
    return _WHOLE.isdisjoint(names[0]) and any(parts & APART and parts <= APART | _FORMS for parts in names)


def _end_implied(name: str, open_: list[tuple[str, str | None]]) -> None:
    """Close what this start tag ends without an end tag."""
    for ended, within in (IMPLIED_ENDS.get(name, ((), ())), ({"p"} if name in _AFTER_PARAGRAPH else (), _CELLS | {"table", "button"})):
        first = None
        for k in reversed(range(len(open_) if ended else 0)):
            if open_[k][0] in within:
                break
            if open_[k][0] in ended:
                first = k
        if first is not None:
            del open_[first:]


def _walk(page: str):
    """(kinds of the containers around, text, ends a block) for each tag and text of the page."""
    open_: list[tuple[str, str | None]] = []
    around: tuple[str, ...] = ()
    for token in _TOKEN.finditer(page):
        if (text := token["text"]) is not None:
            yield around, text, False
        elif name := (token["name"] or "").lower():
            if token["end"]:
                at = next((k for k in reversed(range(len(open_))) if open_[k][0] == name), None)
                if at is not None:
                    del open_[at:]
            else:
                _end_implied(name, open_)
            if not token["end"] and name not in VOID and not token["rest"].endswith("/"):
                kind = _kind(name, token["rest"])
                open_.append((name, kind if name in _CONTAINERS or kind != name else None))
            around = tuple(kind for _, kind in open_ if kind)
            yield around, None, name in BLOCKS


def container_words(page: str) -> Counter:
    """Words by (kind of container, inside the marked content or not); empty without a mark.

    Words count for their innermost container, and for every container around the mark
    whose name says that it is apart.
    """
    found, marked = Counter(), False
    for around, text, _ in _walk(page):
        if text is not None and around:
            mark = next((k for k, kind in enumerate(around) if kind.split(" ", 1)[0] in _MARKS), None)
            inside, words = mark is not None, len(text.split())
            marked |= inside
            for kind in {kind for kind in around[:mark] if _apart(kind)}:
                found[kind, inside] += words
            if not _apart(around[-1]):
                found[around[-1], inside] += words
    return found if marked else Counter()


def _worth(around: tuple[str, ...], learned: dict[str, float]) -> float:
    """What a word inside these containers adds to a run.

    Nothing is gained in a container named as apart, unless most words in its kind are content.
    Within the article such words cost nothing, so that a long advert doesn't cut it in two.
    """
    apart = next((k for k, kind in enumerate(around) if _apart(kind) and learned.get(kind, -1.0) <= 0), None)
    if apart is not None:
        within = any(kind.split(" ", 1)[0] in _MARKS or learned.get(kind, 0.0) > 0 and kind.split(" ", 1)[0] not in _WHOLE
                     for kind in around[:apart])
        return 0.0 if within else -0.1
    return next((learned[kind] for kind in reversed(around) if kind in learned), 0.5)


def main_text(page: str, learned: dict[str, float]) -> str:
    """The article of one page: one line per block, white space as single spaces."""
    texts: list[tuple[str | None, bool]] = []
    best = total = 0.0
    first = start = 0
    last = -1
    worth: dict[tuple, float] = {}
    for around, text, ends in _walk(page):
        if around not in worth:
            worth[around] = _worth(around, learned)
        gain = -_TAG_COST if text is None else worth[around] * len(text.split())
        if total + gain < 0 or (total == 0 and gain > 0):
            total, start = 0.0, len(texts)
        total = max(0.0, total + gain)
        texts.append((text if worth[around] > 0 else None, ends))
        if total > best:
            best, first, last = total, start, len(texts) - 1
    blocks, parts = [], []
    for text, ends in [*texts[first:last + 1], (None, True)]:
        if text is not None:
            parts.append(text)
        elif ends and parts:
            blocks.append(" ".join(html.unescape("".join(parts)).split()))
            parts = []
    return "\n".join(b for b in blocks if b)


def container_weights(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """(kind, n, weight): what words are worth in each kind of container, from 1 (content) to -1.

    Counts cover every page that marks its content, and every kind with enough words.
    """

    def count(batches):
        found = Counter()
        for batch in batches:
            for page in texts_of(batch.column(0)):
                found.update(container_words(page))
        kinds, inside = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(inside, pa.bool_()), pa.array(found.values(), pa.int64())],
            ["kind", "inside", "words"])

    words = pages.select(pages[html_col].cast("string").alias("html")).mapInArrow(
        count, "kind string, inside boolean, words long")
    within = F.sum(F.when(F.col("inside"), F.col("words")).otherwise(0))
    return (words.groupBy("kind").agg(F.sum("words").alias("n"), within.alias("within")).where(F.col("n") >= _ENOUGH)
            .select("kind", "n", (2 * F.col("within") / F.col("n") - 1).alias("weight")))


def _with_rare_weights(rows: DataFrame, weights: DataFrame, common: dict[str, float]) -> DataFrame:
    """``rows`` with the weights of those kinds in each page that are not among the ``common`` ones."""

    def others(batches):
        for batch in batches:
            for key, page in zip(batch.column("key").to_pylist(), texts_of(batch.column("html"))):
                kinds = sorted({kind for around, _, _ in _walk(page) for kind in around[-1:]}.difference(common))
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(kinds), pa.string()), pa.array(kinds, pa.string())], ["key", "kind"])

    keyed = rows.withColumn("key", F.sha2("html", 256))
    found = (keyed.select("key", "html").mapInArrow(others, "key string, kind string").distinct().join(weights, "kind")
             .groupBy("key").agg(F.collect_list("kind").alias("kinds"), F.collect_list("weight").alias("weights")))
    return keyed.join(found, "key", "left").drop("key")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 most: int = 5000) -> DataFrame:
    """(``id_col``, ``url_col``, text) of every row of ``pages``.

    The weights of the ``most`` common kinds of container are at hand in every task;
    those of any others are joined to the pages that have them.

    A null or empty page, or one without an article, has an empty text; repeated
    rows are read one by one. Other columns are ignored.
    """
    weights = stored(container_weights(pages, html_col), "html_text")
    common = {r.kind: r.weight for r in weights.orderBy(F.desc("n"), "kind").limit(most + 1).collect()}
    more = len(common) > most
    if more:
        common.popitem()
    learned = pages.sparkSession.sparkContext.broadcast(common)
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].cast("string").alias("url"), pages[html_col].cast("string").alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    if more:
        rows = _with_rare_weights(rows, weights.select("kind", "weight"), common)

    def extract(batches):
        for batch in batches:
            own = ([dict(zip(k or (), w or ())) for k, w in zip(batch.column("kinds").to_pylist(), batch.column("weights").to_pylist())]
                   if more else [{}] * len(batch))
            found = [main_text(page, {**learned.value, **rare} if rare else learned.value)
                     for page, rare in zip(texts_of(batch.column("html")), own)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), pa.array(found, pa.string())], ["id", "url", "text"])

    return rows.mapInArrow(extract, f"id {kind}, url string, text string").withColumnsRenamed(
        {"id": id_col, "url": url_col})
