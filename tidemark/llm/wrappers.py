"""Main text of web pages through wrappers inferred per host.

A page is a stream of tags and text slots.  Repeated groups fold into one item,
which leaves a short outline.  The outlines of a host are aligned one after the
other: items they share stay, the others become optional, and a group that some
page repeats stands for its single use as well.  The result is a regular
expression without unions, the host's wrapper.  Whether a slot holds main text
or page frame is settled by all pages of the wrapper together, so a page with
broken markup follows its siblings.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize
from tidemark.sources.tables import read_table

#: Elements whose content is never text of the page.  Raw text runs to the end of the page if its end tag is missing;
#: the others hide nothing then, and the last two cannot hold their own kind.
RAW, HIDDEN, SINGLE = "script style textarea iframe title".split(), "noscript template svg object".split(), "select button".split()
#: Elements of the head without content; the head itself ends wherever text begins.
HEAD = "head meta link base".split()
#: Elements that frame the main text.
FRAME = "nav footer aside form header dialog menu".split()
#: Those of them that never stand around the whole page.
ASIDE = "nav footer aside dialog menu".split()
#: Whole names in class, id or role that mark a frame; has-sidebar or no-comments only describe the page.
FRAME_NAMES = """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
disclaimer footer header menu modal nav navbar navigation newsletter notice popup promo related replies share sidebar
social sponsor sponsored subscribe toolbar widget
ad-banner ad-container ad-slot comment-body comment-list comments-area cookie-banner cookie-consent cookie-notice main-menu
main-nav main-navigation nav-menu newsletter-signup page-footer related-articles related-posts share-buttons site-footer
site-header site-nav site-navigation social-links social-share widget-area""".split()
#: Those of them that mark an article as an answer to the page's own.
ANSWERS = "comment comments comment-body reply replies".split()
#: Elements that stand inside a line; all others end a block.
INLINE = """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike
strong sub sup time tt u var wbr""".split()
#: Elements without an end tag.
VOID = "area base br col embed hr img input link meta source track wbr".split()

_PART = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^>]*/>|<({'|'.join(RAW)})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|"
    rf"<({'|'.join(HIDDEN)})(?=[\s/>])[^>]*>.*?</\2\s*>|<({'|'.join(SINGLE)})(?=[\s/>])[^>]*>(?:(?!<\3[\s/>]).)*?</\3\s*>|<[!?][^>]*>|"
    r"<(?P<end>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<rest>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+|[^<>]*)>", re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_REPEAT = re.compile(r"(.{1,24}?)\1+", re.S)
_SPACE = re.compile(r"\s+")
TEXT, KEEP, DROP = "#", "+", "-"


@dataclass
class Page:
    """Tokens of a page and, for each text slot, its text, its block and its own verdict (KEEP or DROP)."""
    tokens: list[str] = field(default_factory=list)
    texts: dict[int, tuple[str, int, str]] = field(default_factory=dict)


def around_article(articles: list[tuple[str, bool, bool, list[int]]]) -> set[int]:
    """The would-be frames around the page's article: the first in its main element, that element, or the first at all."""
    mains = [a for a in articles if a[0] == "main"]
    inner = [a for a in articles if a[0] == "article" and not a[2] and (a[1] or not mains)]
    return set(next((frames for *_, frames in [*inner, *mains, *articles]), []))


def read_page(source: str) -> Page:
    """Split a page into tokens; text counts as framed by the elements it stands in, but not by those around the article."""
    page, open_tags, at, block = Page(), [], 0, 0
    frames: dict[int, list[int]] = {}  # the frames around each text slot, by the place of their tag
    articles: list[tuple[str, bool, bool, list[int]]] = []  # name, whether in a main and in a nav or the like, frames around it
    inside = re.search(r"<(?:article|main)\b", source, re.I) is not None

    def text(part: str) -> None:
        if not part.strip():
            if part and page.tokens and page.tokens[-1] == TEXT:
                slot = len(page.tokens) - 1
                page.texts[slot] = (page.texts[slot][0] + part, *page.texts[slot][1:])
            elif part and page.texts:
                spaces.add(len(page.tokens))
            return
        frames[len(page.tokens)] = [k for _, f, _, k in open_tags if f]
        page.texts[len(page.tokens)] = (part, block, DROP if inside and not any(m for _, _, m, _ in open_tags) else KEEP)
        page.tokens.append(TEXT)

    spaces: set[int] = set()
    for found in _PART.finditer(source):
        text(source[at:found.start()])
        at = found.end()
        name = (found["name"] or "").lower()
        if not name or name in HEAD:
            continue
        if name not in INLINE:
            block += 1
        if found["end"]:
            page.tokens.append(f"</{name}>")
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == name:
                    del open_tags[k:]
                    break
            continue
        named = " ".join(v for m in _NAMED.findall(found["rest"]) for v in m if v).lower()
        words = re.findall(r"[a-z]+", named)
        page.tokens.append(f"<{name} {' '.join(words)}>" if words else f"<{name}>")
        if name not in VOID and name not in INLINE + ["p", "li", "td", "tr"] or words and name not in VOID:
            main = name in ("article", "main")
            kept_header = name == "header" and any(m for _, _, m, _ in open_tags)
            names = named.replace("_", "-").split()
            framed = name in FRAME and not kept_header or name not in ("html", "body") and any(
                n in (ANSWERS if main else FRAME_NAMES) for n in names)
            if main and not framed:
                articles.append((name, any(n == "main" for n, _, _, _ in open_tags), any(n in ASIDE for n, _, _, _ in open_tags),
                                 [k for _, f, _, k in open_tags if f]))
            open_tags.append((name, framed, main, at))
    text(source[at:])
    around = around_article(articles)
    for slot, tags in frames.items():
        if not around.issuperset(tags):
            page.texts[slot] = (*page.texts[slot][:2], DROP)
    for slot in spaces:  # white space between inline elements parts their words
        if slot + 1 in page.texts or slot in page.texts:
            k = slot if slot in page.texts else slot + 1
            page.texts[k] = (" " + page.texts[k][0], *page.texts[k][1:])
    return page


def outline(page: Page) -> list[tuple[str, int, int]]:
    """Items (name, first token, end) after folding repeated groups; slots carry their verdict."""
    names = [TEXT + page.texts[i][2] if t == TEXT else t for i, t in enumerate(page.tokens)]
    items = [(n, i, i + 1) for i, n in enumerate(names)]
    while True:
        codes: dict[str, str] = {}
        line = "".join(codes.setdefault(n, chr(0x100 + len(codes))) for n, _, _ in items)
        folded, at = [], 0
        for found in _REPEAT.finditer(line):
            folded += items[at:found.start()]
            body = [n for n, _, _ in items[found.start():found.start() + len(found[1])]]
            name = body[0] if len(body) == 1 and body[0].startswith("(") else f"({' '.join(body)})+"
            folded.append((name, items[found.start()][1], items[found.end() - 1][2]))
            at = found.end()
        if not at:
            return items
        items = folded + items[at:]


def bare(name: str) -> str:
    """An item without verdicts; a group reads like its single use."""
    return name.replace(TEXT + KEEP, TEXT).replace(TEXT + DROP, TEXT)


def join_outlines(outlines: list[tuple[list[str], int]]) -> tuple[str, list[list[str]]]:
    """Wrapper of outlines (items, pages), and the settled verdict of each item of each outline.

    A verdict is KEEP or DROP where nine tenths of the pages agree, else empty: the page's own counts.
    """
    wrapper: list[str] = []
    optional: list[bool] = []
    votes: list[Counter] = []
    places: list[list[int]] = []
    groups = {bare(n) for items, _ in outlines for n in items if n.startswith("(")}
    single = {g[1:-2]: g for g in groups}
    ids: list[int] = []  # stable identity of each wrapper item while others are inserted
    for items, pages in sorted(outlines, key=lambda o: (-o[1], o[0])):
        names, spans, k = [], [], 0
        while k < len(items):  # the single use of a group that repeats elsewhere
            size = next((n for n in range(min(12, len(items) - k), 0, -1)
                         if " ".join(map(bare, items[k:k + n])) in single), 0)
            names.append(single[" ".join(map(bare, items[k:k + size]))] if size else bare(items[k]))
            spans.append((k, k + max(size, 1)))
            k += max(size, 1)
        fresh_names, fresh_ids, fresh_optional, place = [], [], [], [0] * len(items)
        first = not wrapper

        def put(j: int, identity: int) -> None:
            marks = Counter(re.findall(r"#([+-])", " ".join(items[slice(*spans[j])])))
            if len(marks) == 1:
                votes[identity][next(iter(marks))] += pages
            place[slice(*spans[j])] = [identity] * (spans[j][1] - spans[j][0])

        for what, a, b, c, d in SequenceMatcher(None, wrapper, names, autojunk=False).get_opcodes():
            fresh_names += wrapper[a:b]
            fresh_ids += ids[a:b]
            fresh_optional += optional[a:b] if what == "equal" else [True] * (b - a)
            if what == "equal":
                for i, j in zip(range(a, b), range(c, d)):
                    put(j, ids[i])
                continue
            for j in range(c, d):
                votes.append(Counter())
                fresh_names.append(names[j])
                fresh_ids.append(len(votes) - 1)
                fresh_optional.append(not first)
                put(j, len(votes) - 1)
        wrapper, ids, optional = fresh_names, fresh_ids, fresh_optional
        places.append(place)
    settled = [next((m for m, n in v.items() if n >= 0.9 * v.total()), "") for v in votes]
    order = sorted(range(len(outlines)), key=lambda k: (-outlines[k][1], outlines[k][0]))
    verdicts: list[list[str]] = [[]] * len(outlines)
    for k, place in zip(order, places):
        verdicts[k] = [settled[i] for i in place]
    return " ".join(f"({n})?" if o else n for n, o in zip(wrapper, optional)), verdicts


def page_slots(source: str) -> tuple[str, list[tuple[int, int, str, str]]]:
    """A page's outline (a line per item) and its text slots: item, block, own verdict, decoded text."""
    page = read_page(source)
    items = outline(page)
    slots = [(k, page.texts[i][1], page.texts[i][2], html.unescape(page.texts[i][0]))
             for k, (_, start, end) in enumerate(items) for i in range(start, end) if i in page.texts]
    return "\n".join(n for n, _, _ in items), slots


def main_text(slots: list[tuple[int, int, str, str]], verdicts: str) -> str:
    """Main text of a page, one line per block; ``verdicts`` has a character per item, blank where the page's own counts."""
    blocks: dict[int, list[str]] = {}
    for item, block, own, text in slots:
        settled = verdicts[item] if item < len(verdicts) else " "
        if (own if settled == " " else settled) == KEEP:
            blocks.setdefault(block, []).append(text)
    lines = (_SPACE.sub(" ", "".join(parts)).strip() for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, together: int = 256) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    NULL or empty html gives empty text.  The host is the part of the url between its slashes;
    pages without one share a host.  Only distinct outlines are aligned, at most about
    ``together`` at a time, so a host with any number of pages stays in bounds.
    """
    @F.pandas_udf("string")
    def outlined(sources: pd.Series) -> pd.Series:
        return sources.map(lambda s: page_slots(s)[0])

    @F.pandas_udf("outline string, slots array<struct<item: int, block: int, own: string, text: string>>")
    def parsed(sources: pd.Series) -> pd.DataFrame:
        rows = [page_slots(s) for s in sources]
        keys = ("item", "block", "own", "text")
        return pd.DataFrame({"outline": [o for o, _ in rows], "slots": [[dict(zip(keys, slot)) for slot in slots] for _, slots in rows]})

    @F.pandas_udf("string")
    def assembled(slots: pd.Series, verdicts: pd.Series) -> pd.Series:
        return pd.Series([main_text([tuple(slot.values()) for slot in row], v or "") for row, v in zip(slots, verdicts)], dtype=object)

    def infer(group: pd.DataFrame) -> pd.DataFrame:
        outlines = [(o.split("\n"), int(n)) for o, n in zip(group["outline"], group["pages"])]
        _, verdicts = join_outlines(outlines)
        return pd.DataFrame({"host": group["host"], "outline_hash": group["outline_hash"],
                             "verdicts": ["".join(v or " " for v in row) for row in verdicts]})

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                        F.lower(F.coalesce(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1), F.lit(""))).alias("host"))
    seen = materialize(
        rows.select("host", outlined("html").alias("outline"))
        .groupBy("host", "outline").agg(F.count(F.lit(1)).alias("pages"))
        .withColumn("outline_hash", F.xxhash64("outline")), "outlines")
    parts = seen.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / together).alias("parts"))
    settled = seen.join(parts, "host").withColumn("part", F.pmod("outline_hash", "parts")).groupBy("host", "part").applyInPandas(
        infer, "host string, outline_hash long, verdicts string")
    keyed = rows.select("page_id", "url", "host", parsed("html").alias("page")).select(
        "page_id", "url", "host", F.xxhash64("page.outline").alias("outline_hash"), "page.slots")
    return keyed.join(materialize(settled, "verdicts"), ["host", "outline_hash"], "left").select(
        "page_id", "url", assembled("slots", "verdicts").alias("text"))


def page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
