"""Extracts the main text of web pages.

Markup says where a page's article is and what surely isn't part of it: menus, footers, adverts,
forms, scripts, comments. Pages without an article element leave loose blocks that markup doesn't
settle. For these the pages of a host are read together: the token streams of all blocks outside
articles are joined, a suffix array puts equal runs side by side, and a run that several pages
share is boilerplate. Blocks that it covers go, and unique ones stay. Hosts too large for one task
are read in groups of pages; there hashes of the runs tell which ones pages of any group share.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.llm.word_hashes import hash_windows, hash_words, split_words

#: At most so many hosts are dealt in groups, which bounds the table of them that every task gets.
_LARGE_HOSTS = 1_000_000
_PAGES = 500
MAIN, LOOSE, CHROME = "main", "loose", "chrome"
_DROPPED = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)")
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""")
_BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CHROME_TAGS = frozenset("aside button dialog fieldset footer form head header menu nav select textarea title".split())
_CHROME_NAMES = re.compile(r"""(?ix)\b(?:class|id|role)\s*=\s*["']?[^"'>]*(?<![a-z])(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|
    footer|masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sharing|sidebar|social|sponsored|subscribe)(?![a-z])""")


def blocks(page: str) -> list[tuple[str, str]]:
    """The text blocks of a page in order, each as main text, chrome or loose."""
    page = _DROPPED.sub("", page)
    out: list[tuple[str, str]] = []
    open_: list[tuple[str, str]] = []
    role, text, at = LOOSE, [], 0

    def close() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            out.append((role, words))
        text.clear()

    for tag in _TAG.finditer(page):
        text.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in _BLOCKS or name in _CHROME_TAGS:
            close()
        elif name == "br":
            text.append(" ")
        if not name or name in _VOID:
            continue
        if tag[1]:
            # An end tag also ends what was left open inside; one without a start has no effect.
            last = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if last is not None:
                if name not in _BLOCKS and name not in _CHROME_TAGS and any(role != o[1] for o in open_[last:]):
                    close()
                role = open_[last][1]
                del open_[last:]
            continue
        if name in ("article", "main") and role != CHROME:
            new = MAIN
        elif role == MAIN and name == "header":
            new = MAIN
        elif name in _CHROME_TAGS or (name not in ("html", "body", "p") and _CHROME_NAMES.search(tag[3] or "")):
            new = CHROME
        else:
            new = role
        if new != role:
            close()
        if name != "p":
            open_.append((name, role))
        role = new
    text.append(page[at:])
    close()
    return out


def shared_tokens(tokens: np.ndarray, pages: np.ndarray, length: int) -> np.ndarray:
    """Which tokens lie in a run of at least `length` tokens that two or more pages hold.

    The suffixes of the joined streams are ordered by their first `length` tokens, by doubling:
    the order by n tokens and the rank of the suffix n further give the order by 2 n.
    """
    n = len(tokens)
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64) + 1
    done = 1
    while done < length:
        step = min(done, length - done)
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:]
        rank = np.unique(rank * (n + 2) + after, return_inverse=True)[1].astype(np.int64) + 1
        done += step
    order = np.argsort(rank, kind="stable")
    whole = np.zeros(n, bool)
    whole[: max(n - length + 1, 0)] = pages[length - 1 :] == pages[: max(n - length + 1, 0)]
    order = order[whole[order]]
    # Equal runs stand side by side and in page order, so the first and last page tell if there are two.
    begins = np.flatnonzero(np.diff(rank[order], prepend=-1))
    sizes = np.diff(np.append(begins, len(order)))
    several = pages[order[begins]] != pages[order[begins + sizes - 1]] if len(order) else np.zeros(0, bool)
    return _covered(order[np.repeat(several, sizes)], n, length)


def _covered(starts: np.ndarray, n: int, length: int) -> np.ndarray:
    """Which of n tokens lie in the runs that begin at the starts."""
    cover = np.zeros(n + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + length, -1)
    return np.cumsum(cover[:-1]) > 0


def _runs(tokens: np.ndarray, pages: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of `length` tokens of one page begin, and their hashes."""
    hashes = hash_windows(tokens, length)
    starts = np.flatnonzero(pages[: len(hashes)] == pages[length - 1 :])
    return starts, hashes[starts].view(np.int64)


def _outside(found: list[list[tuple[str, str]]]) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray, np.ndarray]:
    """The blocks outside articles as (page, block), where the tokens of each begin, and the tokens with their pages."""
    outside = [(p, b) for p, own in enumerate(found) for b, (role, _) in enumerate(own) if role != MAIN]
    words = split_words(pa.array([found[p][b][1] for p, b in outside], pa.string()))
    return outside, words.offsets, hash_words(words), np.repeat(np.array([p for p, _ in outside], np.int64), words.counts())


def _group_runs(table: pa.Table, run: int, first: int) -> pa.Table:
    """The distinct runs outside articles by host and group, with the first and last page that has them.

    The group is null for pages with an article: their runs count, but none of their blocks is judged.
    """
    found = [blocks(page or "") for page in table["html"].to_pylist()]
    _, _, tokens, page_of = _outside(found)
    starts, hashes = _runs(tokens, page_of, run)
    page = page_of[starts]
    article = np.array([any(role == MAIN for role, _ in own) for own in found], bool)
    part = pa.array(table["part"].to_numpy()[page], mask=article[page])
    runs = pa.table({"host": table["host"].take(pa.array(page)), "part": part, "hash": hashes, "page": page + first})
    return runs.group_by(["host", "part", "hash"], use_threads=False).aggregate([("page", "min"), ("page", "max")])


def _host_texts(pages: list[str | None], run: int, shared: np.ndarray | None = None) -> list[str]:
    """The main texts of pages of one host; `shared` has the hashes of runs that its pages share if these are not all."""
    found = [blocks(page or "") for page in pages]
    outside, offsets, tokens, page_of = _outside(found)
    if shared is None:
        cover = shared_tokens(tokens, page_of, run)
    else:
        starts, hashes = _runs(tokens, page_of, run)
        cover = _covered(starts[np.isin(hashes, shared)], len(tokens), run)
    share = np.diff(np.concatenate([[0], np.cumsum(cover)])[offsets]) / np.maximum(np.diff(offsets), 1)
    boilerplate = {place for place, s in zip(outside, share) if s >= 0.5}
    texts = []
    for p, own in enumerate(found):
        article = any(role == MAIN for role, _ in own)
        keep = [text for b, (role, text) in enumerate(own)
                if role == MAIN or (not article and role == LOOSE and (p, b) not in boilerplate)]
        texts.append("\n".join(keep))
    return texts


def extract_text(pages: DataFrame, run: int = 5, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                 group_chars: int = 4_000_000) -> DataFrame:
    """The main text of each page as (id, url, text), one row for each input row.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by newlines in page order. Pages with an article or main element keep all of it but the
    chrome inside. Of other pages, loose blocks stay unless half of their words or more lie in runs
    of `run` words shared with other pages of the host.

    A null or empty page has an empty text; pages without a host are read together; repeated rows
    each get a row, and count as two pages. A host with more than group_chars characters is dealt
    in groups of about that size, so no host has to fit in one task; runs shared by pages of different
    groups count like those within one.
    """
    url = F.col(url_column)
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), url.alias("url"), F.col(html_column).alias("html"), host.alias("host"))
    total = rows.agg(F.sum(F.length("html"))).first()[0] or 0
    most = max(group_chars, total // _LARGE_HOSTS)
    large = rows.groupBy("host").agg(F.ceil(F.sum(F.length("html")) / most).cast("int").alias("groups")).where("groups > 1")
    dealt = rows.join(F.broadcast(large), "host", "left").withColumn("part", F.pmod(F.xxhash64("id", "url"), F.coalesce("groups", F.lit(1))))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a in range(0, len(batch), _PAGES):
                pages = pa.Table.from_batches([batch.slice(a, _PAGES)])
                yield from _group_runs(pages, run, first).select(["host", "part", "hash", "page_min", "page_max"]).to_batches()
                first += len(pages)

    found = dealt.where("groups > 1").select("host", "part", "html").mapInArrow(runs, "host string, part long, hash long, page_min long, page_max long")
    shared = (found.groupBy("host", "hash").agg(F.min("page_min").alias("low"), F.max("page_max").alias("high"), F.collect_set("part").alias("parts"))
              .where("low < high").select("host", F.explode("parts").alias("part"), "hash"))

    def extract(table: pa.Table, shared: pa.Table) -> pa.Table:
        large = table["groups"].null_count == 0
        texts = _host_texts(table["html"].to_pylist(), run, shared["hash"].to_numpy() if large else None)
        return pa.table({id_column: table["id"], "url": table["url"], "text": pa.array(texts, pa.string())})

    id_type = pages.schema[id_column].dataType.simpleString()
    return (dealt.groupBy("host", "part").cogroup(shared.groupBy("host", "part"))
            .applyInArrow(extract, f"`{id_column}` {id_type}, url string, text string"))
