"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is read as a stream of text blocks, each with the elements around it. A
host's wrapper is a regular expression without alternatives over such blocks: blocks
that follow each other more than once, alone or as a sequence, become a repeated
group, those that only some pages have become optional, and text that differs
between pages a slot. Pages of one shape are merged where they lie. The shapes
are then aligned with each other, those of most pages first, so a wrapper does
not depend on how pages are spread over tasks. It says which blocks hold the
article of pages that do not mark it themselves.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from math import isqrt

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select|button|object)\b(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>|[^<]+|<",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr math mi mn mo mrow mtext msub msup msubsup mfrac msqrt mroot mover munder".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_ENDS_PARAGRAPH = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements that never belong to an article, and names that mark others as such; "has-sidebar" and the like only describe a layout.
_FRAME_TAGS = set("nav footer aside form menu dialog head fieldset".split())
_FRAME_WORDS = (
    "ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|contentinfo|complementary|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|"
    "newsletter|notice|notification|pagination|popup|promo|related|replies|respond|search|share|sharing|sidebar|site-header|social|sponsor(?:ed)?|subscribe|toolbar|widget"
)
_FRAME_NAMES = re.compile(rf"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:{_FRAME_WORDS})(?:$|[\s_-])", re.I)
# Inside an article such a word must be the whole name or stand beside words of page parts: "related-posts", but not "related-work".
_FRAME_PART = re.compile(
    rf"(?<!\S)(?:(?:post|article|entry|page|site|user|reader|social|inline)[_-])*(?:{_FRAME_WORDS})"
    r"(?:[_-](?:area|articles?|banner|bar|block|box|buttons?|container|form|icons?|inner|links?|list|notice|posts?|section|sign-?up|slot|stories|tools|unit|wrap|wrapper))*(?!\S)",
    re.I,
)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_ARTICLE_TAGS = {"article", "main"}
_ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:main|article(?:-?body)?|post-?(?:body|content)|entry-?content)(?:$|[\s_-])", re.I)
# Blocks of wrappers that a task holds before it hands them on, and wrappers that it keeps at hand.
_BLOCKS_HELD = 200_000
_HELD = 2000
# Most blocks in one turn of a repeated group.
_LONGEST_TURN = 12
# Elements inside each other; deeper ones, mostly left open by mistake, count as part of the last, as in browsers.
_DEEPEST = 512


def read_blocks(page: str | None) -> list[tuple[str, str, int]]:
    """The text blocks of a page in order, as ``(path, text, characters in links)``.

    ``path`` names the block elements around the text, with ``!`` before those
    of the page's frame and ``*`` before those of the article.
    """
    stack: list[tuple[str, str]] = []
    blocks: list[tuple[str, str, int]] = []
    buffer: list[str] = []
    links = in_link = 0

    def flush() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(buffer)).split())
        if text:
            blocks.append(("/".join(step for _, step in stack), text, links))
        buffer.clear()
        links = 0

    for token in _TOKEN.finditer(page or ""):
        tag = token[3]
        if tag is None:
            if token[1] is None and token[0][:2] not in ("<!", "<?"):
                buffer.append(token[0])
                links += in_link * len(token[0])
            continue
        tag = tag.lower()
        if tag in _INLINE:
            if tag == "a":
                in_link = 0 if token[2] else 1
            continue
        if tag == "br" or (tag in _VOID and tag != "hr"):
            buffer.append(" " if tag == "br" else "")
            continue
        flush()
        in_link = 0
        if token[2]:
            for at in range(len(stack) - 1, -1, -1):
                if stack[at][0] == tag:
                    del stack[at:]
                    break
            continue
        if tag in _ENDS_PARAGRAPH and stack and stack[-1][0] == "p":
            stack.pop()
        if tag in _SIBLINGS and stack and stack[-1][0] in _SIBLINGS[tag]:
            while stack and stack[-1][0] in _SIBLINGS[tag]:
                stack.pop()
        if tag not in _VOID and len(stack) < _DEEPEST:
            stack.append((tag, _step(tag, token[4], stack)))
    flush()
    return blocks


def _step(tag: str, attributes: str, stack: list[tuple[str, str]]) -> str:
    names = " ".join("".join(m) for m in _NAMED.findall(attributes)) if attributes else ""
    inside = any(step[0] == "*" for _, step in stack)
    named = tag not in ("html", "body", *_ARTICLE_TAGS) and not (inside and tag in _HEADINGS) and (_FRAME_PART if inside else _FRAME_NAMES).search(names)
    if tag in _FRAME_TAGS or (tag == "header" and not inside) or named:
        mark = "!"
    else:
        mark = "*" if tag in _ARTICLE_TAGS or _ARTICLE_NAMES.search(names) else ""
    return mark + tag + ("." + re.sub(r"\d+", "0", names.split()[0]) if names.split() else "")


def _short(text: str) -> str:
    """A text to compare with others: itself, or a digest if it is long."""
    return text if len(text) <= 100 else xxhash.xxh3_128_hexdigest(text.encode(errors="surrogatepass"))


def wrapper_of(page: str | None) -> list[dict]:
    """A page's blocks as a wrapper that matches it alone, apart from the turns of its repeated groups."""
    items: list[dict] = []
    for path, text, links in read_blocks(page):
        _add(items, {"path": path, "pages": 1, "optional": False, "repeated": False, "text": _short(text), "chars": len(text), "links": links})
    return items


def _add(items: list[dict], item: dict) -> None:
    """Append an item; if it completes one more turn of the items before it, both turns become one repeated group."""
    if items and items[-1]["path"] == item["path"]:
        items[-1] = dict(_turns(items[-1], item), text=None)
        return
    items.append(item)
    for n in range(2, min(_LONGEST_TURN, len(items) // 2) + 1):
        if items[-1 - n]["path"] == item["path"] and all(items[-k]["path"] == items[-k - n]["path"] for k in range(2, n + 1)):
            items[-2 * n :] = [_turns(x, y) for x, y in zip(items[-2 * n : -n], items[-n:])]
            return


def _turns(x: dict, y: dict) -> dict:
    """Two turns of a block in the same pages. Its text is that of both, so a list that never changes stays constant."""
    text = None if x["text"] is None or y["text"] is None else _short(f"{x['text']}\n{y['text']}")
    optional = x["optional"] and y["optional"]
    return dict(_joined(x, y), pages=max(x["pages"], y["pages"]), optional=optional, repeated=True, text=text)


def align(a: list[dict], b: list[dict]) -> list[dict]:
    """The wrapper that matches what either of two wrappers matches."""
    if not a or not b:
        return [dict(item, optional=True) for item in a or b]
    if [x["path"] for x in a] == [x["path"] for x in b]:
        return [_joined(x, y) for x, y in zip(a, b)]
    matched = [*_matches([x["path"] for x in a], [x["path"] for x in b]), (len(a), len(b))]
    aligned: list[dict] = []
    i = j = 0
    for next_i, next_j in matched:
        aligned += [dict(item, optional=True) for item in (*a[i:next_i], *b[j:next_j])]
        if next_i < len(a):
            aligned.append(_joined(a[next_i], b[next_j]))
        i, j = next_i + 1, next_j + 1
    out: list[dict] = []
    for item in aligned:
        # A mismatch beside equal blocks is one more turn of a repeated group.
        _add(out, item)
    return out


def _matches(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of equal paths in both lists, in order and as many as possible."""
    start, end = 0, 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    inner = _longest_common(a[start : len(a) - end], b[start : len(b) - end])
    return [(k, k) for k in range(start)] + [(start + i, start + j) for i, j in inner] + [(len(a) - k, len(b) - k) for k in range(end, 0, -1)]


def _longest_common(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """The places of a longest common subsequence.

    For each place in ``a``, the bits of one number say where the common length of what
    follows grows along ``b``, counted from its end. Only every so many of these numbers
    are kept, the others worked out again when needed, so long pages take little memory.
    """
    n, m = len(a), len(b)
    places: dict[str, list[int]] = {}
    for j, path in enumerate(b):
        places.setdefault(path, []).append(m - 1 - j)
    every = isqrt(n) + 1
    full = (1 << m) - 1

    @lru_cache(maxsize=256)
    def bits(path: str) -> int:
        marked = bytearray(m // 8 + 1)
        for at in places.get(path, ()):
            marked[at >> 3] |= 1 << (at & 7)
        return int.from_bytes(marked, "little")

    def before(row: int, path: str) -> int:
        equal = row & bits(path)
        return ((row + equal) | (row - equal)) & full if equal else row

    kept = {n: full}
    row = full
    for i in range(n - 1, -1, -1):
        row = before(row, a[i])
        if i % every == 0:
            kept[i] = row
    rows: dict[int, int] = {}

    def common(i: int, j: int) -> int:
        """The common length of ``a[i:]`` and ``b[j:]``."""
        return m - j - (rows[i] & ((1 << (m - j)) - 1)).bit_count()

    same = []
    i = j = 0
    while i < n and j < m:
        if i + 1 not in rows or i not in rows:
            last = min(n, i - i % every + every)
            rows = {last: kept[last]}
            for k in range(last - 1, i - 1, -1):
                rows[k] = before(rows[k + 1], a[k])
        if a[i] == b[j]:
            same.append((i, j))
            i, j = i + 1, j + 1
        elif common(i + 1, j) >= common(i, j + 1):
            i += 1
        else:
            j += 1
    return same


def _joined(x: dict, y: dict) -> dict:
    return {
        "path": x["path"],
        "pages": x["pages"] + y["pages"],
        "optional": x["optional"] or y["optional"],
        "repeated": x["repeated"] or y["repeated"],
        "text": x["text"] if x["text"] == y["text"] else None,
        "chars": x["chars"] + y["chars"],
        "links": x["links"] + y["links"],
    }


def _frames_around(path: str) -> int | None:
    """How many frame elements lie around the innermost article mark of a path; None without a mark or for a frame inside it."""
    marks = [step[0] for step in path.split("/") if step[:1] in ("!", "*")]
    return marks.count("!") if marks and marks[-1] == "*" else None


def slot_paths(wrapper: list[dict]) -> tuple[set[str], set[str]]:
    """The paths outside the frame that hold more text than links: the slots of a host's pages, and the others.

    Text that stays the same on three pages or more is no slot.
    """
    content = [x for x in wrapper if not any(step.startswith("!") for step in x["path"].split("/")) and 2 * x["links"] < x["chars"]]
    slots = {x["path"] for x in content if x["text"] is None or x["pages"] < 3}
    return slots, {x["path"] for x in content} - slots


def main_text(blocks: list[tuple[str, str, int]], slots: set[str], constant: set[str]) -> str:
    """The article among a page's blocks.

    If the page marks articles, it is the blocks in them. A wrapper around the
    whole page may look like a part of the frame, while teasers and comments
    are marked articles in such a part, so the marks with the fewest frame
    elements around them count. Other pages are read by their host's ``slots``.
    ``constant`` text is the template around those; on a page without any slot,
    as where all pages are copies, it is the article.
    """
    frames = {path: _frames_around(path) for path, _, _ in blocks}
    fewest = min((n for n in frames.values() if n is not None), default=None)
    if fewest is not None:
        chosen = {path for path, n in frames.items() if n == fewest}
    else:
        chosen = constant if slots.isdisjoint(frames) else slots
    return " ".join(text for path, text, _ in blocks if path in chosen)


def fold(wrappers: Iterable[list[dict]]) -> list[dict]:
    """One wrapper for all pages of the given ones, whatever their order."""
    shapes: dict[tuple[str, ...], list[dict]] = {}
    for wrapper in wrappers:
        _merge(shapes, tuple(x["path"] for x in wrapper), wrapper)
    common_first = sorted(shapes.items(), key=lambda shape: (-max((x["pages"] for x in shape[1]), default=0), shape[0]))
    return reduce(align, (wrapper for _, wrapper in common_first)) if shapes else []


def _merge(held: dict, key: tuple, wrapper: list[dict]) -> None:
    held[key] = [_joined(x, y) for x, y in zip(held[key], wrapper)] if key in held else wrapper


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, wrapper)`` from all ``(host, html)`` rows; a wrapper is kept as JSON."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list[dict]] = {}
        blocks = 0

        def emit() -> pa.RecordBatch:
            hosts, shapes = pa.array([key[0] for key in held], pa.string()), pa.array(["\n".join(key[1:]) for key in held], pa.string())
            return pa.RecordBatch.from_arrays([hosts, shapes, pa.array(map(json.dumps, held.values()), pa.string())], ["host", "shape", "wrapper"])

        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                wrapper = wrapper_of(page.as_py())
                key = (host, *(x["path"] for x in wrapper))
                blocks += 0 if key in held else len(key)
                _merge(held, key, wrapper)
                if blocks >= _BLOCKS_HELD:
                    yield emit()
                    held.clear()
                    blocks = 0
        yield emit()

    def folded(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": part["host"].iloc[:1], "wrapper": [json.dumps(fold(map(json.loads, part["wrapper"])))]})

    parts = pages.select("host", "html").mapInArrow(merged, "host string, shape string, wrapper string")
    # Two steps, so that a host with very many shapes is not folded in one go; pages of one shape always meet in the first.
    shared = parts.select("host", "wrapper", F.pmod(F.xxhash64("shape"), F.lit(64)).alias("share"))
    some = shared.groupBy("host", "share").applyInPandas(folded, "host string, wrapper string")
    return some.groupBy("host").applyInPandas(folded, "host string, wrapper string")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, url, text)``: the article of each page without the page's frame, its blocks joined by spaces.

    A NULL or empty page has an empty text. Pages without a readable host share
    one wrapper. Each row gives one row, whether or not its id repeats.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    # Written first, so the planner knows its size and broadcasts it only if it is small.
    wrappers = materialize(infer_wrappers(rows), "page-wrappers")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[set[str], set[str]]] = {}
        for batch in batches:
            texts = []
            for page, wrapper in zip(batch.column(2), batch.column(3).to_pylist()):
                if wrapper not in known:
                    if len(known) >= _HELD:
                        known.clear()
                    known[wrapper] = slot_paths(json.loads(wrapper))
                texts.append(main_text(read_blocks(page.as_py()), *known[wrapper]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["id", "url", "text"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.join(wrappers, "host").select("id", "url", "html", "wrapper").mapInArrow(extracted, f"id {id_type}, url string, text string")
