"""Main text of web pages by the distribution of text over blocks of lines.

Markup is stripped into one line per block element. The text lengths of a few
lines in a row are summed; the article starts where these sums surge and ends
where they dive to nothing. Menus, adverts and other page furniture that the
markup names have no weight, nor have links.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Comments and single tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*+>"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>",
    re.S | re.I,
)
# Elements without readable text. Only code goes on to the end of the page if its end tag is missing.
CODE = ("script", "style")
UNREAD = {
    name: re.compile(rf"</{name}\s*+>", re.I)
    for name in (*CODE, *"noscript template textarea title iframe object svg math select button".split())
}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
MAIN = {"article", "main"}
FURNITURE = set("nav footer aside menu dialog header".split())
NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s\"'>]+))", re.I)
# Words of a class, id or role that mark page furniture: what is never the article, what readers wrote, and the rest.
ADVERTS = set("ad ads advert adverts advertisement advertising consent cookie cookies sponsored".split())
COMMENTS = set("comment comments disqus replies respond".split())
OTHERS = set(
    "banner breadcrumb breadcrumbs footer login masthead menu modal nav navbar navigation newsletter notice popup promo "
    "related search share sharing sidebar signup social subscribe toolbar widget".split()
)
# Words that say nothing about what an element holds, and those of containers that hold furniture besides the article.
PARTS = set(
    "area article block body bottom box container content entry form inner item left list main page post reader right "
    "section site story thread top user wrapper".split()
)
AROUND = set("and columns has layout no template with without".split())
NEVER, ALONE, MINOR = 1, 2, 3


def furniture_kind(name: str, rest: str) -> int:
    """0 for no furniture, else when the element may hold the article after all.

    That is ``NEVER``, ``ALONE`` (if nothing else on the page has text) or
    ``MINOR`` (if it has most of the page's text).
    """
    if name in FURNITURE:
        return NEVER
    kinds = [MINOR] if name == "form" else []
    for values in NAMED.findall(rest):
        for token in "".join(values).lower().split():
            words = set(re.split(r"[^a-z]+", token)) - PARTS - {""}
            if words <= ADVERTS | COMMENTS | OTHERS:
                kinds += [NEVER] if words & ADVERTS else [ALONE] if words & COMMENTS else [MINOR] if words else []
            elif words & (ADVERTS | COMMENTS | OTHERS) and not words & AROUND:
                kinds.append(MINOR)
    return min(kinds, default=0)


def tags(page: str) -> Iterator[tuple[int, int, re.Match]]:
    """Start, end and match of all markup; an element without readable text is one piece, from its start to its end tag."""
    at, unclosed = 0, set()
    while tag := MARKUP.search(page, at):
        at, name = tag.end(), (tag["name"] or "").lower()
        if name in UNREAD and not tag["end"] and name not in unclosed and (name in CODE or not tag["rest"].endswith("/")):
            if end := UNREAD[name].search(page, at):
                at = end.end()
            elif name in CODE:
                at = len(page)
            else:
                unclosed.add(name)
        yield tag.start(), at, tag


def page_lines(page: str) -> list[tuple[str, int]]:
    """Text and weight of each block of a page, in order.

    The weight counts the characters outside links. Furniture is left out; if
    the page marks an article, so is all outside of it, and links in it weigh like other text.
    """
    lines: list[tuple[str, int, int, bool]] = []  # text, weight, furniture around it, inside a marked article
    furniture = [(0, 0, "")]  # kind, furniture around it, element; the first is the page
    # Open blocks: name, furniture, inside a marked article, whether a link was open before.
    opened: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]
    names: Counter[str] = Counter()
    parts: list[str] = []
    weight = links = at = 0

    def close() -> None:
        nonlocal weight
        if text := " ".join("".join(parts).split()):
            lines.append((text, weight, *opened[-1][1:3]))
        parts.clear()
        weight = 0

    def leave() -> None:
        nonlocal links
        name, inside, _, before = opened.pop()
        names[name] -= 1
        if inside != opened[-1][1]:
            links = before

    for start, end, tag in tags(page):
        if start > at:
            text = html.unescape(page[at:start])
            parts.append(text)
            weight += 0 if links else len(text.strip())
        at = end
        name, ends, rest = (tag["name"] or "").lower(), bool(tag["end"]), tag["rest"] or ""
        before = links
        if name == "a":
            links = 0 if ends else 1
        if not name or name in UNREAD:
            continue
        kind = 0 if ends or name in VOID or name in ("html", "body") else furniture_kind(name, rest)
        if name in INLINE and not kind and not names[name] and opened[-1][0] not in INLINE:
            continue
        if name not in INLINE or kind or ends and opened[-1][0] == name:
            close()
        if ends:
            while names[name]:
                last = opened[-1][0]
                leave()
                if last == name:
                    break
        elif name not in VOID:
            if opened[-1][0] == "p" and name not in INLINE or opened[-1][0] == name == "li":
                leave()  # their end tags may be left out
            _, inside, marked, _ = opened[-1]
            if name == "header" and marked:
                kind = furniture_kind("", rest)
            if name in MAIN and not kind:
                # A menu or header that holds an article was never closed.
                inside = 0 if name == "main" or furniture[inside][2] in ("nav", "header") else inside
                marked = True
            elif kind:
                furniture.append((kind, inside, name))
                inside = len(furniture) - 1
            opened.append((name, inside, marked, before))
            names[name] += 1
    text = html.unescape(page[at:])
    parts.append(text)
    weight += 0 if links else len(text.strip())
    close()
    skipped = skipped_furniture(furniture, lines)
    marked = any(inside and not skipped[k] for _, _, k, inside in lines)
    return [(text, len(text) if marked else w) for text, w, k, inside in lines if not skipped[k] and (inside or not marked)]


def skipped_furniture(furniture: list[tuple[int, int, str]], lines: list[tuple[str, int, int, bool]]) -> list[bool]:
    """Whether each piece of ``furniture`` is left out, by its kind and its part of the page's text."""
    never, readers = [False], [False]
    for kind, around, _ in furniture[1:]:
        never.append(never[around] or kind == NEVER)
        readers.append(readers[around] or kind == ALONE)
    alone = not any(weight for _, weight, k, _ in lines if not never[k] and not readers[k])
    skipped = [n or r and not alone for n, r in zip(never, readers)]
    held = [0] * len(furniture)
    for _, weight, k, _ in lines:
        held[k] += 0 if skipped[k] else weight
    for k in range(len(furniture) - 1, 0, -1):
        held[furniture[k][1]] += held[k]
    for k, (kind, around, _) in enumerate(furniture[1:], 1):
        skipped[k] = skipped[k] or skipped[around] or kind == MINOR and 2 * held[k] <= held[0]
    return skipped


def main_text(page: str | None, window: int = 3, share: float = 0.2, surge: int = 80) -> str:
    """The text between surge and dive; empty for a null page or one without text.

    A stretch starts at the first line with weight after ``window`` lines without
    any and lasts until the next such gap. It is a surge if it weighs ``surge``
    characters or ``share`` of the heaviest one. All stretches with weight stay
    from the first surge to the last.
    """
    stretches: list[tuple[int, list[str]]] = []
    lines = page_lines(page or "")
    sums = [sum(w for _, w in lines[i : i + window]) for i in range(len(lines))]
    weight, kept = 0, []
    for (text, own), ahead in zip(lines, sums):
        if not ahead:  # a dive: nothing in this line and the next ones
            if weight:
                stretches.append((weight, kept))
            weight, kept = 0, []
        else:
            kept.append(text)
            weight += own
    if weight:
        stretches.append((weight, kept))
    least = min(surge, share * max((w for w, _ in stretches), default=0))
    surges = [i for i, (w, _) in enumerate(stretches) if w >= least]
    return " ".join(text for _, texts in stretches[surges[0] : surges[-1] + 1] for text in texts) if surges else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text of every row of ``pages`` (page_id, url, html)."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return pages.select("page_id", "url", "html").mapInArrow(task, schema)
