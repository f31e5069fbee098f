"""Main text of web pages by wrapper induction.

Pages of one host come from few templates.  Their DOM trees are aligned by
simple tree matching, which pairs children in order so that most nodes match.
Nodes with the same text on several different pages belong to the template; all
others are slots, also those that only one page has.  The smallest part of the tree that holds all slots,
without menus, adverts and the like, is where the host keeps its articles.

Each task aligns its own pages, and their templates are aligned in parts before
those of a whole host, so no task sees more than its share of a large host.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay_spark.llm.html_trees import Node, read_html
from assay_spark.plans.output import write_table
from assay_spark.session import work_path

VARIES = -1
PARTS = 256  # a host's templates are first aligned in so many parts
ARTICLE = {"article", "main"}


def outline(node: Node) -> list:
    """A page's tree as [label, text key, children, text length] without boilerplate.  Like-labelled
    siblings are one node, so the tree stays small however long the page is."""
    children: dict[str, list] = {}
    for child in node.children:
        if not child.boilerplate:
            new = outline(child)
            children[new[0]] = merge(children[new[0]], new, same_page=True) if new[0] in children else new
    text = "\n".join(node.texts)
    return [node.label, zlib.crc32(text.encode("utf-8", "replace")) if text else 0, list(children.values()), len(text)]


def page_template(page: str) -> list:
    """A page's tree as [label, text key, children, first, last].  The last two are the smallest and
    largest key of the pages that hold the node's text, so they differ if several pages do.

    For each node, a page's key is its longest text elsewhere, or 0 if it has none.
    Copies that differ in a date or a counter thus count as one page.
    """
    tree = outline(read_html(page)[0])
    nodes = [tree]
    for node in nodes:
        nodes += node[2]
    longest = sorted(((node[3], node[1], i) for i, node in enumerate(nodes) if node[1]), reverse=True)[:2] + [(0, 0, -1)] * 2
    for i, node in enumerate(nodes):
        key = longest[i == longest[0][2]][1] if node[1] else 0
        node[3:] = [key, key]
    return tree


def matching(a: list, b: list) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the most nodes that two trees of equal label can pair in order,
    and the pairs of their children."""
    rows, columns = a[2], b[2]
    if [x[0] for x in rows] == [x[0] for x in columns]:
        return 1 + sum(matching(x, y)[0] for x, y in zip(rows, columns)), [(i, i) for i in range(len(rows))]
    best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    value = {}
    for i, x in enumerate(rows):
        for j, y in enumerate(columns):
            value[i, j] = matching(x, y)[0] if x[0] == y[0] else 0
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + value[i, j])
    pairs, i, j = [], len(rows), len(columns)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return 1 + best[-1][-1], pairs[::-1]


def span(a: list[int], b: list[int]) -> list[int]:
    """The first and last page key of two pairs of them; 0 stands for none."""
    return [min(a[0] or b[0], b[0] or a[0]), max(a[1], b[1])]


def merge(a: list, b: list, same_page: bool = False) -> list:
    """The template of two trees of equal label.  A node's text key is kept if both have the
    same, and is VARIES otherwise; nodes that only one tree has stay in their place."""
    if same_page:
        key, held = zlib.crc32(f"{a[1]} {b[1]}".encode()) if b[1] else a[1], [a[3] + b[3]]
    else:
        key, held = a[1] if a[1] == b[1] else VARIES, span(a[3:], b[3:])
    children, i, j = [], 0, 0
    for x, y in matching(a, b)[1]:
        children += a[2][i:x] + b[2][j:y] + [merge(a[2][x], b[2][y], same_page)]
        i, j = x + 1, y + 1
    return [a[0], key, children + a[2][i:] + b[2][j:], *held]


def wrapper(template: list) -> dict:
    """Where a template keeps content: the path of labels to the part that holds all slots,
    and the paths of nodes with the same text on several pages, which are left out of it."""
    found: dict[tuple, list] = {}

    def walk(node: list, path: tuple) -> None:
        if node[1]:
            key, *held = found.get(path, [node[1], *node[3:]])
            found[path] = [key if key == node[1] else VARIES, *span(held, node[3:])]
        for child in node[2]:
            walk(child, (*path, child[0]))

    walk(template, ())
    constant = {path for path, (key, first, last) in found.items() if key != VARIES and first != last}
    slots = [path for path in found if path not in constant]
    in_article = lambda path: any(label.split(".")[0] in ARTICLE for label in path)
    slots = [path for path in slots if in_article(path)] or slots
    part = list(slots[0]) if slots else []
    for path in slots[1:]:
        while part and list(path[: len(part)]) != part:
            part.pop()
    article = [i for i, label in enumerate(part) if label.split(".")[0] in ARTICLE]
    if article:
        part = part[: article[0] + 1]
    return {"part": part, "constant": sorted(p for p in constant if not in_article(p))}


@lru_cache(maxsize=1024)
def read_wrapper(text: str) -> tuple[list[str], set[tuple]]:
    known = json.loads(text)
    return known["part"], {tuple(p) for p in known["constant"]}


def main_text(page: str, part: list[str], constant: set[tuple]) -> str:
    """The page's blocks inside ``part``, or anywhere if it has no such part, without
    boilerplate and constant nodes."""
    found, inside = [], []
    for text, around in read_html(page)[1]:
        if not around[-1].boilerplate:
            path = tuple(node.label for node in around[1:])
            if path not in constant:
                found.append(text)
                if list(path[: len(part)]) == part:
                    inside.append(text)
    return "\n".join(inside or found)


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, wrapper) of every host of ``pages`` (host, html)."""

    def gather(rows: Iterator[tuple[str, list]]) -> pd.DataFrame:
        templates: dict[str, list] = {}
        for host, tree in rows:
            templates[host] = merge(templates[host], tree) if host in templates else tree
        return pd.DataFrame({"host": templates.keys(), "tree": [json.dumps(t) for t in templates.values()]}, dtype=object)

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield gather((host, page_template(page)) for host, page in zip(frame.host, frame.html))

    def combine(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("tree")  # alike in whatever order the templates arrive
        return gather(zip(frame.host, map(json.loads, frame.tree)))

    def induce(frame: pd.DataFrame) -> pd.DataFrame:
        found = combine(frame)
        return pd.DataFrame({"host": found.host, "wrapper": [json.dumps(wrapper(json.loads(t))) for t in found.tree]}, dtype=object)

    aligned = pages.mapInPandas(align, "host string, tree string").distinct()
    parts = aligned.groupBy("host", F.pmod(F.xxhash64("tree"), F.lit(PARTS))).applyInPandas(combine, "host string, tree string")
    return parts.groupBy("host").applyInPandas(induce, "host string, wrapper string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    Blocks of the article in page order, joined by line ends; character references
    are decoded and white space in a block is one space.  A page without main text,
    or with null html, gives an empty text.  Pages with a null url or one without a
    host form a host of their own.  Repeated rows give equal texts; other columns
    are ignored.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    wrappers = write_table(host_templates(pages.select("host", "html")), work_path(pages.sparkSession, "wrappers"), "hosts")

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(page, *read_wrapper(known)) for page, known in zip(frame.html, frame.wrapper)]
            yield pd.DataFrame({"page_id": frame.page_id, "url": frame.url, "text": pd.Series(texts, dtype=object)})

    joined = pages.join(wrappers, "host").select("page_id", "url", "html", "wrapper")
    return joined.mapInPandas(extract, "page_id long, url string, text string")
