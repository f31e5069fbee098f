"""Reading HTML into small trees of its structure, without the text formatting."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
CLASSES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements nested deeper hang from the one at this depth, as in browsers.
DEPTH = 100

# Elements whose content is text of no page.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that format text inside a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# A new element of these kinds ends an open one of the kinds named.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Beyond these an end is not implied.
SCOPE = {"ul", "ol", "dl", "table", "article", "main", "section", "div", "body"}

BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "svg", "head", "object", "canvas"} | RAW
BOILERPLATE_NAMES = {
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "footer", "sidebar", "aside", "ad", "ads", "advert", "adverts",
    "advertisement", "banner", "promo", "sponsored", "sponsor", "notice", "notices", "alert", "cookie", "cookies", "consent", "gdpr", "popup", "modal",
    "newsletter", "subscribe", "share", "social", "comment", "comments", "respond", "related", "widget", "search", "login", "copyright",
    # Compounds.  Others, such as has-sidebar, may say how an element with the article is laid out.
    *(f"{place}{sign}{name}" for place in ("site", "page", "main", "top", "global", "primary", "secondary") for sign in "-_"
      for name in ("nav", "navbar", "navigation", "menu", "footer", "banner")),
    *(f"{name}{sign}{kind}" for name in ("ad", "ads", "cookie", "consent", "newsletter", "share", "social", "search", "login", "nav", "menu", "footer", "widget") for sign in "-_"
      for kind in ("area", "banner", "bar", "box", "button", "buttons", "form", "icons", "items", "links", "list", "notice", "popup", "signup", "slot", "widgets")),
    "site-header", "site_header", "comment-list", "comments-area", "comments-section", "comment-respond", "related-posts", "related-articles", "related-links"}
# Names of readers' comments.  Blogs mark up each one as an article, too.
ONE_COMMENT = {"comment", "comment-body", "comment_body"}
COMMENTS = ONE_COMMENT | {"comments", "comment-list", "commentlist", "comments-area", "comments-section", "comment-respond"}
BOILERPLATE_NAMES |= COMMENTS
# These, and elements that contain them, are boilerplate by no class name.  Of articles that
# holds for the outermost, and for none in comments.
MAIN = {"html", "body", "main", "article"}


@dataclass
class Node:
    """An element: its tag and class names, whether it lies in boilerplate, child elements, and its own blocks of text."""

    label: str
    boilerplate: bool = False
    children: list[Node] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    holds_main: bool = False
    in_article: bool = False
    in_comments: bool = False


def read_html(page: str) -> tuple[Node, list[tuple[str, tuple[Node, ...]]]]:
    """The page's root, and its blocks of text in page order, each with the elements around it."""
    root = Node("")
    stack, blocks, parts = [("", root)], [], []
    opened = []  # elements in page order: each with the one around it, its tag and its names

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            around = tuple(node for _, node in (stack if len(stack) <= DEPTH else [*stack[:DEPTH], stack[-1]]))
            around[-1].texts.append(text)
            blocks.append((text, around))

    def close(tags: set[str], within: set[str] = frozenset()) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    at, size = 0, len(page)
    while at < size:
        token = TOKEN.search(page, at)
        if token is None:
            parts.append(page[at:])
            break
        parts.append(page[at:token.start()])
        at, tag = token.end(), (token[2] or "").lower()
        if not tag or tag in INLINE:
            continue
        end_block()
        if token[1]:
            close({tag})
        elif tag not in VOID:
            if tag not in RAW:
                close(ENDS.get(tag, {"p"}), SCOPE)
            names = " ".join(a or b or c for a, b, c in CLASSES.findall(token[3]))
            label = f"{tag}.{names}" if names else tag
            node = Node(re.sub(r"\d+", "0", label))
            outer = stack[-1][1]
            opened.append((node, outer, tag, names))
            comment_names = ONE_COMMENT if tag == "article" else COMMENTS if tag not in MAIN else set()
            node.in_comments = outer.in_comments or not comment_names.isdisjoint(names.lower().split())
            node.in_article = outer.in_article or tag == "article"
            if tag in MAIN and not node.in_comments and not outer.in_article:
                node.holds_main = True
                for _, around in reversed(stack):
                    if around.holds_main:
                        break
                    around.holds_main = True
            if tag in RAW:  # ends at its own end tag only
                ended = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
                at = ended.end() if ended else size
            else:
                stack[min(len(stack), DEPTH) - 1][1].children.append(node)
                stack.append((tag, node))
    end_block()
    for node, around, tag, names in opened:
        named = bool(names) and not node.holds_main and not BOILERPLATE_NAMES.isdisjoint(names.lower().split())
        by_tag = tag in BOILERPLATE_TAGS and not (tag == "header" and around.in_article)  # an article's own header has its title
        node.boilerplate = around.boilerplate or by_tag or named
    return root, blocks
