"""The outline of a web page and its text by outline node."""

from __future__ import annotations

import re
from html import unescape

_token = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>|</?[a-zA-Z!?][^>]*\Z", re.S).finditer
_marks = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I).findall
_words = re.compile(r"[a-z]+").findall

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s "
                   "samp small span strong sub sup time tt u var wbr img".split())
RAW = frozenset(("script", "style", "title", "textarea", "noscript", "iframe", "xmp"))
# Elements, and words in class, id or role names, of menus, notices, adverts, forms and comments.
CHROME_TAGS = frozenset("head nav footer aside form button select dialog menu template svg "
                        "object canvas audio video".split()) | RAW
CHROME_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter "
    "notice popup promo related respond search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split())
# Names with such a word tell of a page's state or of the article, as no-sidebar does.
STATE_WORDS = frozenset("no not has have with without open closed is are body content entry post "
                        "article main page layout".split())
ARTICLE_WORDS = frozenset(("main", "article", "articlebody"))
# Why an element is hidden: an article may still be found in one hidden only by its name.
BY_NAME, BY_TAG = 1, 2
# What a new element closes, and the elements that its search stops at.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
          "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
P_STOPS = frozenset(("article", "body", "button", "caption", "div", "section", "table", "td", "th"))
MOST_DEPTH = 60


class Node:
    """An outline node: all elements of one kind below one parent."""

    __slots__ = ("key", "children", "article", "number")

    def __init__(self, key: str, article: bool):
        self.key, self.children, self.article, self.number = key, {}, article, -1

    def child(self, key: str, article: bool) -> Node:
        if key not in self.children:
            self.children[key] = Node(key, article)
        return self.children[key]


def _is_chrome(name: str) -> bool:
    """Whether a class, id or role name is that of a menu, notice, advert, form or comment."""
    words = _words(name)
    return not CHROME_WORDS.isdisjoint(words) and STATE_WORDS.isdisjoint(words)


def _close(stack: list, names: set | frozenset, stops: set | frozenset) -> None:
    for i in range(len(stack) - 1, 0, -1):
        if stack[i][0] in names:
            del stack[i:]
            return
        if stack[i][0] in stops:
            return


def read_page(html: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The page's outline, and its text in page order as (node, text) stretches.

    Text inside menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments is left out.  A name never hides the page's first article, whether it is the
    article's own or that of an element around it, nor words within a line.  A stretch has single
    spaces and none at its ends.  Broken markup is read the way browsers do: paragraphs and list
    items close each other, and a tag cut off at the end of the page is dropped.
    """
    root = Node("page", False)
    stack = [("", root, 0)]
    found = False
    pieces: list[tuple[Node, list[str]]] = []

    def write(text: str) -> None:
        _, node, hidden = stack[-1]
        if not hidden and text:
            if not pieces or pieces[-1][0] is not node:
                pieces.append((node, [" "]))
            pieces[-1][1].append(text)

    at, raw = 0, None
    for token in _token(html):
        if token.start() < at:
            continue
        if raw:
            if not (token[1] or token[4]) or (token[2] or token[5]).lower() != raw:
                continue
            raw = None
        elif token.start() > at:
            write(unescape(html[at:token.start()]))
        at = token.end()
        closing, name, attributes = token[1] or token[4], token[2] or token[5], token[3] or token[6]
        if not name:
            continue
        name = name.lower()
        if name == "br" or name not in INLINE:
            write(" ")
        if closing:
            if any(s[0] == name for s in stack):
                _close(stack, {name}, ())
            continue
        if name in VOID:
            continue
        if name in CLOSES:
            _close(stack, *CLOSES[name])
        elif name not in INLINE:
            _close(stack, {"p"}, P_STOPS)
        _, node, hidden = stack[-1]
        names = ([n for v in _marks(attributes) for n in v.strip("\"'").lower().split()]
                 if attributes else [])
        starts = name in ("article", "main") or not ARTICLE_WORDS.isdisjoint(names)
        if hidden == BY_NAME and starts and not found:
            hidden = 0
        if not hidden:
            inside = node.article
            if name in CHROME_TAGS or not inside and name == "header":
                hidden = BY_TAG
            elif name not in INLINE and (any(map(_is_chrome, names))
                                         or not inside and "header" in names):
                # An article within another one is a reader's comment.
                whole = (name in ("html", "body", "main") or starts and not found
                         or name == "article" and all(s[0] != "article" for s in stack))
                hidden = 0 if whole else BY_NAME
            found = found or starts and not hidden
            article = inside or starts
            words = [w for n in names for w in _words(n)]
            if name not in INLINE and len(stack) < MOST_DEPTH:
                node = node.child(".".join([name, *sorted(set(words))]), article)
        stack.append((name, node, hidden))
        if name in RAW:
            raw = name
    if not raw:
        write(unescape(html[at:]))
    stretches = ((node, " ".join("".join(parts).split())) for node, parts in pieces)
    return root, [(node, text) for node, text in stretches if text]


def numbered(root: Node) -> str:
    """Number the nodes in outline order and write the outline, a line of depth and key each."""
    lines, stack = [], [(root, 0)]
    while stack:
        node, depth = stack.pop()
        node.number = len(lines)
        lines.append(f"{depth} {'*' if node.article else ''}{node.key}")
        stack.extend((c, depth + 1) for c in reversed(node.children.values()))
    return "\n".join(lines)


def _tree(outline: str) -> list[tuple[str, list[int]]]:
    """Key and children of every node of a written outline."""
    nodes: list[tuple[str, list[int]]] = []
    path: list[int] = []
    for number, line in enumerate(outline.split("\n")):
        depth, key = line.split(" ", 1)
        nodes.append((key, []))
        del path[int(depth):]
        if path:
            nodes[path[-1]][1].append(number)
        path.append(number)
    return nodes


def match_trees(outline: str, reference: str) -> list[int]:
    """Simple tree matching: for each node of ``outline`` its node in ``reference``, or -1.

    The matching is the largest that keeps parents, keys and the order of children.
    """
    a, b = _tree(outline), _tree(reference)
    best: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def match(i: int, j: int) -> int:
        if a[i][0] != b[j][0]:
            return 0
        if (i, j) not in best:
            left, right = a[i][1], b[j][1]
            size = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
            for x, u in enumerate(left, 1):
                for y, v in enumerate(right, 1):
                    size[x][y] = max(size[x - 1][y], size[x][y - 1],
                                     size[x - 1][y - 1] + match(u, v))
            pairs, x, y = [], len(left), len(right)
            while x and y:
                if size[x][y] == size[x - 1][y]:
                    x -= 1
                elif size[x][y] == size[x][y - 1]:
                    y -= 1
                else:
                    x, y = x - 1, y - 1
                    pairs.append((left[x], right[y]))
            best[i, j] = size[-1][-1] + 1, pairs
        return best[i, j][0]

    found = [-1] * len(a)
    todo = [(0, 0)] if match(0, 0) else []
    while todo:
        i, j = todo.pop()
        found[i] = j
        todo += best[i, j][1]
    return found
