"""Cut a web page into leaf blocks: their text and the elements they stand in."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Attributes as browsers read them: a quote only opens a value right after the equals sign, and only if it is closed.
ATTRIBUTES = r"""(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+)*+"""

# Comments, elements whose content is never shown as text, and tags with their attributes.
# As in browsers, only some elements run to the end of the page if their end tag
# is missing; svg then ends at the first tag that can't stand in a drawing.
# No search that may fail goes past the next tag of its kind, so time grows with a page's length alone.
MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|textarea|template)(?=[\s/>]){ATTRIBUTES}(?:>|\Z).*?(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)
      | <(?P<pair>title|noscript|iframe|select)(?=[\s/>]){ATTRIBUTES}>(?>[^<]++|<(?!/?(?P=pair)\b))*+</(?P=pair)\s*>
      | <select(?=[\s/>]){ATTRIBUTES}>(?>[^<]++|</?(?:option|optgroup|hr)\b[^>]*>)*+
      | <svg(?=[\s/>]){ATTRIBUTES}(?:(?<=/)>|(?<!/)>(?>[^<]++|<foreignobject\b(?>[^<]++|<(?!/?foreignobject\b))*+</foreignobject\s*>
            |<!--.*?(?:-->|\Z)|<(?!/svg\b|/?(?:
            article|aside|b|big|blockquote|body|br|center|code|dd|div|dl|dt|em|embed|footer|form|h[1-6]|head|header|hr|i|img|li|listing|main|menu|meta
            |nav|nobr|ol|p|pre|ruby|s|section|small|span|strong|strike|sub|sup|table|tt|u|ul|var)[\s/>]))*+(?:</svg\s*>)?)
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})(?:>|\Z)
      | <[!?][^>]*+(?:>|\Z)""",
    re.X | re.S | re.I,
)
NAMES = re.compile(r"""(?<![^\s/"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements that run inside a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Tags that hold no text of their own; what a head holds is left out by itself, so it needs no end.
VOID = frozenset("head area base br col embed hr img input link meta param source track wbr".split())

# A start tag that ends an open element of these kinds, if that is the innermost one.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}

# Elements nested deeper count as part of the one at this depth.
DEEPEST = 500


@dataclass
class Block:
    text: str
    path: tuple[str, ...]  # elements from the outside in, each followed by its class, id and role words
    linked: int  # characters inside links


def leaf_blocks(page: str) -> list[Block]:
    """Blocks with text, in page order; references decoded and white space made single spaces."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    is_open: Counter[str] = Counter()
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(text, stack[-1][1] if stack else (), linked))
        parts.clear()
        linked = 0

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            linked += (tag.start() - at) * in_link
        at = tag.end()
        name = tag["name"]
        if not name:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                in_link = not tag["end"]
            continue
        if name == "br":
            parts.append(" ")
            continue
        close()
        if tag["end"]:
            while is_open[name]:
                last = stack.pop()[0]
                is_open[last] -= 1
                if last == name:
                    break
        elif name not in VOID:
            while stack and stack[-1][0] in ENDS.get(name, ()):
                is_open[stack.pop()[0]] -= 1
            is_open[name] += 1
            if len(stack) >= DEEPEST:
                stack.append((name, stack[-1][1]))
                continue
            words = [w for m in NAMES.findall(tag["attributes"]) for w in re.split(r"[^a-z]+", "".join(m).lower()) if w] if tag["attributes"] else []
            stack.append((name, (*(stack[-1][1] if stack else ()), name, *(f".{w}" for w in words))))
    parts.append(page[at:])
    close()
    return out
