"""Web pages in many layouts, made up with the right answer for every block, to train on.

Pages mix the elements and class names that sites commonly use for articles and
for what surrounds them.  All words are random syllables but for the phrases
that menus, notices and forms typically hold.
"""

from __future__ import annotations

import random

SYLLABLES = "an the er on ing re ti en que los der sch ung tion ment es la in be na".split()

# Class names and roles that sites give to parts around the article, by kind.
AROUND = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs topnav toc pagination pager tabs".split(),
    "header": "header masthead site-header top-bar branding banner logo".split(),
    "footer": "footer site-footer bottom copyright colophon legal credits".split(),
    "aside": "sidebar side widget related recommended trending popular aside more-stories tags".split(),
    "notice": "cookie-notice cookies consent gdpr alert notice popup modal overlay newsletter subscribe paywall".split(),
    "ad": "ad ads advert advertisement sponsored promo promotion banner-ad adsbygoogle".split(),
    "form": "search login signup form contact-form search-box register".split(),
    "comments": "comments comment replies discussion disqus responses reader-comments comment-list".split(),
    "share": "share social sharing follow buttons toolbar".split(),
}
ELEMENT = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form"}
ARTICLE = "article content post main entry story article-body post-content entry-content main-content body text".split()
PHRASES = {
    "nav": ["Home", "About", "Contact", "News", "Next", "Previous"],
    "header": ["Welcome", "Menu", "Sign in"],
    "footer": ["&copy; 2024 Example", "All rights reserved", "Terms of use", "Privacy &middot; Contact", "Powered by Example"],
    "aside": ["Related", "Most read", "Tags"],
    "notice": ["We use cookies.", "Accept all", "Subscribe to our newsletter", "This site uses cookies to improve your experience."],
    "ad": ["Advertisement", "Buy now", "Sponsored"],
    "form": ["Search", "Password", "Submit", "Your email"],
    "comments": ["Reply", "Leave a comment", "3 comments", "says:"],
    "share": ["Share", "Tweet", "Print"],
}


def sentence(rng: random.Random, least: int = 3, most: int = 25) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(least, most))]
    return rng.choice([" ", " ", " ", " | "]).join(words).capitalize() + rng.choice([".", ".", ".", "?", ""])


def around(rng: random.Random, kind: str) -> str:
    """A part that isn't the article."""
    tag = ELEMENT.get(kind, "div")
    name = f' {rng.choice(["class", "class", "id"])}="{rng.choice(AROUND[kind])}"'
    if tag == "div" or rng.random() < 0.3:
        tag = rng.choice(["div", "div", "section", "ul" if kind == "nav" else "div"])
    elif rng.random() < 0.6:
        name = ""
    texts = [rng.choice(PHRASES[kind]) if rng.random() < 0.4 else sentence(rng, 1, 30 if kind in ("comments", "ad", "notice") else 6) for _ in range(rng.randint(1, 7))]
    if kind in ("nav", "aside", "share") and rng.random() < 0.8:
        inner = "".join(f'<li><a href="/x">{t}</a></li>' for t in texts)
        inner = inner if tag == "ul" else f"<ul>{inner}</ul>"
    elif rng.random() < 0.5:
        inner = " ".join(texts)
    else:
        inner = "".join(rng.choice(["<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>", "<p>{}</p>"]).format(t) for t in texts)
    return f"<{tag}{name}>{inner}</{tag}>"


def article(rng: random.Random) -> str:
    tag, name = rng.choice([("article", ""), ("article", ""), ("main", ""), ("div", f' class="{rng.choice(ARTICLE)}"'), ("div", f' id="{rng.choice(ARTICLE)}"')])
    parts = [f"<h1>{sentence(rng)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice([0, 1, 2, 5, 12, 40])):
        shape = rng.choice(["<p>{}</p>"] * 8 + ["<p>{}", "<p><b>{}</b>", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li><li>x</li></ul>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>", "<div>{}</div>"])
        few = rng.random() < 0.2
        parts.append(shape.format(" ".join(sentence(rng, 1, 3 if few else 25) for _ in range(1 if few else rng.randint(1, 5)))))
    return f"<{tag}{name}>{''.join(parts) or sentence(rng)}</{tag}>"


def texts(rng: random.Random, least: int = 2, most: int = 8, tag: str = "p") -> str:
    """Some elements of running text."""
    return "".join(f"<{tag}>{' '.join(sentence(rng, 4) for _ in range(rng.randint(1, 5)))}</{tag}>" for _ in range(rng.randint(least, most)))


def links(rng: random.Random, between: str = " | ", many: int = 9) -> str:
    return between.join(f'<a href="/x">{sentence(rng, 1, 3)}</a>' for _ in range(rng.randint(2, many)))


def wiki(rng: random.Random) -> list[tuple[str, bool]]:
    """An encyclopedia's page: facts in a table beside the text, contents, links to other pages around it."""
    facts = "".join(f"<tr><th>{sentence(rng, 1, 2)}</th><td>{sentence(rng, 1, rng.choice([1, 2, 8]))}</td></tr>" for _ in range(rng.randint(2, 20)))
    contents = f"<ul><li>{links(rng, '</li><li>')}</li></ul>"
    sections = [(f"<h2>{sentence(rng, 1, 4)}</h2>{texts(rng, 1, 4)}", True) for _ in range(rng.randint(1, 5))]
    return [
        (f'<div id="content" class="{rng.choice(["mw-body", "wiki", "page"])}"{rng.choice(["", " role=main"])}><h1 id="{rng.choice(["firstHeading", "title"])}">{sentence(rng, 1, 5)}</h1><div class="{rng.choice(["mw-parser-output", "wiki-content", "body-content"])}">', True),
        (f'<table class="{rng.choice(["infobox", "infobox vcard", "sidebar facts"])}">{facts}</table>', False),
        (texts(rng, 1, 3), True),
        (f'<div id="toc" class="toc"><h2>Contents</h2>{contents}</div>', False),
        *sections,
        (f'<div class="navbox">{links(rng)}</div></div></div><div id="catlinks">Categories: {links(rng)}</div>', False),
        (f'<div id="{rng.choice(["mw-navigation", "panel"])}"><h3>Tools</h3>{contents}</div>', False),
    ]


def tables(rng: random.Random) -> list[tuple[str, bool]]:
    """A page laid out with a table: links in one cell, the text in another, no names."""
    menu = (f'<td width="{rng.randint(100, 250)}">{links(rng, "<br>")}</td>', False)
    text = (f"<td><h1>{sentence(rng, 1, 6)}</h1>{texts(rng)}</td>", True)
    return [
        (f"<table width=100%><tr><td colspan=2>{links(rng)}</td></tr><tr>", False),
        *([menu, text] if rng.random() < 0.7 else [text, menu]),
        (f"</tr><tr><td colspan=2><font size=1>{rng.choice(PHRASES['footer'])}</font></td></tr></table>", False),
    ]


def blog(rng: random.Random) -> list[tuple[str, bool]]:
    """A blog's post, with its readers' comments under a heading."""
    n = rng.randint(1, 7)
    said = "".join(f'<li class="comment"><cite>{sentence(rng, 1, 2)}</cite> says:{texts(rng, 1, 2)}<a href="/x">Reply</a></li>' for _ in range(n))
    heading = rng.choice([f"{n} comments", f"{n} thoughts on this", f"{n} responses", "Comments", "Leave a reply"])
    return [
        (f'<div id="{rng.choice(["header", "top"])}"><h1><a href="/">{sentence(rng, 1, 4)}</a></h1><p>{sentence(rng, 2, 6)}</p></div>', False),
        (f'<div class="{rng.choice(["post", "hentry", "post type-post", "blog-post"])}"><h2>{sentence(rng, 1, 8)}</h2><div class="{rng.choice(["entry", "entry-content", "post-body"])}">{texts(rng)}</div></div>', True),
        (f'<{rng.choice(["h2", "h3"])}{rng.choice(["", " id=comments", " class=comments-title"])}>{heading}</h3><ol class="commentlist">{said}</ol>', False),
        (f'<div id="sidebar"><h2>{rng.choice(["Archives", "Recent posts", "Blogroll"])}</h2><ul><li>{links(rng, "</li><li>")}</li></ul></div>', False),
    ]


def forum(rng: random.Random) -> list[tuple[str, bool]]:
    """A thread: what members wrote is the text, what is said about them isn't."""
    parts = [(f'<div class="{rng.choice(["breadcrumbs", "navbar"])}">{links(rng, " &raquo; ", 4)}</div>', False), (f"<h1>{sentence(rng, 2, 8)}</h1>", True)]
    author, message = rng.choice([("author", "message"), ("postprofile", "content"), ("user-info", "post-text"), ("poster", "postbody")])
    for _ in range(rng.randint(1, 6)):
        parts.append((f'<div class="{author}"><a href="/u">{sentence(rng, 1, 1)}</a><br>Posts: {rng.randint(1, 9999)}<br>Joined: {rng.randint(2001, 2024)}</div>', False))
        parts.append((f'<div class="{message}">{texts(rng, 1, 3)}</div>', True))
    return [*parts, (f'<div class="{rng.choice(["pagination", "pager"])}">{links(rng)}</div>', False)]


def manual(rng: random.Random) -> list[tuple[str, bool]]:
    """A page of a handbook: a tree of pages at the side, links to the next one."""
    return [
        (f'<div class="{rng.choice(["sphinxsidebar", "toctree", "docs-sidebar", "menu-tree"])}"><ul><li>{links(rng, "</li><li>")}</li></ul></div>', False),
        (f'<div role="main" class="{rng.choice(["document", "documentwrapper", "markdown", "docs-content"])}"><h1>{sentence(rng, 1, 5)}</h1>{texts(rng, 1, 4)}<pre>{sentence(rng, 2, 20)}</pre><dl><dt>{sentence(rng, 1, 2)}</dt><dd>{sentence(rng, 4)}</dd></dl>{texts(rng, 0, 3)}</div>', True),
        (f'<div class="{rng.choice(["related", "prev-next", "pager"])}">{links(rng, " ", 3)}</div><div role="contentinfo">{rng.choice(PHRASES["footer"])}</div>', False),
    ]


def plain(rng: random.Random) -> list[tuple[str, bool]]:
    """An old page: headings and text right in the body, links above or below."""
    above = [(f"<center>{links(rng)}</center><hr>", False)] if rng.random() < 0.5 else []
    return [*above, (f"<h1>{sentence(rng, 1, 6)}</h1>{texts(rng)}", True), (f"<hr><address>{sentence(rng, 1, 5)}</address>", False)]


def page(rng: random.Random) -> list[tuple[str, bool]]:
    """Parts of a page in order, and whether each is the article."""
    if rng.random() < 0.5:
        return rng.choice([wiki, tables, blog, forum, manual, plain])(rng)
    kinds = list(AROUND)
    before = [k for k in ("notice", "header", "nav", "form", "ad", "aside", "share") if rng.random() < 0.4]
    after = [k for k in ("share", "ad", "comments", "aside", "nav", "notice", "footer") if rng.random() < 0.4]
    whole = article(rng)
    parts = [(around(rng, k), False) for k in before] + [(whole, True)] + [(around(rng, k), False) for k in after]
    if rng.random() < 0.3:
        # Parts inside the article's element that don't belong to its text.
        cut = whole.rfind("</")
        extra = around(rng, rng.choice([k for k in kinds if k != "header"]))
        at = next(i for i, p in enumerate(parts) if p[1])
        parts[at : at + 1] = [(whole[:cut], True), (extra, False), (whole[cut:], True)]
    return parts
