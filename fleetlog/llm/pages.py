"""Main text of a web page by composite text density.

Markup that never holds an article (menus, headers, footers, forms, adverts,
comments and the like) is taken out of the tree first.  Then every element gets
a density: characters per tag, lowered by the share of characters in links.  The
element whose children's densities add up highest is the core of the page; the
lowest density on the path from it to the body is the threshold above which
other elements count as text of the article too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What ends a tag, or begins a quoted value in which it cannot end.
_TAG_PART = re.compile(r""">|=\s*["']""")
_TAG = re.compile(r"(/?)([a-zA-Z][^\s/>]*)(.*)", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>"'][^\s>]*))?""")
_SPACE = re.compile(r"\s+")
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")

#: Elements whose content is raw text up to their own end tag.
_RAW = frozenset("script style textarea title noscript template iframe noframes xmp svg".split())
#: Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article.
_ASIDE = frozenset("nav footer aside form button select menu dialog head object canvas audio video map datalist fieldset".split())
#: Elements that start and end a block of text.
_BLOCKS = frozenset("""
    html body main article section header div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th
    blockquote pre figure figcaption address details summary center hgroup hr search
""".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Whole names, as a class or an id, of what surrounds an article.  Words are joined by hyphens here.
_ASIDE_NAMES = frozenset("""
    ad ads advert adverts advertisement advertisements ad-banner ad-block ad-box ad-container ad-slot ad-unit ad-wrapper banner-ad adsbygoogle
    sponsored sponsored-content sponsored-links promo promo-box nav navbar nav-bar nav-menu nav-links main-nav main-navigation site-nav
    site-navigation top-nav post-navigation main-menu site-menu menu-main breadcrumb breadcrumbs sidebar side-bar left-sidebar right-sidebar
    sidebar-left sidebar-right widget widget-area footer site-footer page-footer site-header page-top masthead topbar top-bar toolbar
    cookie cookies cookie-notice cookie-banner cookie-bar cookie-consent cookie-popup consent-banner gdpr-banner popup modal overlay
    newsletter newsletter-signup newsletter-form newsletter-box subscribe subscribe-form signup signup-form login login-form search-form search-box
    share share-buttons share-links share-bar social-share social-links social-icons social-media-links sharing-buttons
    related related-posts related-articles related-stories related-content related-links recommended recommended-posts recommended-articles
    comments comment-list commentlist comment-section comments-section comments-area comment-form comment-respond disqus disqus-thread respond
    pagination pager page-numbers
""".split())
#: These are parts around an article as a class only: as an id, they are as likely made from the heading of a section.
_ASIDE_CLASSES = _ASIDE_NAMES | frozenset("""
    advertising banner sponsor promotion navigation menu aside consent social sharing comment replies reply search copyright disclaimer legal
""".split())
_ASIDE_ROLES = frozenset("banner navigation complementary contentinfo search form dialog alertdialog menu menubar toolbar".split())
#: A start tag ends an open element of these names.
_CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
    "tbody": ("thead", "tbody", "tr", "td", "th"), "tfoot": ("tbody", "tr", "td", "th"), "body": ("head",),
}
_SCOPES = frozenset("ul ol dl table select article section div body main blockquote td th".split())
#: Elements that hold running text themselves.
_PASSAGES = frozenset("p ul ol dl blockquote pre table figure h2 h3 h4 h5 h6".split())
#: Elements nested deeper are part of the one above them, as in browsers.
_DEPTH = 512


class Element:
    """An element of the page with the text blocks below it and its sums of characters and tags."""

    __slots__ = ("name", "parent", "children", "chars", "tags", "link_chars", "link_tags", "density", "order")

    def __init__(self, name: str, parent: "Element | None", order: int):
        self.name, self.parent, self.children, self.order = name, parent, [], order
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in _ASIDE or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    own: dict[str, str] = {}
    for key, value in _ATTRIBUTE.findall(attributes):
        own.setdefault(key.lower(), value.strip("\"'"))
    if "hidden" in own or own.get("aria-hidden", "").lower() == "true":
        return True
    return name not in _HEADINGS and not (
        _ASIDE_CLASSES.isdisjoint(_names(own.get("class", "")))
        and _ASIDE_NAMES.isdisjoint(_names(own.get("id", "")))
        and _ASIDE_ROLES.isdisjoint(own.get("role", "").lower().split()))


def _names(value: str) -> list[str]:
    """The names in a class or id, in lower case; ``siteFooter`` and ``site_footer`` are ``site-footer``."""
    return _HUMP.sub("-", value).replace("_", "-").lower().split()


def _tag_end(html: str, at: int) -> int:
    """Where the tag that is open at ``at`` ends, -1 if nowhere."""
    while m := _TAG_PART.search(html, at):
        if m[0] == ">":
            return m.start()
        close = html.find(m[0][-1], m.end())
        at = close + 1 if close >= 0 else m.end()
    return -1


def _markup(html: str) -> Iterator[tuple[str, re.Match | None, int]]:
    """Text up to each tag, the tag's parts and where it ends.  Every character is looked at once.

    The receiver may send a later position to go on from.  Text marked as CDATA
    comes with its references escaped.  A ``<`` that begins no tag is text, and so
    is all from a tag on that never ends.
    """
    start = at = 0  # start: of the text not yet handed on
    while (at := html.find("<", at)) >= 0:
        kind = html[at + 1: at + 2]
        if kind in ("!", "?") and kind:
            comment, data = html.startswith("<!--", at), html.startswith("<![CDATA[", at)
            mark = "-->" if comment else "]]>" if data else ">"
            end = html.find(mark, at + (4 if comment else 2))
            end, after = (len(html), len(html)) if end < 0 else (end, end + len(mark))
            yield html[start:at] + (html[at + 9: end].replace("&", "&amp;") if data else ""), None, after
            start = at = after
        elif kind.isascii() and kind.isalpha() or kind == "/" and html[at + 2: at + 3].isalpha():
            end = _tag_end(html, at + 1)
            if end < 0:
                break
            m = _TAG.match(html, at + 1, end)
            at = start = (yield html[start:at], m, end + 1) or end + 1
        else:
            at += 1
    yield html[start:], None, len(html)


def _parse(html: str) -> tuple[list[Element], list[tuple[Element, int, str]]]:
    """Elements in page order, and runs of text as (element, block number, text)."""
    root = Element("body", None, 0)
    elements, runs, block = [root], [], 0
    top, skipped = root, 0  # skipped: depth below an element that was taken out
    open_names, open_skipped, below = [], [], Counter()  # below: how often each name is in open_skipped
    parts, goto = _markup(html), None
    while True:
        try:
            text, m, at = parts.send(goto)
        except StopIteration:
            break
        goto = None
        if text and not skipped:
            runs.append((top, block, text))
        if not m:
            continue
        name = m[2].lower()
        if m[1]:
            if skipped:
                if below[name]:
                    while (last := open_skipped.pop()) != name:
                        below[last] -= 1
                    below[name] -= 1
                    skipped = len(open_skipped)
                elif name in ("body", "html") or name in _SCOPES and name in open_names:
                    open_skipped, skipped = [], 0
                    below.clear()
                if skipped or name not in open_names:
                    block += name in _BLOCKS
                    continue
            if name in open_names and name not in ("body", "html"):
                while open_names.pop() != name:
                    top = top.parent
                top = top.parent
            block += name in _BLOCKS
            continue
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            goto = end.end() if end else len(html)
            continue
        if name in _VOID:
            if not skipped:
                block += name == "hr"
                if name != "wbr":
                    runs.append((top, block, " "))
            continue
        if skipped:
            if not m[3].rstrip().endswith("/"):
                open_skipped.append(name)
                below[name] += 1
                skipped += 1
            continue
        ends = _CLOSES.get(name, ("p",) if name in _BLOCKS else ())
        while ends and open_names:
            near = next((n for n in reversed(open_names) if n in ends or n in _SCOPES), None)
            if near not in ends:
                break
            while open_names.pop() != near:
                top = top.parent
            top = top.parent
        block += name in _BLOCKS
        if name in ("html", "body"):
            continue
        if _is_aside(name, m[3], name == "header" and ("article" in open_names or "main" in open_names)):
            open_skipped, skipped = [name], 1
            below = Counter(open_skipped)
            block += 1
            continue
        if len(open_names) >= _DEPTH:
            continue
        top = Element(name, top, len(elements))
        top.parent.children.append(top)
        elements.append(top)
        open_names.append(name)
    return elements, runs


def _measure(elements: list[Element], runs: list[tuple[Element, int, str]]) -> None:
    """Fill in the sums and densities, from the leaves up."""
    for element, _, text in runs:
        element.chars += len(_SPACE.sub("", text))
    for e in reversed(elements):
        if e.name == "a":
            e.link_chars, e.link_tags = e.chars, e.tags + 1
        if e.parent:
            up = e.parent
            up.chars += e.chars
            up.tags += e.tags + 1
            up.link_chars += e.link_chars
            up.link_tags += e.link_tags
    body = elements[0]
    linked = body.link_chars / max(body.chars, 1)
    for e in elements:
        if e.chars:
            plain = max(e.chars - e.link_chars, 1)
            base = math.log(e.chars / plain * e.link_chars + linked * e.chars + math.e)
            ratio = e.chars / max(e.link_chars, 1) * max(e.tags, 1) / max(e.link_tags, 1)
            e.density = e.chars / max(e.tags, 1) * math.log(max(ratio, 1.0) + 1e-9) / max(math.log(base), 1.0) if ratio > 1 else 0.0


def _core(elements: list[Element]) -> set[int]:
    """Numbers of the elements whose whole text belongs to the article, headings beside the core among them."""
    named = set()  # elements of an article that the page marks as such; what lies outside doesn't compete with it
    for e in elements:
        if e.chars and (e.name in ("article", "main") or e.parent and e.parent.order in named):
            named.add(e.order)
    best = max((e for e in elements if not named or e.order in named), key=lambda e: (sum(c.density for c in e.children) or e.density / 2, -e.order))
    threshold, up = best.density, best
    while up.parent:
        up = up.parent
        threshold = min(threshold, up.density)
    around, up, path = best, best, {best.order}
    while up.parent:
        up = up.parent
        path.add(up.order)
        if up.name in ("article", "main"):
            around = up
    kept = {around.order} | {e.order for e in elements if e.name in ("h1", "h2") and e.parent.order in path}
    if around.name not in ("article", "main"):
        kept |= {e.order for e in elements if e.parent and e.density >= threshold > 0}
        # Short passages that go on where the article's blocks stand are part of it.
        for up in {e.parent.order: e.parent for e in elements if e.parent and e.order in kept and e.name not in _HEADINGS}.values():
            first = next(n for n, c in enumerate(up.children) if c.order in kept and c.name not in _HEADINGS)
            kept |= {c.order for c in up.children[first:] if c.name in _PASSAGES and 2 * c.link_chars < c.chars}
    for e in elements:
        if e.parent and e.parent.order in kept:
            kept.add(e.order)
    return kept


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block of text; empty for null, empty and textless pages.

    White space inside a block becomes one space, character references are
    decoded, and blocks keep the page's order.
    """
    elements, runs = _parse(html or "")
    if not runs:
        return ""
    _measure(elements, runs)
    kept, blocks = _core(elements), {}
    for element, block, text in runs:
        if element.order in kept:
            blocks.setdefault(block, []).append(text)
    lines = (_SPACE.sub(" ", unescape("".join(parts))).strip() for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, and ``n_chars``, its length in code points, in place of the markup."""

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for marked in batches:
            yield pd.Series([main_text(h) for h in marked], dtype=object)

    out = pages.drop("text", "n_chars") if html not in ("text", "n_chars") else pages
    out = out.withColumn("text", of(F.col(html)))
    return out.drop(*({html} - {"text"})).withColumn("n_chars", F.char_length("text").cast("long"))
