"""Compute content priors for a page's elements from its markup.

The priors scale the style tree's importance scores where entropy alone is insufficient: user
comments and rotating ads vary as much as articles do, and a single-page site has no other pages to
compare against.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

from platesift.llm.html_tree import Element, Page

BOILERPLATE_PRIOR = 0.2
OUTSIDE_ARTICLE_PRIOR = 0.4
LINK_LIST_PRIOR = 0.3

# Tags, and keywords in class names, ids and roles, that commonly indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object search select template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies disclaimer discussion
    disqus foot footer gdpr header hidden masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond search share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
_STATE_WORDS = frozenset(["category", "has", "no", "tag", "with"])
PROSE_TAGS = frozenset(["blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "p", "pre"])


def compute_markup_priors(
    page: Page, is_diverse: Mapping[Element, bool]
) -> dict[Element, float]:
    """Return each element's prior. ``is_diverse`` flags text that varies across pages, if known."""
    own_chars = {
        el: max(el.own_chars - el.link_chars, 0) * is_diverse.get(el, True)
        for el in page.elements
    }
    prose_chars = _subtree_totals(page, own_chars)
    link_chars = _subtree_totals(page, {el: el.link_chars for el in page.elements})
    boilerplate = _find_boilerplate(page, prose_chars)
    candidates = {
        el: own_chars[el]
        for el in page.elements
        if prose_chars[el] and el not in boilerplate
    }
    headlines = [el for el in page.elements if el.tag == "h1"]

    articles = _find_article_elements(candidates, prose_chars, headlines)
    titles = [el for el in headlines if is_diverse.get(el, el not in boilerplate)]
    content = (
        articles
        or _find_content_by_title(candidates, titles)
        or {el for el in candidates if el.tag == "main"}
    )
    content = content or {page.elements[0]}

    priors = {}
    for element in page.elements:
        if element.parent in content:
            content.add(element)
        container = element.parent if element.tag in PROSE_TAGS else element
        if element in boilerplate and not (element.tag == "h1" and element in content):
            priors[element] = BOILERPLATE_PRIOR
        elif element not in content:
            priors[element] = OUTSIDE_ARTICLE_PRIOR
        elif (
            not articles
            and link_chars[element] > prose_chars[element]
            and link_chars[container] > prose_chars[container]
        ):
            priors[element] = LINK_LIST_PRIOR
        else:
            priors[element] = 1.0
    return priors


def _subtree_totals(page: Page, counts: Mapping[Element, int]) -> dict[Element, int]:
    totals = dict(counts)
    for element in reversed(page.elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _find_boilerplate(page: Page, prose_chars: Mapping[Element, int]) -> set[Element]:
    """Return elements in boilerplate subtrees, except forms and layouts wrapping main content."""
    main_ancestors, h1_ancestors = (
        {
            ancestor
            for el in page.elements
            if el.tag == tag
            for ancestor in _self_and_ancestors(el)
        }
        for tag in ("main", "h1")
    )
    boilerplate = set()
    for element in page.elements[1:]:
        is_flagged = element.tag in _BOILERPLATE_TAGS or _has_boilerplate_name(
            element.names
        )
        may_wrap = element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
        has_most_prose = 2 * prose_chars[element] > prose_chars[page.elements[0]]
        wraps_content = element in main_ancestors or (
            element in h1_ancestors and has_most_prose
        )
        if element.parent in boilerplate or (
            is_flagged and not (may_wrap and wraps_content)
        ):
            boilerplate.add(element)
    return boilerplate


def _find_article_elements(
    candidates: Mapping[Element, int],
    prose_chars: Mapping[Element, int],
    headlines: list[Element],
) -> set[Element]:
    """Return ``article`` elements with a headline, else all if they contain most of the prose."""
    articles = {el for el in candidates if el.tag == "article"}
    titled_articles = {
        ancestor for el in headlines for ancestor in _self_and_ancestors(el)
    } & articles
    has_most_prose = 2 * sum(prose_chars[el] for el in articles) >= sum(
        candidates.values()
    )
    return titled_articles or (articles if has_most_prose else set())


def _find_content_by_title(
    candidates: Mapping[Element, int], titles: list[Element]
) -> set[Element]:
    """Return the smallest subtree with a title and the most prose, plus same-path siblings."""
    container_chars = dict(candidates)
    for element, chars in candidates.items():
        if element.tag in PROSE_TAGS:
            container_chars[element.parent] += chars
            container_chars[element] -= chars
    title_ancestors = {
        ancestor for el in titles for ancestor in _self_and_ancestors(el)
    }
    top_container = max(container_chars, key=container_chars.get, default=None)
    content_root = next(
        (el for el in _self_and_ancestors(top_container) if el in title_ancestors), None
    )
    if content_root is None or content_root.parent is None:
        return set()
    return {el for el in content_root.parent.children if el.node == content_root.node}


@lru_cache(maxsize=4096)
def _has_boilerplate_name(names: tuple[str, ...]) -> bool:
    """Return whether any name indicates boilerplate, ignoring state classes like "has-sidebar"."""
    tokenized = (re.split("[-_]+", name) for name in names)
    return any(
        words[0] not in _STATE_WORDS and _BOILERPLATE_WORDS & {*words}
        for words in tokenized
    )
