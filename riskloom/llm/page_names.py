"""Keywords for classifying HTML elements by their class, id and role attributes."""

from __future__ import annotations

import re

# Common keywords in class names, ids and roles, grouped by element category.
NAME_GROUPS = {
    "article": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip tags toolbar topbar",
    "header": "hdr head header logo masthead",
    "footer": "colophon contentinfo copyright foot footer ftr imprint legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr hidden modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle adslot adv advert advertisement adverts promo promotion sponsor sponsored",
    "form": "form login newsletter search share sharing signup social subscribe",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses thread",
    "credits": "author bio byline date meta",
}
# Ambiguous keywords that can also name the topic of an article section.
TOPIC_WORDS = frozenset(
    """alert author consent cookies copyright date dialog discussion feedback foot form head legal meta notice popular
    promotion rail recommended related search share sharing side social sponsor tags thread trending""".split()
)

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ALL_WORDS = frozenset(" ".join(NAME_GROUPS.values()).split())
_INLINE_BOILERPLATE_WORDS = (
    frozenset([*NAME_GROUPS["advert"].split(), "hidden"]) - TOPIC_WORDS
)


def words_in(names: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(names)]


def is_inline_boilerplate_candidate(tag: str, names: str) -> bool:
    """Return whether an inline element should be classified separately from the surrounding text.

    An author name or date is part of its sentence, but an ad may not be. Custom elements can have any role, so they
    are checked against all keywords.
    """
    return not (_ALL_WORDS if "-" in tag else _INLINE_BOILERPLATE_WORDS).isdisjoint(
        words_in(names)
    )
