"""Take a page's title and industry meta tag from its HTML.

Uses the standard library's ``html.parser`` tokenizer, so comments, script and
style content, attribute quoting and HTML5 entity rules (``&amp`` without a
semicolon included) behave as that parser defines them.

Rules:
  * title: text of the first ``<title>`` element outside comments and scripts,
    entities decoded, Unicode whitespace stripped at both ends; ``''`` when it
    is only whitespace; ``None`` when absent, empty (error ``empty_title``) or
    holding a child tag (error ``title_child_tag``).
  * industry: ``content`` of the first ``<meta>`` whose ``name`` attribute is
    exactly ``industry`` (attribute names in any case), entities decoded, not
    stripped; ``None`` when absent or without ``content`` (then ``meta_error``).
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

INDUSTRY_META_NAME = "industry"


class PageFields(NamedTuple):
    title: str | None
    industry: str | None
    title_error: str | None
    meta_error: bool


class _TitleMetaParser(HTMLParser):
    def __init__(self, meta_name: str):
        super().__init__(convert_charrefs=True)
        self.meta_name = meta_name
        self.title_state = 0  # 0 not seen, 1 inside, 2 done
        self.title_parts: list[str] = []
        self.title_child = False
        self.meta_found = False
        self.industry: str | None = None
        self.meta_error = False

    def _tag(self, tag: str, attrs, closing: bool = False) -> None:
        if self.title_state == 1:
            if tag == "title" and closing:
                self.title_state = 2
                return
            # an end tag without its start tag is no child
            self.title_child |= not closing
        if not closing and tag == "title" and self.title_state == 0:
            self.title_state = 1
            return
        if not closing and tag == "meta" and not self.meta_found:
            name = None
            content = None
            has_content = False
            for key, value in attrs:
                if key == "name" and name is None:
                    name = value
                elif key == "content" and not has_content:
                    has_content = True
                    content = value if value is not None else ""
            if name == self.meta_name:
                self.meta_found = True
                if has_content:
                    self.industry = content
                else:
                    self.meta_error = True

    def parse_marked_section(self, i, report=1):
        """Read any ``<![...`` section as a comment up to ``>``, as browsers do."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        self._tag(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        self._tag(tag, attrs)

    def handle_endtag(self, tag):
        self._tag(tag, (), closing=True)

    def handle_data(self, data):
        if self.title_state == 1:
            self.title_parts.append(data)


def title_and_industry(html: str, meta_name: str = INDUSTRY_META_NAME) -> PageFields:
    """Parse one page and return its title, industry and extraction errors."""
    parser = _TitleMetaParser(meta_name)
    parser.feed(html)
    parser.close()
    title = None
    title_error = None
    if parser.title_state:
        if parser.title_child:
            title_error = "title_child_tag"
        else:
            text = "".join(parser.title_parts)
            if text == "":
                title_error = "empty_title"
            else:
                title = text.strip()
    return PageFields(title, parser.industry, title_error, parser.meta_error)


# Comments, then script and style elements with their content, then any tag.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.IGNORECASE | re.DOTALL)
_TAG = re.compile(r"</?[A-Za-z!?][^>]*>")


def visible_words(page: str) -> list[str]:
    """Lower-cased whitespace-separated words of the page's text.

    Comments, scripts, styles and tags are cut out (each leaves a space),
    entities are decoded, and the text is split on Unicode whitespace.  A
    regular-expression pass keeps this cheap on very long pages.
    """
    text = _TAG.sub(" ", _HIDDEN.sub(" ", page))
    return unescape(text).lower().split()
