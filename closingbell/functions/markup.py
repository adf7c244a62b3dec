"""Extract tables, links and form fields from scraped HTML.

The pages aren't valid XML, so `xpath` can't parse them, and a Python parser would serialize every page
out of the JVM. These expressions handle omitted cell and row end tags, mixed-case names, any quoting
style, entities, nested divs and tables, and markup inside comments, scripts and quoted attribute
values. CSS classes match as whole words.
"""

from __future__ import annotations

import json
import re
from html import unescape
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    format_string,
    from_json,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from closingbell.functions.arrays import evaluate_once
from closingbell.functions.text import strip_space

# All repeated groups are possessive: Java would otherwise recurse per repetition and overflow the stack on long pages.
_NAME_END = r"(?=[\s/>])"
_ATTRIBUTES = r"""(?>[^<>=]*)(?:=\s*(?:"[^"]*"|'[^']*')?[^<>=]*)*+"""
_ATTRIBUTE = r"""[\s/]*+[^\s/<>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s<>]*+))?+"""
_TAG = rf"<[A-Za-z/!?]{_ATTRIBUTES}>?"
_NOT_RENDERED = rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style|textarea){_NAME_END}{_ATTRIBUTES}.*?(?:</\1\s*>|\z))"
_QUOTED_BRACKET = r"""=\s*+(?:"[^"<]*+|'[^'<]*+)<"""
# Placeholder tag for a removed comment or script, so the text on either side isn't merged.
_GAP = "<!>"
_VOID_TAG = r"(?i)\A<(?:[!?]|(?:area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr)[\s/>])"

# Tags that close each table element, even when its own end tag is omitted.
_SECTION_ENDS = "thead|tbody|tfoot|table"
_ROW_ENDS = f"tr|{_SECTION_ENDS}"
_CELL_ENDS = f"td|th|{_ROW_ENDS}"

# Named entities. Map lookups are linear scans, so the common HTML 4 names come first.
_NAMED_ENTITIES_JSON = json.dumps(
    {f"{name};": html5[f"{name};"] for name in name2codepoint} | html5
)
# Legacy entity names that need no semicolon, longest first.
_LEGACY_ENTITY_NAMES = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
)
# Code points below 160 are decoded as Windows-1252, and most control characters are dropped.
_LOW_CODE_POINTS_JSON = json.dumps(
    [unescape(f"&#{code_point};") for code_point in range(160)]
)
_NUMERIC_ENTITY = "#x[0-9a-f]++;?|#[0-9]++;?"


def rendered(html: Column) -> Column:
    """Remove comments, scripts and styles from a page, and escape `<` in attribute values.

    The other functions in this module expect this form, in which every `<` before a name starts a tag.
    """

    def clean_token(token: Column) -> Column:
        visible = regexp_replace(token, rf"\A{_NOT_RENDERED}", _GAP)
        return regexp_replace(visible, r"(?!\A)<", "&lt;")

    cleaned_html = array_join(
        transform(_find_all(html, f"{_NOT_RENDERED}|{_TAG}|<?+[^<]*+", 0), clean_token),
        "",
    )
    return when(html.rlike(_QUOTED_BRACKET), cleaned_html).otherwise(
        regexp_replace(html, _NOT_RENDERED, _GAP)
    )


def text_of(markup: Column) -> Column:
    """Extract the text, including that of nested elements, with entities decoded and outer whitespace stripped."""
    tokens = _find_all(
        markup, f"{_TAG}|(&(?:{_NUMERIC_ENTITY}|[a-z0-9]++;?)?|<?+[^&<]*+)", 1
    )
    decoded = _decode_entities(tokens, by_prefix=True)
    return strip_space(
        when(markup.contains("&"), decoded).otherwise(regexp_replace(markup, _TAG, ""))
    )


def get_attribute(tag: Column, name: str) -> Column:
    """Return the decoded value of an attribute of the leading tag, or null if the attribute is absent."""
    value_pattern = r"""(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+))?"""
    pattern = rf"(?i)\A<[^\s/>]++{_attribute_prefix_pattern(name)}{value_pattern}"
    raw_value = regexp_extract(tag, pattern, 1)
    # As in a browser, "&copy=1" in a URL is a query parameter, not an entity.
    decoded = _decode_entities(
        _find_all(raw_value, f"[^&]++|&(?:{_NUMERIC_ENTITY}|[a-z0-9]++[;=]?)?", 0),
        by_prefix=False,
    )
    return when(
        tag.rlike(pattern), when(tag.contains("&"), decoded).otherwise(raw_value)
    )


def find_start_tags(markup: Column, tag_name: str) -> Column:
    """Return all start tags with the given name."""
    return _find_all(markup, rf"<{tag_name}{_tag_suffix_pattern()}", 0)


def links(markup: Column, css_class: str | None = None) -> Column:
    """Return every `a` element, from its start tag to the end of its content."""
    return _find_all(markup, _link(css_class), 0)


def find_first_link(markup: Column, css_class: str) -> Column:
    """Return the first `a` element with the given class, or "" if there is none."""
    return regexp_extract(markup, f"(?i){_link(css_class)}", 0)


def first_child_link(content: Column) -> Column:
    """Return the start tag of the first direct child `a` in an element's content, or null."""

    def scan_tag(acc: Column, tag: Column) -> Column:
        child_link = when((acc.depth == 0) & tag.rlike(rf"(?i)\A<a{_NAME_END}"), tag)
        depth_delta = (
            when(tag.startswith("</"), -1).when(tag.rlike(_VOID_TAG), 0).otherwise(1)
        )
        depth = greatest(acc.depth + depth_delta, lit(0))
        return struct(
            depth.alias("depth"), coalesce(acc.link, child_link).alias("link")
        )

    initial = struct(lit(0).alias("depth"), lit(None).cast("string").alias("link"))
    return aggregate(_find_all(content, _TAG, 0), initial, scan_tag).link


def find_first_div(markup: Column, css_class: str) -> Column:
    """Return the first `div` with the given class, up to its matching end tag or the end of the page, or null."""

    def scan_segment(acc: Column, segment: Column) -> Column:
        depth = acc.depth + when(segment.startswith("</"), -1).otherwise(1)
        is_open = (depth > 0) & ((acc.depth > 0) | (acc.taken == 0))
        next_acc = struct(depth.alias("depth"), (acc.taken + 1).alias("taken"))
        return when(is_open, next_acc).otherwise(
            struct(lit(0).alias("depth"), acc.taken.alias("taken"))
        )

    def concat_until_closed(segments: Column) -> Column:
        initial = struct(lit(0).alias("depth"), lit(0).alias("taken"))
        return when(
            segments[0] != "",
            array_join(
                F.slice(segments, 1, aggregate(segments, initial, scan_segment).taken),
                "",
            ),
        )

    remaining_markup = regexp_extract(
        markup, rf"(?is)<div{_tag_suffix_pattern(css_class)}.*", 0
    )
    return evaluate_once(
        split(remaining_markup, rf"(?i)(?=</?div{_NAME_END})"), concat_until_closed
    )


def mark_table_depth(markup: Column) -> Column:
    """Append the nesting depth to each table tag's name (`<td@2>`) if the markup has nested tables.

    This stops an inner table's rows and cells from closing the enclosing cell.
    """

    def mark_segment(acc: Column, segment: Column) -> Column:
        depth = acc.depth + segment.rlike(rf"(?i)\A<table{_NAME_END}").cast("int")
        marked = regexp_replace(
            segment,
            lit(rf"(?i)</?(?:{_CELL_ENDS}){_NAME_END}"),
            format_string("$0@%d", depth),
        )
        next_depth = greatest(
            depth - segment.rlike(r"(?i)</table\s*>\z").cast("int"), lit(0)
        )
        return struct(next_depth.alias("depth"), concat(acc.text, marked).alias("text"))

    segments = split(markup, rf"(?i)(?=<table{_NAME_END})|(?<=</table\s{{0,9}}>)")
    marked = aggregate(
        segments, struct(lit(0).alias("depth"), lit("").alias("text")), mark_segment
    ).text
    has_nested_tables = markup.rlike(
        rf"(?i)<table{_NAME_END}{_content_until_pattern('table')}<table"
    )
    return when(has_nested_tables, marked).otherwise(markup)


def extract_sections(markup: Column, tag_name: str) -> Column:
    """Return the content of every outermost `thead` or `tbody`."""
    return _find_all(
        markup,
        rf"{_table_tag_pattern(tag_name)}({_content_until_pattern(_same_depth_pattern(_SECTION_ENDS))})",
        2,
    )


def rows(section: Column) -> Column:
    """Return the content of every `tr`."""
    return _extract_contents(section, _table_tag_pattern("tr"), _ROW_ENDS)


def cells(markup: Column, tag_name: str, css_class: str | None = None) -> Column:
    """Return the content of every `td` or `th`, optionally filtered by class."""
    return _extract_contents(
        markup, _table_tag_pattern(tag_name, css_class), _CELL_ENDS
    )


def has_cell(markup: Column, css_class: str) -> Column:
    return markup.rlike(f"(?i){_table_tag_pattern('td', css_class)}")


def _find_all(markup: Column, pattern: str, group: int) -> Column:
    return regexp_extract_all(markup, lit(f"(?i){pattern}"), group)


def _extract_contents(
    markup: Column, start_tag_pattern: str, end_tag_names: str
) -> Column:
    """Return each table element's content. Matching resumes after it, unless a depth marker signals possible nesting."""
    return _find_all(
        markup,
        rf"{start_tag_pattern}(?=({_content_until_pattern(_same_depth_pattern(end_tag_names))}))(?:\1\2)?",
        2,
    )


def _attribute_prefix_pattern(name: str) -> str:
    """Build a pattern for a tag's attributes up to and including the given attribute name."""
    name_pattern = rf"[\s/]*+{name}(?![^\s/>=])"
    return f"(?:(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}"


def _tag_suffix_pattern(css_class: str | None = None) -> str:
    """Build a pattern for the part of a start tag that follows its name."""
    if css_class is None:
        return rf"{_NAME_END}{_ATTRIBUTES}>"
    escaped_class = re.escape(css_class)
    value_pattern = rf"""(?-i:"(?:[^"]*\s)?{escaped_class}[\s"]|'(?:[^']*\s)?{escaped_class}[\s']|{escaped_class}[\s>])"""
    return rf"{_NAME_END}(?={_attribute_prefix_pattern('class')}\s*+=\s*+{value_pattern}){_ATTRIBUTES}>"


def _link(css_class: str | None) -> str:
    return f"<a{_tag_suffix_pattern(css_class)}" + _content_until_pattern(
        f"(?:a|{_CELL_ENDS})(?:@[0-9]+)?"
    )


def _table_tag_pattern(tag_name: str, css_class: str | None = None) -> str:
    """Build a pattern for a table element's start tag; group 1 captures its depth marker, if any."""
    return rf"<{tag_name}((?:@[0-9]+)?){_tag_suffix_pattern(css_class)}"


def _same_depth_pattern(tag_names: str) -> str:
    return rf"(?:{tag_names})\1"


def _content_until_pattern(tag_names: str) -> str:
    """Build a pattern for everything up to the next start or end tag matching `tag_names`."""
    return rf"(?>[^<]*)(?:<(?!/?{tag_names}[\s/>])[^<]*)*+"


def _decode_entities(tokens: Column, by_prefix: bool) -> Column:
    """Concatenate tokens, decoding any entities. With `by_prefix`, a legacy name matches even if more letters follow."""
    entity_map = from_json(lit(_NAMED_ENTITIES_JSON), "map<string,string>")

    def decode_numeric(token: Column) -> Column:
        hex_value = conv(
            regexp_extract(token, r"(?i)\A&#x0*([0-9a-f]{1,6});?\z", 1), 16, 10
        ).try_cast("int")
        return evaluate_once(
            coalesce(
                regexp_extract(token, r"\A&#([0-9]+)", 1).try_cast("int"), hex_value
            ),
            decode_code_point,
        )

    def decode_code_point(code_point: Column) -> Column:
        return (
            when(
                ~(
                    code_point.between(0, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
                ).eqNullSafe(True),
                "\ufffd",
            )
            .when(
                code_point < 160,
                from_json(lit(_LOW_CODE_POINTS_JSON), "array<string>")[code_point],
            )
            .when(
                code_point.between(0xFDD0, 0xFDEF)
                | (code_point.bitwiseAND(0xFFFE) == 0xFFFE),
                "",
            )
            .otherwise(decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32"))
        )

    def decode_legacy_prefix(token: Column) -> Column:
        name = regexp_extract(token, rf"\A&({_LEGACY_ENTITY_NAMES})", 1)
        return concat(try_element_at(entity_map, name), substr(token, length(name) + 2))

    def decode_token(token: Column) -> Column:
        exact_match = try_element_at(entity_map, substr(token, lit(2)))
        named_value = (
            coalesce(exact_match, decode_legacy_prefix(token), token)
            if by_prefix
            else coalesce(exact_match, token)
        )
        return (
            when(~token.startswith("&"), token)
            .when(token.startswith("&#"), decode_numeric(token))
            .otherwise(named_value)
        )

    return array_join(transform(tokens, decode_token), "")
