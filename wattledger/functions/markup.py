"""Extraction of visible text and embedded scripts from HTML pages."""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
)

from wattledger.functions.text import WHITE_SPACE
from wattledger.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Unterminated markup matches to the end of the page, so no pattern scans a page twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_RAW_TEXT_ELEMENT = (
    rf"((script|style)(?=[\s/>]){_ATTRIBUTES}>.*?)(?:</\2(?=[\s/>])[^>]*+>?|\z)"
)
_TAG = rf"/?[a-z]{_ATTRIBUTES}>?"
_DECLARATION = r"[!?][^>]*+>?"
_MARKUP = f"(?is)<(?:{_COMMENT}|{_RAW_TEXT_ELEMENT}|{_TAG}|{_DECLARATION})"

_OTHER_ATTRIBUTE = (
    r"""(?!type\s*=)[^\s>=]++(?:\s*=\s*(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+\s*+"""
)
_JSON_LD_START = (
    rf"""(?i)^script\s++(?:{_OTHER_ATTRIBUTE})*+"""
    r"""type\s*=\s*(?:(["'])application/ld\+json\1|application/ld\+json[\s>])"""
)

# Python rejects integer strings with thousands of digits. Truncating to eight significant digits
# is safe because the value is still outside the Unicode range.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def visible_text(page: Column | str) -> Column:
    """Extract a page's non-empty text nodes, unescaped and trimmed, joined by newlines.

    Spark can't decode HTML character references, so decoding runs in an Arrow UDF.
    """
    return arrow_udf(_decode_pages, "string")(array_remove(split(page, _MARKUP), ""))


def json_ld_scripts(page: Column | str) -> Column:
    """Extract a page's JSON-LD script bodies, ignoring any inside comments or other scripts."""
    elements = array_remove(regexp_extract_all(page, lit(_MARKUP), 1), "")
    scripts = F.filter(elements, lambda element: element.rlike(_JSON_LD_START))
    return transform(
        scripts, lambda script: regexp_replace(script, f"^{_ATTRIBUTES}>", "")
    )


def _decode_pages(pages: pa.Array) -> pa.Array:
    texts = [
        None if nodes is None else _decode_page(nodes) for nodes in pages.to_pylist()
    ]
    return pa.array(texts, pa.string())


def _decode_page(nodes: list[str]) -> str:
    decoded = (
        html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", n)) if "&" in n else n
        for n in nodes
    )
    return "\n".join(filter(None, (node.strip(WHITE_SPACE) for node in decoded)))
