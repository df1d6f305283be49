"""Extract the main text of web pages, learning each site's template from its other pages."""

from collections.abc import Collection, Iterable
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from wattledger.llm.html_outline import Outline, Subtree
from wattledger.llm.tasks import map_texts, sanitize_text
from wattledger.operators.joins import lookup
from wattledger.runtime import materialize_as_parquet

MIN_PAGES = 4
MIN_SHARE = 0.5
MIN_SHARE_IN_ARTICLE = 0.9

_DIGESTS_TYPE = pa.struct({"content": pa.int64(), "digests": pa.list_(pa.int64())})


def extract_main_text(
    pages: DataFrame,
    min_pages: int = MIN_PAGES,
    min_share: float = MIN_SHARE,
    min_share_in_article: float = MIN_SHARE_IN_ARTICLE,
) -> DataFrame:
    """Return `pages` (`url`, `html`, any other columns) with `html` replaced by the main `text`.

    A subtree is removed as boilerplate if it appears on at least `min_pages` pages of its host and
    on at least `min_share` of them. Inside an <article> it must also reach `min_share_in_article`,
    since real content can repeat too. Elements marked up as navigation, ads, comments etc. are also
    removed, because they often vary between pages and markup is the only signal for small hosts.

    Whitespace within a block is collapsed, and blocks are joined with newlines. No rows are
    dropped: null HTML yields empty text, and pages without a host are processed with no template.
    """
    article_digest = when(col("share") >= min_share_in_article, col("digest"))
    templates_by_host = (
        find_site_templates(pages, min_pages, min_share)
        .groupBy("host")
        .agg(
            collect_list("digest").alias("around"),
            collect_list(article_digest).alias("within"),
        )
    )
    passthrough = struct(
        *(pages[f"`{name}`"] for name in pages.drop("html", "text").columns)
    )
    pages_with_host = pages.select(
        passthrough.alias("page"), _normalized_host().alias("host"), "html"
    )
    text = arrow_udf(_extract_page_texts, "string")(
        sanitize_text("html"), "around", "within"
    )
    return lookup(
        pages_with_host, materialize_as_parquet(templates_by_host), ["host"]
    ).select("page.*", text.alias("text"))


def find_site_templates(
    pages: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each `host`'s recurring subtrees by `digest`, with the `share` of pages they are on.

    Pages are deduplicated by content so that a mirrored article is not mistaken for a template.
    The output per host is bounded by its average number of subtrees per page / `min_share`.
    """
    page_hashes = map_texts(
        "html", _compute_subtree_digests, "content long, digests array<long>"
    )
    hashed_pages = pages.filter(isnotnull(_normalized_host())).select(
        _normalized_host().alias("host"), page_hashes.alias("page")
    )
    # Append a null sentinel digest to every page to count the total pages per host.
    digest = explode(array_append("page.digests", lit(None).cast("long")))
    counts = materialize_as_parquet(
        hashed_pages.select("host", "page.content", digest.alias("digest"))
        .groupBy("host", "digest")
        .agg(count_distinct("content").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    host_totals = counts.filter(isnull("digest")).select(
        "host", col("pages").alias("host_pages")
    )
    return (
        counts.filter(isnotnull("digest"))
        .join(host_totals, "host")
        .select("host", "digest", (col("pages") / col("host_pages")).alias("share"))
        .filter(col("share") >= min_share)
    )


def extract_page_text(
    page: Outline, around: Collection[int] = (), within: Collection[int] = ()
) -> str:
    """Extract a page's text, given the template digests to remove around and within articles.

    The remaining text comes from, in order of preference: articles with a headline, other articles
    (unless a headline elsewhere suggests they are teasers), <main>, or all low-link-density blocks.
    """

    def find_subtrees(purpose: str) -> list[Subtree]:
        return [subtree for subtree in page.subtrees if subtree.purpose == purpose]

    def compute_coverage(subtrees: Iterable[Subtree]) -> list[int]:
        deltas = [0] * (len(page.blocks) + 1)
        for subtree in subtrees:
            deltas[subtree.first] += 1
            deltas[subtree.end] -= 1
        return list(accumulate(deltas))

    def get_text(region_mask: Iterable) -> str:
        keep_mask = (
            in_region and not is_removed
            for in_region, is_removed in zip(region_mask, in_boilerplate)
        )
        return "\n".join(compress(page.blocks, keep_mask))

    in_article, in_main, in_headline = map(
        compute_coverage, map(find_subtrees, ("article", "main", "h1"))
    )
    headline_cumsum = list(accumulate(in_headline, initial=0))
    char_offsets = list(accumulate(map(len, page.blocks), initial=0))
    trees_with_headline = {
        tree
        for tree in page.subtrees
        if headline_cumsum[tree.end] > headline_cumsum[tree.first]
    }

    boilerplate, last_main_start = [], -1
    for tree in page.subtrees:
        last_main_start = tree.first if tree.purpose == "main" else last_main_start
        # A wrapper of <main>, or of the headline and most text, is layout even if marked clutter.
        has_most_text = (
            2 * (char_offsets[tree.end] - char_offsets[tree.first]) > char_offsets[-1]
        )
        is_layout = last_main_start >= tree.first or (
            tree in trees_with_headline and has_most_text
        )
        if (
            tree.digest in (within if in_article[tree.first] else around)
            or (tree.purpose == "clutter" and not is_layout)
            or (
                tree.purpose == "header"
                and not in_article[tree.first] + in_main[tree.first]
            )
        ):
            boilerplate.append(tree)
    in_boilerplate = compute_coverage(boilerplate)

    if main_article_text := get_text(
        compute_coverage(trees_with_headline.intersection(find_subtrees("article")))
    ):
        return main_article_text
    is_prose = (
        2 * link_chars < len(block)
        for block, link_chars in zip(page.blocks, page.linked)
    )
    article_text = get_text(in_article)
    fallback_text = get_text(in_main) or get_text(is_prose)
    return article_text if article_text and not get_text(in_headline) else fallback_text


def _normalized_host() -> Column:
    host = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#\s]+)", 1
    )
    return nullif(regexp_replace(lower(host), r":(80|443)?$", ""), lit(""))


def _compute_subtree_digests(htmls: pa.Array) -> pa.Array:
    def hash_page(page: Outline) -> tuple[int, list[int]]:
        content_hash = xxh3_64_intdigest(extract_page_text(page).encode()) >> 1
        return content_hash, list({subtree.digest for subtree in page.subtrees})

    return pa.array(
        [hash_page(Outline(html)) for html in htmls.to_pylist()], _DIGESTS_TYPE
    )


def _extract_page_texts(
    htmls: pa.Array, around: pa.Array, within: pa.Array
) -> pa.Array:
    texts = [
        extract_page_text(
            Outline(html.as_py()), *(set(digests.as_py() or ()) for digests in template)
        )
        for html, *template in zip(htmls, around, within)
    ]
    return pa.array(texts, pa.string())
