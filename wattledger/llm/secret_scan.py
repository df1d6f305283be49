"""Detect and mask credentials in text using only built-in Spark functions.

Known secret formats are matched by regex. Any other long sequence of base64 or base64url characters
is a candidate, and is treated as a secret unless the randomness tests detect structure in it.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    isnotnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from wattledger.llm.expressions import let, running
from wattledger.llm.randomness import (
    battery,
    combine_p_values,
    benjamini_hochberg_threshold,
    infer_encoding,
)

MIN_RANDOM_LENGTH = 20
FALSE_DISCOVERY_RATE = 0.05

# Known secret formats: (regex, capture group containing the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
KINDS = (*SECRET_PATTERNS, "random")


def find_secrets(
    text: Column | str,
    min_random_length: int = MIN_RANDOM_LENGTH,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> Column:
    """Return all secrets in a text, sorted by start and then `KINDS` order. Null text has none.

    Each secret has a `kind`, the match's `start` and `end` in code points (zero-based, end
    exclusive), and `secret_start`, which skips the variable name in an assignment. Matches of the
    same kind never overlap; matches of different kinds may.

    Candidates are classified as ordinary text by a weighted Benjamini-Hochberg procedure applied
    per text (Genovese, Roeder and Wasserman, 2006). At most `false_discovery_rate` of those
    classified this way are expected to be random. A candidate's weight is `min_random_length`
    divided by its length, since the tests have little power on short candidates, which are mostly
    words, while long ones are mostly keys.
    """

    def find_all_spans(doc: Column) -> Column:
        known = [_find_pattern_spans(doc, kind) for kind in SECRET_PATTERNS]
        return concat(
            *known, _find_random_spans(doc, min_random_length, false_discovery_rate)
        )

    return transform(
        sort_array(let(coalesce(text, lit("")), find_all_spans)),
        lambda span: struct(
            get(lit(list(KINDS)), span["kind"]).alias("kind"),
            *(span[field].alias(field) for field in ("start", "end", "secret_start")),
        ),
    )


def mask_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each of `secrets` in the text with `mask`, merging overlapping spans.

    Variable names in assignments are preserved. Null text and text without secrets are unchanged.
    """

    def redact(spans: Column) -> Column:
        ends = array_prepend(running(spans["end"], greatest), 0)
        starts = array_append(spans["start"], F.length(text))
        gaps = zip_with(
            ends, starts, lambda a, b: struct(a.alias("at"), (b - a).alias("size"))
        )
        segments = F.filter(gaps, lambda gap: gap["size"] >= 0)
        return let(
            encode(text, "UTF-32"),
            lambda utf32: array_join(
                transform(segments, lambda s: _slice_utf32(utf32, s)), mask
            ),
        )

    sorted_spans = sort_array(
        transform(
            secrets,
            lambda s: struct(s["secret_start"].alias("start"), s["end"].alias("end")),
        )
    )
    return let(
        sorted_spans, lambda spans: when(size(spans) > 0, redact(spans)).otherwise(text)
    )


def _slice_utf32(utf32_text: Column, segment: Column) -> Column:
    """Extract a substring of UTF-32 text. With UTF-8, every slice would scan from the start."""
    byte_order_mark = lit(b"\x00\x00\xfe\xff")
    segment_bytes = utf32_text.substr(4 * segment["at"] + 1, 4 * segment["size"])
    return decode(concat(byte_order_mark, segment_bytes), "UTF-32")


def _find_pattern_spans(text: Column, kind: str) -> Column:
    pattern, group, min_length = SECRET_PATTERNS[kind]

    def get_secret_lengths(matches: Column) -> Column:
        lengths = transform(
            matches, lambda m: F.length(regexp_extract(m, pattern, group))
        )
        return transform(lengths, lambda length: when(length >= min_length, length))

    return _find_spans(text, kind, pattern, get_secret_lengths)


def _find_random_spans(text: Column, min_length: int, fdr: float) -> Column:
    def weighted_p_value(token: Column) -> Column:
        p_value = let(
            infer_encoding(token)["alphabet"],
            lambda alphabet: when(
                isnotnull(alphabet), combine_p_values(battery(token, alphabet))
            ),
        )
        return coalesce(p_value, lit(0.0)) * F.length(token) / min_length

    def get_secret_lengths(tokens: Column) -> Column:
        def lengths_if_random(p_values: Column, cutoff: Column) -> Column:
            return zip_with(
                tokens, p_values, lambda token, p: when(p > cutoff, F.length(token))
            )

        return let(
            transform(tokens, weighted_p_value),
            lambda ps: let(
                benjamini_hochberg_threshold(ps, fdr),
                lambda cutoff: lengths_if_random(ps, cutoff),
            ),
        )

    key_char_class = "[A-Za-z0-9+/_-]"
    pattern = f"(?<!{key_char_class}){key_char_class}{{{min_length},}}"
    return _find_spans(text, "random", pattern, get_secret_lengths)


def _find_spans(
    text: Column,
    kind: str,
    pattern: str,
    get_secret_lengths: Callable[[Column], Column],
) -> Column:
    """Return the spans of regex matches that end in a secret.

    `get_secret_lengths` returns the secret's length for each match, or null if it has no secret.
    Spark doesn't expose match offsets, so they come from a cumulative sum of match and gap lengths.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = zip_with(
            running(strides, operator.add),
            matches,
            lambda end, match: struct(
                (end - F.length(match)).alias("start"),
                lit(KINDS.index(kind)).alias("kind"),
                end.alias("end"),
            ),
        )
        candidate_spans = zip_with(
            spans,
            get_secret_lengths(matches),
            lambda span, length: span.withField("secret_start", span["end"] - length),
        )
        secret_spans = F.filter(
            candidate_spans, lambda span: isnotnull(span["secret_start"])
        )
        return when(size(matches) > 0, secret_spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)
