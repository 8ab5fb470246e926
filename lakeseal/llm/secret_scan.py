"""Detect and mask credentials in text, using only Spark built-in functions and no shuffle.

Known secret formats are matched by regex. Other keys are detected by entropy: a window slides over
every long run of key characters, and the run is reported if any window's Shannon entropy reaches
the threshold for the run's character class, unless the run matches the allow list.
"""

import math
import string
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    greatest,
    instr,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lakeseal.functions.common import bind_once
from lakeseal.llm.tables import read_table, sanitize_text

# Known secret formats: kind -> (regex, capture group of the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
KINDS = (*PATTERNS, "entropy")

WINDOW = 20
ALPHABET = string.ascii_letters + string.digits + "+/_-"
CANDIDATE_PATTERN = rf"([A-Za-z0-9+/_-]{{{WINDOW},}})={{0,2}}"

# Entropy thresholds in bits per character, by character class, narrowest class first.
# About 95% of random windows in a class reach its threshold.
ENTROPY_THRESHOLDS = {
    r"[0-9]+": 2.6,
    r"[0-9a-f]+|[0-9A-F]+": 3.0,
    r"[0-9a-z]+|[0-9A-Z]+": 3.5,
    r".+": 3.75,
}

# Known high-entropy false positives. Each pattern must match the entire candidate.
ALLOW_LIST = (
    # UUIDs
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    # Integrity hashes of web resources and packages
    r"sha(?:1|256|384|512)-.+",
    # Placeholders and sequential characters
    r"(?i).*(?:example|sample|dummy|placeholder|changeme|abcdefgh|01234567).*",
    # Words, plus identifiers and paths made of words and numbers
    r"(?:[A-Za-z][a-z]++|(?<![A-Za-z0-9])(?:[A-Z]++|[a-z]?[0-9]*+)(?![A-Za-z0-9])|[+/_-])++",
)

_SCAN_BLOCK = 256


def secrets_in(
    text: Column | str = "text", allow_list: Sequence[str] = ALLOW_LIST
) -> Column:
    """Scan text for secrets and return the findings, sorted by ``start``, then ``KINDS`` order.

    Each finding has a ``kind``, the ``start`` and exclusive ``end`` of its match in code points,
    and ``secret_start``, which skips the key name in an assignment. Matches are leftmost and do not
    overlap within a kind, but one secret can match several kinds. The allow list applies only to
    ``entropy`` findings. Null or empty text has no findings, and long text is scanned in full.
    """

    def scan(text: Column) -> Column:
        pattern_findings = concat(
            *(_find_pattern_secrets(text, kind) for kind in PATTERNS)
        )
        findings = array_sort(
            concat(pattern_findings, _find_high_entropy_secrets(text, allow_list))
        )
        return transform(findings, lambda span: span.dropFields("rank"))

    return bind_once(sanitize_text(text), scan)


def find_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings`` from ``secrets_in``.

    Rows are scanned independently, including duplicates and null ids. Empty input returns no rows.
    """
    return docs.select("doc_id", secrets_in("text", allow_list).alias("findings"))


def mask_secrets(
    docs: DataFrame, mask: str = "[SECRET]", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping secrets into one mask.

    All rows and other columns are preserved. Text without findings, including null, is unchanged.
    """

    def replace_spans(characters: Column, spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def mask_segment(span: Column, index: Column) -> Column:
            prefix = slice_text(max_ends[index], span["secret_start"])
            return when(
                span["secret_start"] >= max_ends[index], concat(prefix, lit(mask))
            )

        suffix = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, mask_segment), ""), suffix)

    def mask_text(spans: Column) -> Column:
        inputs = struct(
            split(sanitize_text(), "").alias("characters"),
            _prefix_scan(spans["end"], greatest).alias("reach"),
        )
        masked = bind_once(
            inputs, lambda x: replace_spans(x["characters"], spans, x["reach"])
        )
        return when(size(spans) > 0, masked).otherwise(col("text"))

    secret_spans = transform(
        secrets_in("text", allow_list),
        lambda span: struct(
            span["secret_start"].alias("secret_start"), span["end"].alias("end")
        ),
    )
    return docs.withColumn("text", bind_once(array_sort(secret_spans), mask_text))


def peak_entropy(candidate: Column) -> Column:
    """Return the maximum Shannon entropy, in bits, over sliding windows of ``WINDOW`` characters.

    ``candidate`` must contain only ``ALPHABET`` characters. A window's entropy is
    ``log2(n) - sum(c * log2(c)) / n`` over its character counts. Each step changes two counts, so
    only two terms of the sum need updating.
    """
    terms = [count * math.log2(count) if count else 0.0 for count in range(WINDOW + 2)]
    deltas = lit([after - before for before, after in pairwise(terms)])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def find_min_window_sum(symbols: Column) -> Column:
        def advance_window(acc: Column, pos: Column) -> Column:
            counts, incoming = acc["counts"], symbols[pos]
            outgoing = when(pos >= WINDOW, symbols[pos - WINDOW]).otherwise(-1)
            decrement = when(pos >= WINDOW, deltas[counts[outgoing] - 1]).otherwise(0.0)
            total = (
                acc["total"]
                - decrement
                + deltas[counts[incoming] - (incoming == outgoing).cast("int")]
            )
            return make_state(
                transform(
                    counts,
                    lambda n, s: n
                    + (s == incoming).cast("int")
                    - (s == outgoing).cast("int"),
                ),
                total,
                when(pos >= WINDOW, least(acc["least"], total)).otherwise(total),
            )

        initial = make_state(array_repeat(lit(0), len(ALPHABET)), lit(0.0), lit(0.0))
        return aggregate(sequence(lit(0), size(symbols) - 1), initial, advance_window)[
            "least"
        ]

    symbols = transform(
        split(candidate, ""), lambda char: instr(lit(ALPHABET), char) - 1
    )
    return math.log2(WINDOW) - bind_once(symbols, find_min_window_sum) / WINDOW


def _find_pattern_secrets(text: Column, kind: str) -> Column:
    pattern, group, min_length = PATTERNS[kind]

    def get_secret_length(match: Column) -> Column:
        length = F.length(regexp_extract(match, pattern, group))
        return when(length >= min_length, length)

    return _find_secret_spans(text, kind, pattern, get_secret_length)


def _find_high_entropy_secrets(text: Column, allow_list: Sequence[str]) -> Column:
    def is_full_match(candidate: Column, pattern: str) -> Column:
        return candidate.rlike(f"^(?:{pattern})$")

    def is_secret(candidate: Column) -> Column:
        is_allowed = lit(False)
        for pattern in allow_list:
            is_allowed |= is_full_match(candidate, pattern)
        threshold = coalesce(
            *(
                when(is_full_match(candidate, char_class), bits)
                for char_class, bits in ENTROPY_THRESHOLDS.items()
            )
        )
        return ~is_allowed & (peak_entropy(candidate) >= threshold)

    def get_secret_length(match: Column) -> Column:
        return when(bind_once(rtrim(match, lit("=")), is_secret), F.length(match))

    return _find_secret_spans(text, "entropy", CANDIDATE_PATTERN, get_secret_length)


def _find_secret_spans(
    text: Column, kind: str, pattern: str, get_secret_length: Callable[[Column], Column]
) -> Column:
    """Return the spans of matches that end in a secret, i.e. ``get_secret_length`` is not null.

    Spark does not expose match offsets, so they come from a running sum of match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            (end - F.length(match)).alias("start"),
            lit(KINDS.index(kind)).alias("rank"),
            end.alias("end"),
            lit(kind).alias("kind"),
            (end - get_secret_length(match)).alias("secret_start"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.slice(_prefix_scan(lengths, lambda a, b: a + b), 2, size(matches))
        spans = F.filter(
            zip_with(matches, ends, build_span), lambda s: s["secret_start"].isNotNull()
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return an array's prefix scan (e.g. running sum or maximum), with a leading zero.

    Appending to an array copies it, so long arrays are processed in blocks.
    """

    def scan_block(values: Column, initial: Column) -> Column:
        def append(acc: Column, value: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), value)))

        return aggregate(values, array(initial), append)

    def scan_in_blocks(values: Column) -> Column:
        block_starts = sequence(
            lit(1), greatest(size(values), lit(1)), lit(_SCAN_BLOCK)
        )

        def append_block(acc: Column, start: Column) -> Column:
            block = scan_block(F.slice(values, start, _SCAN_BLOCK), element_at(acc, -1))
            return concat(acc, F.slice(block, 2, _SCAN_BLOCK))

        return aggregate(block_starts, array(lit(0)), append_block)

    return bind_once(numbers, scan_in_blocks)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secrets by kind and position, without exposing the values."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )
