"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail the rules, the rest are rejected too. A raw failure rate could
reject a host for one bad page, so rates are shrunk towards a beta prior fitted to all hosts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_replace,
    size,
    try_parse_url,
    when,
)

from lakeseal.execution import materialize
from lakeseal.llm.arrays import (
    Batches,
    factorize,
    window_coverage_mask,
    lengths_to_parent_indices,
    split_batches,
)
from lakeseal.llm.skew import join_groups
from lakeseal.llm.tables import read_table, sanitize_text
from lakeseal.llm.words import Words, to_binary_array, window_starts

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"

# Documents matching any of these SQL predicates are dropped.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
# These signals are too weak to drop a document and only count towards its host's failure rate.
HOST_RULES = {
    "many_symbols": "10 * n_symbols > word_chars",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "repeated_lines": "20 * n_dup_lines > n_words",
}

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate."""

    mean: float
    strength: float

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failed + self.mean * self.strength) / (n_docs + self.strength)


def domain_of(url: Column | str) -> Column:
    """Extract a URL's lowercase hostname without the ``www.`` prefix, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\d*\.", "")


def compute_quality_metrics(docs: DataFrame, host: Column | str) -> DataFrame:
    """Compute quality metrics and evaluate the rules for each document.

    Return ``doc_id``, ``host``, the ``QUALITY_METRICS``, ``failed_rules`` and ``base_failed``.
    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated trigram.
    """
    texts = docs.select(col("doc_id").cast("long"), host, sanitize_text()).toDF(
        "id", "host", "text"
    )
    metrics_df = texts.withColumn("host", col("host").cast("string")).mapInArrow(
        _compute_batch_metrics,
        "doc_id long, host string, "
        + ", ".join(f"{name} long" for name in QUALITY_METRICS),
    )
    failures = [
        when(expr(rule), name) for name, rule in (BASE_RULES | HOST_RULES).items()
    ]
    return metrics_df.withColumns(
        {
            "failed_rules": array_compact(array(*failures)),
            "base_failed": expr(" OR ".join(BASE_RULES.values())),
        }
    )


def count_failures(metrics_df: DataFrame) -> DataFrame:
    """Count each host's rows, rows failing any rule (``n_failed``), and failures per rule."""
    rule_counts = [
        count_if(array_contains("failed_rules", name)).alias(f"n_{name}")
        for name in BASE_RULES | HOST_RULES
    ]
    n_failed = count_if(size("failed_rules") > 0).alias("n_failed")
    with_host_df = metrics_df.where("host IS NOT NULL")
    return with_host_df.groupBy("host").agg(
        count("*").alias("n_rows"), n_failed, *rule_counts
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta distribution to the hosts' failure rates by the method of moments.

    Hosts are weighted equally, so a large one cannot dominate the prior. Sampling variance is
    subtracted; if it explains all variation between hosts, the prior gets the maximum strength.
    """
    mean, variance, sampling_noise = host_counts.selectExpr(
        "avg(n_failed / n_rows)", "var_pop(n_failed / n_rows)", "avg(1 / n_rows)"
    ).first()
    min_strength, max_strength = PRIOR_STRENGTHS
    if not variance or sampling_noise == 1:
        return BetaPrior(mean or 0.0, max_strength)
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return BetaPrior(
        mean, max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
    )


def evaluate_documents(
    docs: DataFrame, host: Column | str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Add ``host_failure_rate``, ``host_rejected`` and ``kept`` to ``compute_quality_metrics``.

    ``kept`` is true unless the row fails a base rule or its host's smoothed failure rate exceeds
    ``max_failure_rate``. Null or empty text has no words and fails ``too_short``. Rows with a null
    host have a null rate and are subject to the base rules only. All rows are counted and returned,
    including duplicates and null ids, and text is never truncated. Empty input returns no rows.
    """
    metrics_df = materialize(compute_quality_metrics(docs, host), "quality")
    host_counts = materialize(count_failures(metrics_df), "hosts")
    smoothed_rate = fit_prior(host_counts).shrink(col("n_failed"), col("n_rows"))
    host_rates = host_counts.select(
        "host", "n_rows", smoothed_rate.alias("host_failure_rate")
    )
    is_rejected = coalesce(col("host_failure_rate") > max_failure_rate, lit(False))
    return (
        join_groups(metrics_df, host_rates, "host")
        .unionByName(metrics_df.where("host IS NULL"), allowMissingColumns=True)
        .select(
            *metrics_df.columns, "host_failure_rate", is_rejected.alias("host_rejected")
        )
        .withColumn("kept", expr("NOT (base_failed OR host_rejected)"))
    )


def _compute_batch_metrics(batches: Batches) -> Batches:
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        doc_indices = lengths_to_parent_indices(words.counts)
        word_bytes = np.bincount(
            doc_indices, words.ends - words.starts, len(batch)
        ).astype(np.int64)
        metrics = [
            words.counts,
            word_bytes - _count_bytes(words, words.data >> 6 == 0b10),
            _count_bytes(words, is_symbol[words.data]),
            np.bincount(_duplicate_line_doc_indices(words), minlength=len(batch)),
            np.bincount(
                doc_indices[_repeated_window_mask(words)], minlength=len(batch)
            ),
        ]
        column_names = ["doc_id", "host", *QUALITY_METRICS]
        yield pa.record_batch([batch["id"], batch["host"], *metrics], column_names)


def _count_bytes(words: Words, byte_mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_offsets))


def _duplicate_line_doc_indices(words: Words) -> np.ndarray:
    line_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    doc_indices = np.searchsorted(words.text_offsets, line_offsets[:-1], "right") - 1
    line_keys = (
        factorize(to_binary_array(words.data, line_offsets)) * len(words.offsets)
        + doc_indices
    )
    is_duplicate = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    return doc_indices[is_duplicate]


def _repeated_window_mask(words: Words, width: int = 3) -> np.ndarray:
    word_codes = factorize(words.strings())
    starts, window_keys = window_starts(words.offsets, width)
    for step in range(width):
        # A window can only repeat within a document if its prefix does, so most are pruned early.
        window_keys = factorize(window_keys * len(words) + word_codes[starts + step])
        is_repeated = np.bincount(window_keys)[window_keys] > 1
        starts = starts[is_repeated]
        window_keys = window_keys[is_repeated]
    return window_coverage_mask(starts, width, len(words))


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its document- and host-level filter results."""
    evaluated_df = evaluate_documents(read_table(spark, data_dir, "documents"))
    return evaluated_df.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", "host", "host_rejected"
    )
