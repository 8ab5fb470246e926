import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from lakeseal.llm.quality import (
    QUALITY_METRICS,
    domain_of,
    fit_prior,
    host_quality_verdicts,
    evaluate_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    tokenize,
)
from tests.support.rows import assert_same_rows, collect_by_key, tuples


def expected_metrics(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + k for i, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_corpus_metrics_match_brute_force_and_no_host_is_rejected(spark, corpus):
    rows = tuples(
        pq.read_table(f"{corpus}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (id, *(metrics := expected_metrics(text)), not metrics[-1]) for id, text in rows
    ]
    result_df = host_quality_verdicts(spark, corpus).drop("host", "host_rejected")
    assert_same_rows(tuples(result_df), expected)


def test_edge_case_metrics_match_brute_force(spark):
    rng = random.Random(1)
    noise = [
        "".join(rng.choices("ab#é  \n\r", k=rng.randrange(300))) for _ in range(200)
    ]
    long_text = " ".join(generate_words(0, 150_000) + generate_words(0, 10))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *noise, long_text, "a a a a", "x\nx\r\nx"]),
        (None, "b"),
        (3, "one"),
    ]
    result_df = evaluate_documents(documents(spark, rows), "host")
    actual = tuples(result_df.select("doc_id", *QUALITY_METRICS, "base_failed"))
    assert_same_rows(actual, [(id, *expected_metrics(text)) for id, text in rows])


def test_rejects_host_only_with_sufficient_failures(spark):
    host_counts = {"spam": (5, 195), "small": (1, 2), None: (1, 9)}
    host_counts |= {f"fine{n}": (18 - n % 3, 2 + n % 3) for n in range(60)}
    passing_text = " ".join(generate_words(0, 60))
    rows = [
        (0, text, host and f"https://WWW.{host}.example/page")
        for host, (n_passed, n_failed) in host_counts.items()
        for text in [passing_text] * n_passed + ["short"] * n_failed
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id int, text string, url string")
    )
    result_df = evaluate_documents(docs_df, domain_of("url"))
    assert (
        result_df.count() == len(rows)
        and result_df.where("base_failed AND kept").isEmpty()
    )
    hosts = collect_by_key(result_df.where("NOT base_failed").distinct(), "host")
    assert [host for host, row in hosts.items() if not row["kept"]] == ["spam.example"]
    assert 0.17 < hosts["small.example"]["host_failure_rate"] < 0.5
    assert hosts[None]["host_failure_rate"] is None


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 8000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    rows = np.column_stack([sizes, failures]).tolist()
    prior = fit_prior(spark.createDataFrame(rows, "n_rows long, n_failed long"))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.15)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(documents(spark, []), "host").collect() == []
