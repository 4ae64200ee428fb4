"""Tests for URL rules against SQL, and for language models against a reference and unseen URLs."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, isnotnull, lit, pmod, when, xxhash64

from doorgrid.llm import jobs, jobs_sql
from doorgrid.llm.url_filter import (
    CALIBRATION_FOLDS,
    fit_url_model,
    classify_urls,
    compute_log_ratios,
    build_rule_table,
)
from tests.llm.corpus import run_sql_on_table
from tests.support import (
    assert_same_rows,
    assert_same_table,
    executed_plan,
    make_df,
    collect_sorted_rows,
)

# Vocabulary for generating synthetic host names.
WORDS = {
    "allow": ("library", "science", "history", "garden", "museum"),
    "block": ("casino", "jackpot", "pills", "bonus", "xxwin"),
}


def make_random_url(rng: random.Random, verdict: str, domain: str) -> str:
    return f"{'-'.join(rng.choices(WORDS[verdict], k=3))}.{domain}/{rng.choice(WORDS[verdict])}"


def reference_log_likelihood(
    train_urls: list[str], url: str, order: int, vocab_size: int
) -> float:
    """Return the mean log-likelihood per character using Witten-Bell interpolation.

    Only contexts that occur at least twice in the training URLs are used.
    """

    def get_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        return [padded[i : i + order + 1] for i in range(len(text) + 1)]

    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for text in train_urls for ngram in get_ngrams(text)):
        for start in range(order + 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1
    log_likelihood = 0.0
    for ngram in get_ngrams(url):
        prob = 1 / vocab_size
        for start in range(order, -1, -1):
            if (counts := counts_by_context[ngram[start:-1]]).total() >= 2:
                prob = (counts[ngram[-1]] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        log_likelihood += math.log(prob)
    return log_likelihood / len(get_ngrams(url))


def test_job_applies_rules_without_python_udfs(spark, sample_dir):
    result_df = jobs.url_verdicts(spark, sample_dir)
    rule_verdict = when(isnotnull("rule"), col("verdict")).alias("verdict")
    expected = run_sql_on_table(sample_dir, "pages", jobs_sql.URL_RULE_VERDICTS_SQL)
    assert_same_table(
        result_df.select("page_id", "host", "path", "rule", rule_verdict), expected
    )
    assert not any(
        word in executed_plan(result_df) for word in ("Python", "Arrow", "Pandas")
    )
    assert {row.verdict for row in result_df.collect() if row.rule is None} == {
        "allow",
        "block",
    }


def test_log_ratios_match_reference_models(spark):
    rng = random.Random(0)
    rows = [
        (n, make_random_url(rng, v, "test"), v) for n, v in enumerate([*WORDS] * 20)
    ]
    examples_df = make_df(spark, "serial long, url string, verdict string", rows)
    train_rows = examples_df.where(
        pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) != 0
    ).collect()
    vocab_size = len(set("".join(row.url for row in train_rows))) + 2
    urls = ["", "garden.test/casino", "😀é\nq", "bonus-bonus"]

    def log_likelihood(url, verdict):
        train_urls = [row.url for row in train_rows if row.verdict == verdict]
        return reference_log_likelihood(train_urls, url, 3, vocab_size)

    urls_df = make_df(spark, "serial long, url string", enumerate(urls))
    expected = [
        log_likelihood(url, "block") - log_likelihood(url, "allow") for url in urls
    ]
    assert_same_rows(
        compute_log_ratios(urls_df, fit_url_model(examples_df, 3)), enumerate(expected)
    )


def test_model_classifies_urls_without_matching_rule(spark):
    rng, labels = random.Random(1), [*WORDS] * 200
    domains = {"allow": "a.test", "block": "b.test"}
    urls = [
        make_random_url(rng, v, domains[v] if n < 300 else "c.test")
        for n, v in enumerate(labels)
    ]
    pages = make_df(
        spark, "page_id long, url string", enumerate(f"http://{url}" for url in urls)
    )
    rules = build_rule_table(
        spark, [(verdict, domain, "/") for verdict, domain in domains.items()]
    )
    predictions_df = (
        classify_urls(pages, rules).where("rule is null").select("page_id", "verdict")
    )
    assert_same_rows(predictions_df, list(enumerate(labels))[300:])


def test_handles_edge_case_urls(spark):
    long_host = "a." * 50_000 + "net"
    cases = [
        (None, "", "", None),
        ("", "", "", None),
        ("example.net/en/", "", "", None),
        ("http://a.net", "a.net", "", None),
        ("http://a.net?x=/en/", "a.net", "", None),
        ("HTTP://É.Example.NET/en/x#/y", "É.example.net", "/en/x", "example.net/en/"),
        ("x://example.net/EN/\n://b", "example.net", "/EN/\n://b", "net/"),
        ("://notexample.net/en/", "notexample.net", "/en/", "net/"),
        ("http://internet/", "internet", "/", None),
        ("http://a.net:80/", "a.net:80", "/", None),
        ("http://org/fr/", "org", "/fr/", "org/fr/"),
        (f"http://{long_host}/", long_host, "/", "net/"),
    ]
    pages = make_df(
        spark, "page_id long, url string", [(None, case[0]) for case in cases] * 2
    )
    pages = pages.selectExpr(
        "*", "'own' as host", "'own' as verdict", "'own' as serial"
    )
    rows = classify_urls(pages, build_rule_table(spark, jobs.URL_RULES)).collect()
    assert_same_rows([row[1:5] for row in rows], cases * 2)
    assert all(row.verdict in WORDS and 0 <= row.block_probability <= 1 for row in rows)


@pytest.mark.parametrize("urls", [[], ["http://a.test/", "http://b.test/"]])
def test_conflicting_rules_block_and_single_class_training_gives_neutral_scores(
    spark, urls
):
    pages = make_df(spark, "page_id long, url string", enumerate(urls))
    rules = build_rule_table(
        spark, [("allow", "a.test", "/"), ("block", "a.test", "/")]
    )
    result_df = classify_urls(pages, rules).select(
        "page_id", "verdict", "block_probability"
    )
    assert (
        collect_sorted_rows(result_df)
        == [(0, "block", 0.5), (1, "allow", 0.5)][: len(urls)]
    )
