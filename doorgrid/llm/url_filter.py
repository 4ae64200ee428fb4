"""URL filtering with rules and character-level language models, built on DataFrame functions.

URLs that match a rule take its verdict and become training data for two variable-order Markov
models, one for allowed and one for blocked URLs. The remaining URLs are classified by their
per-character log-likelihood ratio, calibrated on held-out examples.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    exp,
    explode,
    inline,
    left,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    var_samp,
    when,
    xxhash64,
)

from doorgrid.functions.text import ColumnOrName
from doorgrid.operators.joins import (
    broadcast_if_small,
    lookup_join,
    skew_aware_lookup_join,
)
from doorgrid.storage.scratch import materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")
CALIBRATION_FOLDS = 5

_START, _END = "\x02", "\x03"
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlModel:
    """Materialized n-gram and context counts per verdict, with calibration parameters."""

    grams: DataFrame
    contexts: DataFrame
    order: int
    min_context_count: int
    alphabet_size: int
    slope: float = 0.0
    midpoint: float = 0.0


def url_host(url: ColumnOrName) -> Column:
    """Extract the host from the first '://' up to '/', '?' or '#', lowercasing A-Z; empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path after the host, up to '?' or '#'; empty if there is no '://'."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for ``classify_urls`` from a small set of (verdict, host, path) tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    threshold: float = 0.5,
    order: int = 4,
) -> DataFrame:
    """Return each row's page_id, url, host, path, rule, verdict, log_ratio and block_probability.

    ``rules`` has ``verdict``, ``host`` and ``path``, and may be of any size. A rule matches by path
    prefix on its host and all subdomains. The longest rule takes precedence, with ties broken by
    the longer host, then in favor of blocking. An unmatched URL is blocked if its probability
    exceeds ``threshold``. That probability is 0.5 unless both verdicts have training examples.

    A null URL is treated as empty. Duplicate rows are preserved, but URLs are deduplicated for
    training and scoring. Other columns are ignored.
    """
    page_urls = pages.select(col(id_col).alias("page_id"), col(url_col).alias("url"))
    distinct_urls = materialize(
        page_urls.groupBy("url")
        .count()
        .withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumn("serial", monotonically_increasing_id())
    )
    urls = materialize(
        distinct_urls.join(_match_rules(distinct_urls, rules), "serial", "left")
    )
    model = fit_url_model(urls.filter(col("verdict").isNotNull()), order)
    probability = 1 / (1 + exp(-model.slope * (col("log_ratio") - model.midpoint)))
    prediction = when(probability > threshold, BLOCK).otherwise(ALLOW)
    classified = urls.join(compute_log_ratios(urls, model), "serial").select(
        *("url", "count", "host", "path", "rule"),
        coalesce("verdict", prediction).alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )
    return skew_aware_lookup_join(
        page_urls, materialize(classified), ["url"], "count"
    ).drop("count")


def fit_url_model(
    examples: DataFrame, order: int = 4, min_context_count: int = 2
) -> UrlModel:
    """Fit the model on materialized rows with a unique ``serial``, a ``url`` and a ``verdict``.

    A context has up to ``order`` characters, and each verdict's model uses only those it has seen
    at least ``min_context_count`` times. One fold is held out for calibration, and the rest are
    used for training.
    """
    is_holdout = pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) == 0
    ngram_counts = materialize(
        examples.filter(~is_holdout)
        .select("verdict", explode(_char_ngrams("url", order)).alias("window"))
        .groupBy("window")
        .agg(
            *(
                count_if(col("verdict") == verdict).alias(verdict)
                for verdict in VERDICTS
            )
        )
        .withColumn("gram", explode(_suffixes("window", order)))
        .groupBy("gram")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in VERDICTS))
    )
    context_counts = materialize(
        ngram_counts.groupBy(_ngram_context("gram")).agg(
            count("*").alias("kinds"),
            *(F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS),
            *(
                count_if(col(verdict) > 0).alias(f"{verdict}_kinds")
                for verdict in VERDICTS
            ),
        )
    )
    root = context_counts.filter(col("context") == "").first()
    model = UrlModel(
        ngram_counts,
        context_counts,
        order,
        min_context_count,
        root["kinds"] + 1 if root else 1,
    )
    if not (root and all(root[f"{verdict}_total"] for verdict in VERDICTS)):
        return model
    return _calibrate_model(model, examples.filter(is_holdout))


def compute_log_ratios(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Average log(P(char | block) / P(char | allow)) over the ``url`` of each ``serial``."""
    ngrams = urls.select(
        "serial", explode(_char_ngrams("url", model.order)).alias("window")
    )
    suffixes = (
        ngrams.groupBy("window")
        .count()
        .select(
            "*", posexplode(_suffixes("window", model.order)).alias("depth", "gram")
        )
        .select("*", _ngram_context("gram"))
    )
    suffixes = lookup_join(suffixes, broadcast_if_small(model.grams), ["gram"])
    suffixes = lookup_join(suffixes, broadcast_if_small(model.contexts), ["context"])
    log_ratio = log(
        _witten_bell_probability(BLOCK, model) / _witten_bell_probability(ALLOW, model)
    )
    log_ratios = materialize(
        suffixes.groupBy("window", "count").agg(log_ratio.alias("log_ratio"))
    )
    scored = skew_aware_lookup_join(ngrams, log_ratios, ["window"], "count")
    return scored.groupBy("serial").agg(avg("log_ratio").alias("log_ratio"))


def _witten_bell_probability(verdict: str, model: UrlModel) -> Column:
    """Aggregate an n-gram's suffixes by Witten-Bell interpolation, shortest context first."""
    total = col(f"{verdict}_total")
    n_distinct = col(f"{verdict}_kinds")
    term = struct(
        "depth",
        (coalesce(verdict, lit(0)) / (total + n_distinct)).alias("own"),
        (n_distinct / (total + n_distinct)).alias("rest"),
    )
    terms = sort_array(
        collect_list(when(total >= max(model.min_context_count, 1), term))
    )
    uniform = lit(1 / model.alphabet_size)
    return aggregate(terms, uniform, lambda acc, x: x["own"] + x["rest"] * acc)


def _calibrate_model(model: UrlModel, examples: DataFrame) -> UrlModel:
    """Fit a Gaussian per verdict with shared variance, so the log odds are linear in the log ratio.

    The verdicts get equal priors, since the class balance is an artifact of the rules. With too
    few examples, the log ratio is used directly as the log odds.
    """
    moments = (
        examples.join(compute_log_ratios(examples, model), "serial")
        .groupBy("verdict")
        .agg(avg("log_ratio").alias("mean"), var_samp("log_ratio").alias("variance"))
        .dropna()
    )
    stats = {row["verdict"]: row for row in moments.collect()}
    if stats.keys() != set(VERDICTS):
        return replace(model, slope=1.0)
    allow_stats = stats[ALLOW]
    block_stats = stats[BLOCK]
    variance = max(
        (allow_stats["variance"] + block_stats["variance"]) / 2, _MIN_VARIANCE
    )
    slope = max(block_stats["mean"] - allow_stats["mean"], 0.0) / variance
    return replace(
        model, slope=slope, midpoint=(allow_stats["mean"] + block_stats["mean"]) / 2
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the best matching ``rule`` and its ``verdict`` per ``serial`` using equi-joins.

    For its host and each parent domain, a URL joins only on path prefixes whose lengths occur in
    that domain's rules. This avoids a join fan-out on domains with many rules.
    """
    rules = rules.select(
        "verdict",
        col("host").alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
    ).filter(col("verdict").isin(*VERDICTS))
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *(substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    rule = concat("domain", "prefix").alias("rule")
    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    url_domains = urls.select(
        "serial", "path", explode(array_distinct(domains)).alias("domain")
    )
    url_prefixes = (
        lookup_join(
            url_domains, broadcast_if_small(prefix_lengths), ["domain"], "inner"
        )
        .withColumn("length", explode("lengths"))
        .select("serial", "domain", left("path", "length").alias("prefix"))
    )
    return (
        lookup_join(
            url_prefixes, broadcast_if_small(rules), ["domain", "prefix"], "inner"
        )
        .groupBy("serial")
        .agg(
            F.max(struct(F.length(rule), F.length("domain"), "verdict", rule)).alias(
                "best"
            )
        )
        .select("serial", "best.rule", "best.verdict")
    )


def _char_ngrams(url: ColumnOrName, order: int) -> Column:
    """Return an n-gram for each URL character and the end marker, with ``order`` context characters.

    Scheme, case and digit values carry no signal about a site, so they are normalized away.
    """
    normalized = regexp_replace(
        lower(coalesce(url, lit(""))), "^[a-z][a-z0-9+.-]*://", ""
    )
    padded = concat(
        lit(_START * order), regexp_replace(normalized, "[1-9]", "0"), lit(_END)
    )
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _suffixes(ngram_col: str, order: int) -> Column:
    return array(
        *(right(col(ngram_col), lit(length)) for length in range(1, order + 2))
    )


def _ngram_context(ngram_col: str) -> Column:
    return left(col(ngram_col), F.length(ngram_col) - 1).alias("context")
