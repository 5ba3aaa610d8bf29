"""URL filtering: explicit host and path rules, and boosted trees for every other URL.

A rule names a host, with all its subdomains, and the start of a path; the
longest fitting rule decides. URLs that no rule covers are judged by
gradient-boosted trees over lexical features (lengths, depth, digit share,
character entropy, parameters, host form, and how often URLs with the same
host suffix are blocked). The trees are fitted on labelled URLs.

Everything runs on DataFrame functions and Spark's own tree learner, without
Python code in the tasks. Fitting takes at most ``max_rows`` labelled URLs;
suffix statistics and verdicts cover all.

Defined results: a null URL, or one without "://", has an empty host and path,
fits no rule and gets the trees' verdict on an empty URL. Where the labelled
URLs don't include both allowed and blocked ones, the trees allow everything.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.sources.tables import read_table

TRAINING_URLS = 20_000

# (host and path, verdict)
PAGE_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

FEATURES = (
    "url_length", "host_length", "path_length", "depth", "digit_share", "entropy", "parameters", "host_labels",
    "host_hyphens", "longest_label", "has_fragment", "suffix_blocked", "suffix_urls",
)


def with_parts(urls: DataFrame, url_column: str = "url") -> DataFrame:
    """Adds host (ASCII letters lower-cased) and path, both empty where the URL has no "://"."""
    url = F.coalesce(F.col(url_column), F.lit(""))
    rest = F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + 3)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    return urls.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def fitting_rule(rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits host and path, and its verdict; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = text.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    letters = F.array_distinct(F.split(text, ""))
    terms = F.transform(F.filter(letters, lambda c: c != ""), lambda c: -share(c) * F.log2(share(c)))
    return F.when(size > 0, F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)).otherwise(F.lit(0.0))


def lexical_features(urls: DataFrame, url_column: str = "url") -> DataFrame:
    """Adds the features that a URL has by itself, and its host suffix. Needs host and path."""
    url, host, path = F.coalesce(F.col(url_column), F.lit("")), F.col("host"), F.col("path")
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    labels = F.split(host, r"\.")
    return urls.withColumns({
        "url_length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
        "depth": F.size(F.filter(F.split(path, "/"), lambda part: part != "")),
        "digit_share": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "parameters": F.size(F.filter(F.split(query, "&"), lambda part: part != "")),
        "host_labels": F.size(labels),
        "host_hyphens": F.length(host) - F.length(F.replace(host, F.lit("-"), F.lit(""))),
        "longest_label": F.array_max(F.transform(labels, F.length)),
        "has_fragment": F.contains(url, F.lit("#")).cast("int"),
        "suffix": F.element_at(labels, -1),
    })


@dataclass
class UrlModel:
    """Fitted trees (none if the labels had one side only) and the statistics of host suffixes."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float


def _with_suffixes(features: DataFrame, suffixes: DataFrame, blocked_share: float) -> DataFrame:
    return features.join(suffixes, "suffix", "left").fillna({"suffix_blocked": blocked_share, "suffix_urls": 0.0})


def fit(labelled: DataFrame, url_column: str = "url", label_column: str = "blocked", max_rows: int = TRAINING_URLS) -> UrlModel:
    """Fits trees on labelled URLs (1 blocked, 0 allowed), at most ``max_rows`` of them, chosen by a hash of the URL."""
    features = lexical_features(with_parts(labelled.select(F.col(url_column).alias("url"), F.col(label_column).cast("double").alias("label"))))
    total = features.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    share = float(total[0] or 0.0)
    # Shares lean towards the overall one where a suffix has few URLs.
    suffixes = features.groupBy("suffix").agg(
        ((F.sum("label") + 10 * share) / (F.count("label") + 10)).alias("suffix_blocked"), F.log1p(F.count("label")).alias("suffix_urls")
    )
    if total[1] == total[2]:
        return UrlModel(None, suffixes, share)
    sample = _with_suffixes(features.orderBy(F.xxhash64("url"), "url").limit(max_rows), suffixes, share)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample)
    # Both sides weigh the same, so that the trees don't just repeat the more common verdict.
    weighed = rows.select("features", "label", F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share)).alias("weight"))
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7, weightCol="weight").fit(weighed)
    return UrlModel(trees, suffixes, share)


def judge(urls: DataFrame, model: UrlModel, rules: tuple[tuple[str, str], ...], url_column: str = "url") -> DataFrame:
    """The URLs with host, path, rule (null if none fits) and verdict ("allow" or "block")."""
    own = [urls[c] for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parts = with_parts(urls.select(F.struct(*own).alias("_own"), F.col(url_column).alias("url")))
    rule, decision = fitting_rule(rules)
    judged = parts.withColumns({"rule": rule, "decision": decision})
    if model.trees is None:
        verdict = F.coalesce("decision", F.lit("allow"))
    else:
        features = _with_suffixes(lexical_features(judged), model.suffixes, model.blocked_share)
        judged = model.trees.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features))
        verdict = F.coalesce("decision", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return judged.select("_own.*", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on the URL of every page; the URLs that the rules decide are the trees' labels.

    One row per page: page_id, host, path, rule, verdict.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    decision = fitting_rule(PAGE_RULES)[1]
    labelled = with_parts(pages).withColumn("decision", decision).where("decision is not null")
    model = fit(labelled.withColumn("blocked", (F.col("decision") == "block").cast("int")))
    return judge(pages, model, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
