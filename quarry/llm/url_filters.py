"""URL filtering: rules first, a character n-gram model for the rest."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Verdict and rule: the longest rule that fits a URL decides.
DEFAULT_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# Words that make up the labelled addresses to learn from where the caller has
# none: subjects of unwanted and of ordinary sites, and words that go with both.
UNWANTED = """
casino poker roulette slots jackpot gambling betting bets lottery adult porn xxx sex escorts webcams viagra cialis
pills steroids malware keygen crack warez phishing spam backlinks linkfarm ads adserver popunder clickbait payday replica
"""
ORDINARY = """
news library museum university school hospital weather recipes gardening history research journal software manual
railway theatre music books science health sports travel maps village council cooking painting forum physics law
mountain river farm bakery bicycle football chess poetry architecture astronomy finance pets adventure address additive
"""
EITHER = "free cheap best online my top daily world pro club shop live win track city link"
# Many ordinary sites have invented names; these are joined from two or three parts.
SYLLABLES = "ver nor tal min os ker lan di fro ta zen qui plo mar es hu"
PLACES = "en de fr es news page item archive"
GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 16


def url_host(url: str) -> Column:
    """Host between the first ``://`` and the path, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: str) -> Column:
    """Path after the host, without query and fragment; else empty."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule (struct of ``size``, ``rule``, ``verdict``) that fits, or null.

    A rule ``host/path`` fits its host and all subdomains where the path starts
    with the rule's path.
    """
    fits = []
    for verdict, rule in rules:
        rule_host, slash, rest = rule.partition("/")
        own = (host == rule_host) | host.endswith(f".{rule_host}")
        fits.append(F.when(own & path.startswith(slash + rest), F.struct(
            F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def _grams(text: Column, mark: str) -> Column:
    """Marked character n-grams of a text with its borders."""
    whole = F.concat(F.lit("^"), text, F.lit("$"))

    def of_size(n: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(whole) - n + 1))
        return F.transform(places, lambda i: F.concat(F.lit(mark), F.substring(whole, i, F.lit(n))))

    return F.flatten(F.array(*map(of_size, GRAM_SIZES)))


def with_grams(pages: DataFrame) -> DataFrame:
    return pages.withColumn("grams", F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p")))


def train(labelled: DataFrame) -> PipelineModel | None:
    """A model of ``verdict`` from ``host`` and ``path``; None without any rows.

    ``labelled`` is a small table and is trained on as one partition in a fixed
    order, so the same rows give the same model.
    """
    rows = with_grams(labelled.coalesce(1).sortWithinPartitions("host", "path", "verdict")).withColumn(
        "label", F.when(F.col("verdict") == "block", 1.0).otherwise(0.0)).cache()
    try:
        if rows.isEmpty():
            return None
        hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
        model = LogisticRegression(maxIter=40, regParam=0.01).fit(hashing.transform(rows))
        return PipelineModel([hashing, model])
    finally:
        rows.unpersist()


def default_labelled(spark: SparkSession) -> DataFrame:
    """``url`` and ``verdict`` of some 3,000 made-up addresses from the words above.

    Each subject stands before and after each word that goes with both kinds.
    Subdomains and paths are dealt out by hash, so only names tell the kinds apart.
    """
    each = lambda words: F.explode(F.split(F.lit(" ".join(words.split())), " "))
    one = spark.range(1)
    subjects = one.select(F.lit("block").alias("verdict"), each(UNWANTED).alias("name")).unionByName(
        one.select(F.lit("allow").alias("verdict"), each(ORDINARY).alias("name")))
    paired = subjects.select("verdict", "name", each(EITHER).alias("other")).select(
        "verdict", F.explode(F.array(F.concat_ws("-", "name", "other"), F.concat_ws("-", "other", "name"), "name")).alias("site"))
    invented = one.select(each(SYLLABLES).alias("a")).select("a", each(SYLLABLES).alias("b")).select(
        F.lit("allow").alias("verdict"), F.explode(F.array(F.concat("a", "b"), F.concat("a", "b", "a"))).alias("site"))
    dealt = lambda words, salt: F.get(F.array(*map(F.lit, words)), F.pmod(F.xxhash64("site", F.lit(salt)), F.lit(len(words))).cast("int"))
    return paired.unionByName(invented).distinct().select("verdict", F.concat(
        F.lit("https://"), dealt(["", "www.", "m.", "blog."], 1), "site", dealt([".example/", ".example.com/", ".example.net/"], 2),
        dealt(PLACES.split(), 3), F.lit("/"), F.pmod(F.xxhash64("site"), F.lit(10_000)).cast("string")).alias("url"))


def filter_urls(pages: DataFrame, labelled: DataFrame | None = None,
                rules: tuple[tuple[str, str], ...] = DEFAULT_RULES) -> DataFrame:
    """A verdict for every page's URL.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.
    ``labelled`` is a small table of ``url`` and ``verdict`` (allow or block);
    the addresses of ``default_labelled`` are the default. Returns one row for each
    input row: ``page_id``, ``host``, ``path``, ``rule`` (null where
    none fits), ``verdict`` and ``block_score`` (the model's probability). Null
    and malformed URLs have an empty host and path, which only the model
    judges. With nothing to learn from, the rest is allowed.
    """
    split = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    split = split.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = default_labelled(pages.sparkSession) if labelled is None else labelled
    model = train(labelled.select(url_host("url").alias("host"), url_path("url").alias("path"), "verdict"))
    if model is None:
        scored = split.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.transform(with_grams(split)).withColumn(
            "block_score", vector_to_array("probability")[1])
    judged = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", judged).alias("verdict"), "block_score")


def filtered_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for all pages by the default rules and the default model."""
    return filter_urls(read_table(spark, tables_dir, "pages"))
