"""URL filters: host and path rules, then a trained classifier.

The classifier is a logistic regression on hashed character n-grams of host and path. It is
trained from a small labelled table of URLs and runs in the JVM, like the rules.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import lower_ascii

# Invented site names for a first classifier; replace them by labelled URLs of your own crawl.
BLOCKED_NAMES = """
casino online-casino casino-royal win-casino casino-games best-casino sportbets bets-now pills-shop diet-pills
adult adult-chat adult-video xxx-adult spam
spam-links seo-spam link-farm ads ads-server click-ads ads-now click-track
payday-loans quick-loans porn-tube porn-pics poker-win free-slots replica-watches crack-keygen cheap-viagra win-prize
""".split()
ORDINARY_NAMES = """
news morning-news city-library library weather garden history-museum recipes the-times national-park university
open-science bookshop travel-notes health-centre theatre train-stations maths-lessons forest other-voices
english-lessons fresh-fish bread-and-butter northern-lights music-school thinking writers station restaurant together heritage earth nation
information ocean-research painting letters the-river houses tennis northern-farm freedom windows pilgrims addresses
collections fashion wishing-well british-isles questions marshes alphabet biscuits mushrooms dishes first-steps options
""".split()
# Every name is labelled with each of these, so they tell nothing about the class.
PREFIXES = ("", "www.", "m.", "blog.")
ENDINGS = (".example.com/en/12", ".example.net/de/3.html", ".example.org/fr/7/", ".example.com/es/540?page=2")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, in lower case."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def _ngrams(mark: str, text: Column, sizes: Iterable[int]) -> Column:
    """The n-grams of ``text`` between two end marks, each led by ``mark``."""
    whole = F.concat(F.lit("^"), text, F.lit("$"))
    return F.flatten(F.array(*[
        F.when(F.length(whole) >= n, F.transform(
            F.sequence(F.lit(1), F.length(whole) - n + 1), lambda i, n=n: F.concat(F.lit(mark), whole.substr(i, F.lit(n)))))
        .otherwise(F.array().cast("array<string>")) for n in sizes]))


def url_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``_grams``: character n-grams of the host's names and of the path without its digits."""
    path = F.regexp_replace(path_of(F.col(url)), "[0-9]+", "0")
    return urls.withColumn("_grams", F.concat(_ngrams("h", host_of(F.col(url)), (3, 4, 5)), _ngrams("p", path, (3,))))


def seed_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled table: ``url``, and ``blocked`` as 1.0 or 0.0."""
    every = lambda values: F.explode(F.array(*[F.lit(v) for v in values]))
    names = spark.range(1, numPartitions=1).select(F.explode(F.create_map(
        F.lit(1.0), F.array(*[F.lit(n) for n in BLOCKED_NAMES]),
        F.lit(0.0), F.array(*[F.lit(n) for n in ORDINARY_NAMES]))).alias("blocked", "names"))
    return (names.select("blocked", F.explode("names").alias("name")).select("*", every(PREFIXES).alias("prefix"))
            .select("*", every(ENDINGS).alias("ending"))
            .select(F.concat(F.lit("https://"), "prefix", "name", "ending").alias("url"), "blocked"))


def train(labelled: DataFrame, features: int = 1 << 18, strength: float = 0.001) -> PipelineModel:
    """Fit the classifier to rows of ``url`` and ``blocked`` (1.0 or 0.0, both present).

    Rows without a label are left out.
    """
    rows = url_features(labelled.where("blocked is not null"))
    return Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="blocked", regParam=strength,
                           rawPredictionCol="_raw", probabilityCol="_probability", predictionCol="_prediction"),
    ]).fit(rows)


def _parts(rule: str) -> tuple[str, str]:
    host, slash, path = rule.partition("/")
    return host.lower(), slash + path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers the host or a parent of it and the start of the path, else null.

    Rules of equal length are tried in alphabetical order.
    """
    found = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        at, start = _parts(rule)
        found.insert(-1, F.when(((host == at) | host.endswith("." + at)) & path.startswith(start), F.lit(rule)))
    return F.coalesce(*found)


def judge_urls(pages: DataFrame, rules: dict[str, str], model: PipelineModel, key: str = "page_id",
               url: str = "url", cutoff: float = 0.4) -> DataFrame:
    """A verdict for every page: ``key, host, path, rule, verdict, blocked_score``.

    ``rules`` maps rules like ``example.com/en/`` to ``allow`` or ``block``; a short list, tried row by row. Where
    none fits, the classifier decides. A null url, or one without ``://``, has no host and no
    path, and the classifier judges it by its intercept. Repeated rows get equal verdicts.
    """
    rows = url_features(pages.select(F.col(key), F.col(url).alias("url")))
    score = vector_to_array("_probability")[1]
    verdict = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rows = (model.transform(rows).withColumn("host", host).withColumn("path", path)
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("blocked_score", score))
    by_rule = F.element_at(verdict, F.col("rule")) if rules else F.lit(None).cast("string")
    return rows.select(key, "host", "path", "rule", F.coalesce(
        by_rule, F.when(F.col("blocked_score") > cutoff, "block").otherwise("allow")).alias("verdict"), "blocked_score")
