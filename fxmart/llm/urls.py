"""Allow or block pages by their URL: listed sites first, then a learned classifier.

A rule names a host and a path; it covers the host with all its subdomains, on
paths that begin with its own. Where no rule fits, a logistic regression on
hashed character n-grams of host and path decides. It learns from a small table
of labelled URLs.
"""

from __future__ import annotations

import string

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm import tables

# (host, path, verdict): the site lists in force.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Invented URLs to learn from: first the kinds of site that are not worth reading, then ordinary ones.
# Both have the same kinds of path, so that numbers, languages and file endings decide nothing.
BLOCKED_URLS = """
http://m.cheap-pills.test/en/204
https://www.discount-pills.test/de/17.html
https://cheap-meds.test/buy/viagra-pills
http://pharmacy-pills.test/order/cheap
https://blog.casino-bonus.test/en/58?ref=x
http://www.online-casino.test/es/931
https://casino-slots.test/poker/jackpot
http://win-big.test/casino/free-spins
https://free-bets.test/en/310
http://m.bets-today.test/fr/77/
https://adult-video.test/en/402#top
http://www.adult-chat.test/de/66
https://xxx-adult.test/sex/tube
http://blog.sexcams.test/fr/12/
https://free-money.test/en/845
http://free-prizes.test/es/3.html
https://win-free-gift.test/en/99?page=2
http://free-crack.test/download/keygen
https://spam-links.test/en/571
http://spam-blog.test/fr/240?page=2
https://m.link-farm.test/en/18/
http://content-farm.test/de/715
https://payday-loans.test/en/63
http://fast-loans.test/apply/cash
https://ads-server.test/en/129
http://track-ads.test/es/88#top
https://popup-ads.test/banner/click
http://ads.tracker.test/fr/450
https://track-clicks.test/en/7.html
http://replica-watches.test/cheap/sale
https://torrent-warez.test/en/36
http://warez-download.test/full/torrent
"""
ALLOWED_URLS = """
https://www.city-library.test/en/204
http://news.daily-post.test/de/17.html
https://blog.gardener.test/en/58?ref=x
https://docs.software.test/install/latest
http://m.weather.test/es/931
https://www.university.test/physics/lectures
https://museum.test/en/310
http://recipes.test/fr/77/
https://forum.cyclists.test/en/402#top
https://www.health-service.test/advice/back-pain
http://encyclopedia.test/de/66
https://travel-notes.test/fr/12/
https://www.parliament.test/en/845
http://school.test/es/3.html
https://music-review.test/en/99?page=2
https://www.research.test/papers/climate
http://blog.woodwork.test/en/571
https://local-paper.test/fr/240?page=2
https://www.court.test/en/18/
http://charity.test/de/715
https://www.bakery.test/en/63
http://m.railway.test/timetable/north
https://history.test/en/129
http://gallery.test/es/88#top
https://astronomy.test/planets/saturn
http://blog.teacher.test/fr/450
https://farmers-market.test/en/7.html
http://orchestra.test/concerts/spring
https://www.harbour.test/en/36
http://dictionary.test/words/letter
https://architect.test/fr/31
http://www.mountain.test/en/640
https://theatre.test/es/22
http://m.botany.test/de/509
https://blog.readers.test/en/1001
http://handbook.test/en/75.html
https://www.election.test/fr/9
http://station.test/en/233
https://insects.test/de/48#top
http://the-other-line.test/en/12
https://question.test/
"""


def host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty where the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def ngrams(host: Column, path: Column, sizes=(3, 4, 5)) -> Column:
    """Character n-grams of host and path, each marked with where it stands."""

    def of(part: str, text: Column) -> list[Column]:
        text = F.concat(F.lit("^"), text, F.lit("$"))
        return [
            F.when(
                F.char_length(text) >= n,
                F.transform(
                    F.sequence(F.lit(1), F.greatest(F.char_length(text) - n + 1, F.lit(1))),
                    lambda i: F.concat(F.lit(part), F.substring(text, i, F.lit(n))),
                ),
            ).otherwise(F.array().cast("array<string>"))
            for n in sizes
        ]

    return F.concat(*of("h:", host), *of("p:", path))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """(url, blocked): the URLs above."""

    def of(listing: str, blocked: float) -> DataFrame:
        return spark.range(1).select(F.explode(F.split(F.lit(listing.strip()), "\n")).alias("url"), F.lit(blocked).alias("blocked"))

    return of(BLOCKED_URLS, 1.0).unionAll(of(ALLOWED_URLS, 0.0))


def _features(pages: DataFrame) -> DataFrame:
    return pages.withColumn("_grams", ngrams(F.col("_host"), F.col("_path")))


def train(labelled: DataFrame, buckets: int = 1 << 16, reg: float = 0.001) -> PipelineModel:
    """Fit the classifier to a table (url, blocked 0/1); rows with a null in either are left out.

    The table is meant to be small: a few thousand URLs at most, in one partition.
    """
    rows = labelled.dropna(subset=["url", "blocked"]).select(
        host(F.col("url")).alias("_host"), path(F.col("url")).alias("_path"), F.col("blocked").cast("double").alias("_label")
    )
    stages = [
        HashingTF(numFeatures=buckets, binary=True, inputCol="_grams", outputCol="_features"),
        LogisticRegression(
            featuresCol="_features", labelCol="_label", probabilityCol="_probability",
            rawPredictionCol="_raw", predictionCol="_blocked", regParam=reg, maxIter=20, standardization=False,
        ),
    ]
    return Pipeline(stages=stages).fit(_features(rows).coalesce(1))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct (length, rule, verdict); null if none does."""
    fitting = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(F.lit(len(name + start)).alias("length"), F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for name, start, verdict in rules
    ]
    return F.array_max(F.array(*fitting))


def judge_urls(pages: DataFrame, model: PipelineModel, rules=RULES) -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block).

    pages: url and any other columns, which stay (columns called host, path,
    rule or verdict are replaced). Nulls and texts without ``://`` have an empty
    host and path, which no rule fits; the classifier judges them like any other.
    Repeated rows are judged alike, one by one.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    page = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page")  # packed, so that no column meets those of the classifier
    parts = pages.select(page, host(F.col("url")).alias("_host"), path(F.col("url")).alias("_path"))
    learned = F.when(F.col("_blocked") == 1.0, "block").otherwise("allow")
    judged = model.transform(_features(parts)).withColumn("_rule", fitting_rule(F.col("_host"), F.col("_path"), rules))
    return judged.select(
        "page.*",
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", learned).alias("verdict"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """For every page: host, path, the rule that fits its URL if any, and whether to allow or block it."""
    pages = tables.read(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, train(labelled_urls(spark))).select("page_id", "host", "path", "rule", "verdict")
