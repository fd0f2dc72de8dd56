"""URL filter: rules for known hosts, gradient-boosted trees on lexical features for the rest.

The trees learn from the URLs that a rule decides.  Features come from the URL alone: lengths,
depth, digit share, character entropy, parameter counts, and how common its host ending is.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.llm.common import stored

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block")]
TRAINING_ROWS = 20_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FEATURES = ["length", "host_length", "path_length", "labels", "depth", "digits", "host_digits", "hyphens",
             "entropy", "parameters", "query_length", "has_fragment", "secure", "ending_share"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for null or without ``://``."""
    at = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    part = r"(?s)^([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(rest, part, 1), _UPPER, _LOWER), F.regexp_extract(rest, part, 2)


def _ruled(urls: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """The longest fitting rule per URL that has one: (url, rule, decided).

    A host is looked up under each of its endings, so the work does not grow with the rules.
    """
    table = urls.sparkSession.createDataFrame(rules, "rule string, decided string").select(
        F.substring_index("rule", "/", 1).alias("ending"), F.expr("substring(rule, instr(rule, '/'))").alias("start"), "rule", "decided")
    endings = urls.select("url", "path", F.explode(F.expr(
        "transform(sequence(1, size(split(host, '[.]'))), n -> substring_index(host, '.', -n))")).alias("ending"))
    fits = endings.join(table, "ending").where(F.col("path").startswith(F.col("start")))
    best = F.max(F.struct(F.length("rule").alias("length"), F.length("ending").alias("host"), "rule", "decided"))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.decided")


def _featured(urls: DataFrame) -> DataFrame:
    """Adds the lexical features as a vector column."""
    def share(text: str, kind: str) -> str:
        return f"length(regexp_replace({text}, '[^{kind}]', '')) / (length({text}) + 1)"
    endings = urls.groupBy(F.substring_index("host", ".", -1).alias("ending")).agg(F.count("*").alias("n"))
    total = urls.count()
    rows = urls.withColumn("ending", F.substring_index("host", ".", -1)).join(endings, "ending")
    query = "if(instr(url, '?') > 0, substring_index(substring(url, instr(url, '?') + 1), '#', 1), '')"
    made = {
        "length": "length(url)", "host_length": "length(host)", "path_length": "length(path)",
        "labels": "size(split(host, '[.]'))", "depth": "size(split(path, '/')) - 1",
        "digits": share("path", "0-9"), "host_digits": share("host", "0-9"), "hyphens": share("url", "-_"),
        "entropy": """-aggregate(array_distinct(split(url, '')), 0D, (s, c) -> s +
            (length(url) - length(replace(url, c, ''))) / greatest(length(url), 1)
            * ln((length(url) - length(replace(url, c, ''))) / greatest(length(url), 1) + 1e-12))""",
        "query_length": f"length({query})", "parameters": f"size(array_remove(split({query}, '&'), ''))",
        "has_fragment": "instr(url, '#') > 0", "secure": "startswith(url, 'https')",
        "ending_share": f"n / {max(total, 1)}",
    }
    rows = rows.select("url", *(F.expr(f"cast(coalesce({e}, 0) as double)" if n not in ("has_fragment", "secure")
                                       else f"cast({e} as double)").alias(n) for n, e in made.items()))
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(rows).select("url", "features")


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES, most: int = TRAINING_ROWS) -> DataFrame:
    """One row per page: (page_id, host, path, rule, verdict), verdict ``allow`` or ``block``.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored.  A rule like ``net/de/``
    fits its host and all subdomains where the path starts with the rule's; the longest wins.
    Other URLs, null and malformed ones included, get the trees' verdict.  The trees learn from at
    most ``most`` URLs that rules decide, chosen by hash.  Where rules decide nothing, or all
    alike, there is nothing to learn and the verdict is ``allow``, or that of the rules.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", F.col("url").alias("given"), F.coalesce("url", F.lit("")).alias("url")).select(
        "page_id", "url", host.alias("host"), path.alias("path"))
    urls = stored(rows.select("url", "host", "path").distinct())
    ruled = stored(_ruled(urls, rules))
    features = _featured(urls)
    known = [r[0] for r in ruled.select("decided").distinct().collect()]
    if len(known) == 2:
        learned = ruled.select("url", (F.col("decided") == "block").cast("double").alias("label"))
        chosen = learned.orderBy(F.xxhash64("url"), "url").limit(most)
        trees = GBTClassifier(maxIter=20, maxDepth=4, seed=5).fit(stored(features.join(chosen, "url")))
        judged = trees.transform(features).select(
            "url", F.when(F.col("prediction") == 1, "block").otherwise("allow").alias("judged"))
    else:
        judged = urls.select("url", F.lit(known[0] if known else "allow").alias("judged"))
    verdicts = judged.join(ruled, "url", "left").select("url", "rule", F.coalesce("decided", "judged").alias("verdict"))
    return rows.join(verdicts, "url").select("page_id", "host", "path", "rule", "verdict")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the whole ``pages`` table."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
