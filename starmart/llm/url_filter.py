"""URL filter: allow and block rules, and a character language model for all other URLs.

Rules name a host and the start of a path; a rule fits its host and all subdomains, and the
longest rule wins. URLs that no rule fits are judged by two character models of variable
order, one of the URLs that rules allow and one of those that rules block. Each model backs
off smoothly from five characters to shorter contexts. A URL's score is the difference of
its log-likelihoods under the two models, divided by its length, and the limit above which
it is blocked is calibrated on URLs that the models haven't seen.

All counts cover all URLs and stay in Spark: a row per distinct five characters. Defined
results: a null URL, or one without ``://``, has an empty host and path and is judged as an
empty text; where either kind of example is missing, URLs without a rule are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored

ORDER = 5
#: Weight of the shorter context, in observations.
BACK_OFF = 2.0
#: Chance of a character of which nothing is known.
UNSEEN = 1 / 256


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path up to a query or fragment."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", ""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*(/[^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest of ``rules`` that fits; rules are (verdict, host/path)."""
    name = verdict = F.lit(None).cast("string")
    for kind, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, kind).otherwise(verdict)
    return name, verdict


def _grams(urls: DataFrame, *kept: str) -> DataFrame:
    """A row per character of a URL's text, with the characters before it."""
    padded = F.concat(F.lit("\n" * (ORDER - 1)), F.col("text"), F.lit("\n"))
    grams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{ORDER}}}))."), F.lit(1))
    return urls.select(*kept, F.explode(grams).alias("gram"))


def _likelihoods(grams: DataFrame) -> DataFrame:
    """``gram, allow, block``: the chance of a gram's last character after the others, under
    each model, from the counts ``gram, allow, block``."""
    lower = None
    for k in range(1, ORDER + 1):
        counts = grams.groupBy(F.right("gram", F.lit(k)).alias("g")).agg(F.sum("allow").alias("a"), F.sum("block").alias("b"))
        contexts = counts.groupBy(F.left("g", F.lit(k - 1)).alias("context")).agg(F.sum("a").alias("ca"), F.sum("b").alias("cb"))
        rows = counts.join(contexts, F.left("g", F.lit(k - 1)) == F.col("context"))
        if lower is None:
            rows = rows.withColumns({"la": F.lit(UNSEEN), "lb": F.lit(UNSEEN)})
        else:
            rows = rows.join(lower, F.right("g", F.lit(k - 1)) == F.col("shorter"))
        smoothed = [((F.col(n) + BACK_OFF * F.col(low)) / (F.col(c) + BACK_OFF)) for n, low, c in (("a", "la", "ca"), ("b", "lb", "cb"))]
        lower = rows.select(F.col("g").alias("shorter"), smoothed[0].alias("la"), smoothed[1].alias("lb"))
    return lower.select(F.col("shorter").alias("gram"), F.col("la").alias("allow"), F.col("lb").alias("block"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               calibration_share: int = 5) -> DataFrame:
    """Per row: ``page_id, host, path, rule, verdict, score``. One in ``calibration_share`` of
    the URLs with a rule calibrates the limit and is left out of the models."""
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    urls = urls.select("*", rule.alias("rule"), verdict.alias("verdict"), F.concat("host", "path").alias("text"))
    held = F.pmod(F.xxhash64("text"), F.lit(calibration_share)) == 0
    # a short name of the URL goes along with its grams, as the URL itself would grow with their number
    urls = stored(urls.withColumns({"held": held, "name": F.unhex(F.md5("text"))}))
    texts = urls.groupBy("text", "name", "held", "verdict").agg(F.count("*").alias("n"))
    seen = [F.sum(F.when((F.col("verdict") == v) & ~F.col("held"), F.col("n")).otherwise(0)).cast("double").alias(v) for v in ("allow", "block")]
    ratios = _likelihoods(stored(_grams(texts, "n", "held", "verdict").groupBy("gram").agg(*seen)))
    scores = stored(
        _grams(texts, "name").join(ratios, "gram").groupBy("name").agg(F.avg(F.log("block") - F.log("allow")).alias("score"))
    )
    judged = urls.join(scores, "name", "left")
    middle = judged.where("held").agg(*[
        F.avg(F.when(F.col("verdict") == v, F.col("score"))).alias(v) for v in ("allow", "block")
    ]).first()
    limit = (middle.allow + middle.block) / 2 if None not in tuple(middle) else float("inf")
    own = F.when(F.col("score") > limit, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "score")
