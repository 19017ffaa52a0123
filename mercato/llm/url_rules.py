"""URL filtering by pattern rules that are looked up by their rarest token.

Testing every rule's regular expression on every URL costs rules x URLs.
Instead each rule names literal tokens that any matching URL must contain;
the rule is indexed under the one that is rarest among the URLs at hand, a
URL's tokens fetch the few rules that could match, and only those run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.text import ascii_lower

TOKEN_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RULE_SCHEMA = "rule string, pattern string, literals array<string>, action string, listed boolean, weight int"

# Words that say what a host carries; with a hyphen, words that say so together.
UNWANTED_WORDS = {
    "gambling": "baccarat bets betting bingo blackjack bookie bookmaker bookmakers casino casinos craps free-bet "
                "freebets gamble gambling jackpot jackpots onlinecasino poker roulette slots sports-bet sportsbook "
                "sportsbet sweepstakes",
    "spam": "backlinks buy-followers buy-likes clickbait cheap-seo get-rich link-farm linkfarm make-money phishing "
            "scam scams spam spammer spammers spammy warez",
    "adult": "adult adults-only camgirl camgirls cams erotic erotica escort escorts fetish hentai hookup hookups milf "
             "naked nude nudes porn porno pornography porntube sex sexcam sexcams sexy striptease webcams-live xxx",
    "pharmacy": "buy-meds cheap-drugs cheap-meds cialis kamagra levitra no-prescription online-meds "
                "online-pharmacy onlinepharmacy discount-pharmacy cheap-pharmacy phentermine pills sildenafil "
                "steroids-online tadalafil tramadol valium viagra xanax",
    "advertising": "ad-click ad-network ad-server ad-servers ad-track ad-tracker adclick adclicks adnetwork ads "
                   "adserver adservers adserving adtrack adtracker adverts banner-ads clicktrack clicktracker popads "
                   "popunder popunders popups",
}
# Hosts that warn of these things or help people out of them carry none.
AGAINST = (r"(?![^/]*\b(?:abuse|addiction|anti|awareness|blocker|education|filter|help|learning|prevention|recovery|"
           r"research|stop)\b)")
UNWANTED_HOSTS = tuple((rf"^{AGAINST}[^/]*\b{words}\b", tuple(words.split("-")))
                       for category in UNWANTED_WORDS.values() for words in category.split())


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def host_path_rule(rule: str, action: str) -> tuple:
    """A rule ``host/path``: fits the host, its subdomains and paths that start so."""
    host, _, path = rule.partition("/")
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}"
    whole = re.split(TOKEN_GAP, f"{host}/{path}".lower())[:-1]  # the last may go on in the URL
    return rule, pattern, [t for t in whole if t], action, True, len(rule)


def pattern_rule(pattern: str, literals: Sequence[str], action: str = "block") -> tuple:
    """A rule that decides only where no ``host/path`` rule fits."""
    return None, pattern, list(literals), action, False, len(pattern)


def rule_table(spark: SparkSession, listed: Sequence[tuple[str, str]],
               patterns: Sequence[tuple[str, Sequence[str]]] = UNWANTED_HOSTS) -> DataFrame:
    """Rules from ``(host/path, action)`` pairs and blocking patterns."""
    rows = [host_path_rule(*r) for r in listed] + [pattern_rule(*p) for p in patterns]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    Of the fitting ``host/path`` rules the longest wins (of equally long ones
    a block, then the first by name). Where none fits, a fitting pattern
    blocks and every other URL is allowed, with ``rule`` NULL. NULL and
    malformed URLs have empty parts and are allowed. Repeated rows stay;
    columns of ``pages`` named like a result column are replaced. A rule
    without literals can't be indexed and is rejected.
    """
    host, path = url_parts(F.col("_url"))
    urls = pages.select(F.col(url).alias("_url")).where(F.col("_url").isNotNull()).distinct()
    urls = urls.select("_url", F.concat(host, path).alias("_target"))
    tokens = urls.select("_url", "_target", F.explode(F.array_distinct(
        F.split(F.lower("_target"), TOKEN_GAP))).alias("_token")).where("_token != ''")

    ruled = rules.withColumn("_rule_id", F.xxhash64("pattern", "action", "listed"))
    ruled = ruled.where(F.when(F.size("literals") > 0, True).otherwise(
        F.raise_error(F.concat(F.lit("no literal token in rule "), "pattern"))))
    literals = ruled.select("_rule_id", F.explode(F.array_distinct("literals")).alias("_token"))
    seen = tokens.join(literals.select("_token").distinct(), "_token", "left_semi").groupBy("_token").count()
    # A literal that no URL contains rules its rule out.
    index = (literals.join(seen, "_token", "left")
             .groupBy("_rule_id").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "_token")).alias("_rarest"))
             .select("_rule_id", "_rarest._token").join(ruled, "_rule_id"))

    fits = tokens.join(index, "_token").where(F.expr("_target rlike pattern"))
    best = fits.groupBy("_url").agg(F.max_by(
        F.struct("rule", "action"),
        F.struct("listed", F.when(F.col("listed"), F.col("weight")).otherwise(0), F.col("action") == "block",
                 F.coalesce(F.col("rule"), F.lit("")))).alias("_best"))
    host, path = url_parts(F.col(url))
    made = ("host", "path", "rule", "verdict")
    return (pages.drop(*[c for c in made if c != url]).join(best, F.col(url) == F.col("_url"), "left")
            .withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit("")),
                          "rule": F.col("_best.rule"),
                          "verdict": F.coalesce("_best.action", F.lit("allow"))})
            .drop("_url", "_best"))
