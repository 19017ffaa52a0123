"""Questions beyond the standard reports: the backlog of orders, where people
lived, what they buy together, how cities are spelt and what reviews complain about."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions import parse_timestamp
from mercato.plans.model import parse_order_dates

NOT_EXPECTED = ("canceled", "unavailable")


def order_backlog(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per calendar day: orders purchased and delivered, and orders open and overdue at its end.

    An order is open from its purchase day until the day before its delivery,
    and overdue for the part of that time from its estimated day on. So it adds
    one where such a time begins and takes one away where it ends; the days' running sums are
    the counts. Left out are orders that won't come and delivered ones without a date.
    """
    day = {name: F.to_date(column) for name, column in (
        ("bought", "order_purchase_timestamp"), ("came", "order_delivered_customer_date"),
        ("due", "order_estimated_delivery_date"))}
    status = F.coalesce("order_status", F.lit(""))
    counted = parse_order_dates(orders).where(F.col("order_purchase_timestamp").isNotNull() & ~status.isin(*NOT_EXPECTED)).where(
        (status != "delivered") | F.col("order_delivered_customer_date").isNotNull()).select(
        *[c.alias(name) for name, c in day.items()])
    late = F.when(F.col("due").isNotNull(), F.greatest("bought", "due"))

    def event(at, purchased: int = 0, delivered: int = 0, open_: int = 0, overdue: int = 0):
        return F.struct(at.alias("date"), *[F.lit(n).alias(name) for name, n in (
            ("purchased", purchased), ("delivered", delivered), ("opened", open_), ("turned_late", overdue))])

    def span(start, **counts: int):
        """Begin at ``start`` and end on delivery, if that comes later."""
        lasts = F.col("came").isNull() | (F.col("came") > start)
        return [event(F.when(lasts, start), **counts), event(F.when(lasts, F.col("came")), **{k: -n for k, n in counts.items()})]

    events = F.array(event(F.col("bought"), purchased=1), event(F.col("came"), delivered=1),
                     *span(F.col("bought"), open_=1), *span(late, overdue=1))
    daily = counted.select(F.inline(events)).where(F.col("date").isNotNull()).groupBy("date").agg(
        *[F.sum(c).alias(c) for c in ("purchased", "delivered", "opened", "turned_late")])
    so_far = Window.orderBy("date")  # one row per calendar day
    return dim_date.select("date").join(daily, "date", "left").select("date", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in daily.columns[1:]]).select(
        "date", "purchased", "delivered", F.sum("opened").over(so_far).alias("open_orders"),
        F.sum("turned_late").over(so_far).alias("overdue_orders"))


def customer_address_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Where each person lived from which purchase on, one row per period with the same zip prefix."""
    bought = orders.select("order_id", "customer_id", parse_timestamp("order_purchase_timestamp").alias("at"))
    placed = bought.where(F.col("at").isNotNull()).join(customers, "customer_id")
    in_turn = Window.partitionBy("customer_unique_id").orderBy("at", "order_id")
    moved = ~F.col("customer_zip_code_prefix").eqNullSafe(F.lag("customer_zip_code_prefix").over(in_turn))
    first = F.row_number().over(in_turn) == 1
    periods = placed.withColumn("moved", (first | moved).cast("int")).withColumn("version", F.sum("moved").over(in_turn).cast("int"))
    place = F.struct("at", "order_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    kept = periods.groupBy("customer_unique_id", "version").agg(F.min(place).alias("p"), F.count(F.lit(1)).alias("orders"))
    later = F.lead("p.at").over(Window.partitionBy("customer_unique_id").orderBy("version"))
    return kept.select("customer_unique_id", "version", "p.customer_zip_code_prefix", "p.customer_city", "p.customer_state",
                       F.col("p.at").alias("valid_from"), later.alias("valid_to"), "orders")


def cross_selling(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Pairs of categories bought by the same people, and how much more often than chance.

    ``lines`` are enriched order lines. A person's categories are a set no
    larger than the list of categories, so pairs are made within one row.
    """
    people = customers.select("customer_id", F.col("customer_unique_id").alias("person"))
    bought = lines.select("customer_id", "category").join(people, "customer_id").groupBy("person").agg(
        F.array_sort(F.collect_set("category")).alias("all"))
    singles = bought.select(F.explode("all").alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("buyers"))
    pairs = bought.select("all", F.posexplode("all").alias("place", "category_a")).select(
        "category_a", F.explode(F.slice("all", F.col("place") + 2, F.size("all"))).alias("category_b"))
    both = pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("buyers_both"))
    for side in "ab":
        both = both.join(singles.toDF(f"category_{side}", f"buyers_{side}"), f"category_{side}")
    total = bought.agg(F.count(F.lit(1)).alias("n"))  # one row
    return both.join(F.broadcast(total)).select(
        "category_a", "category_b", "buyers_both", "buyers_a", "buyers_b",
        (F.col("buyers_both").cast("double") * F.col("n") / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift"))


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names without case, accents and superfluous white space."""
    def plain(name: str) -> str:
        letters = (c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
        return " ".join("".join(letters).split())
    return names.map(plain, na_action="ignore")


def clean_cities(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Every spelling of a city with its most common one.

    Names are compared once per spelling, not once per row.
    """
    spelt = reduce(DataFrame.unionByName, [
        df.select(F.col(f"{prefix}_state").alias("state"), F.col(f"{prefix}_city").alias("city"))
        for df, prefix in ((customers, "customer"), (sellers, "seller"), (geolocation, "geolocation"))])
    counted = spelt.groupBy("state", "city").agg(F.count(F.lit(1)).alias("rows")).withColumns(
        {"same_state": F.lower("state"), "same_city": plain_name("city")})
    same = ["same_state", "same_city"]
    best = counted.groupBy(*same, "city").agg(F.sum("rows").alias("n")).groupBy(*same).agg(
        F.min(F.struct(-F.col("n"), "city")).getField("city").alias("clean_city"))
    return counted.join(best, same).select("state", "city", "rows", "clean_city")


@F.pandas_udf(T.ArrayType(T.StringType()))
def distinct_words(messages: pd.Series) -> pd.Series:
    """The distinct runs of letters of each message, in lower case."""
    letters = regex.compile(r"\p{L}+")
    return messages.map(lambda m: sorted(set(letters.findall(unicodedata.normalize("NFC", m).lower()))))


def review_words(reviews: DataFrame) -> DataFrame:
    """Per word, how many reviews hold it and how far their mean score is from that of all messages."""
    written = reviews.where(F.col("review_comment_message").isNotNull()).groupBy("review_id", "order_id").agg(
        F.min(F.struct("review_comment_message", "review_score")).alias("r")).select("r.*")
    score = F.avg(F.col("review_score").cast("double"))
    usual = written.agg(score.alias("usual"))  # one row
    words = written.select("review_score", F.explode(distinct_words("review_comment_message")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), score.alias("average_review_score"))
    return words.join(F.broadcast(usual)).select("word", "reviews", "average_review_score",
                                                 (F.col("average_review_score") - F.col("usual")).alias("score_difference"))
