"""Streaming jobs give the batch result for any batching and across restarts."""

from __future__ import annotations

from mercato.plans import model as M
from mercato.sources import read_source
from mercato.streaming import lines as S
from mercato.streaming import live_fact as V
from tests.compare import diff


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files under ``folder``."""
    for i in range(parts):
        df.where(f"pmod(hash(order_id), {parts}) = {i}").coalesce(1).write.parquet(f"{folder}/part{i}")


def test_line_ingest_restarts_without_loss_or_repeats(spark, data_dir, scratch):
    items = read_source(spark, f"{data_dir}/sf0.001", "order_items")
    src = f"{scratch}/in"
    _split(spark, items, src, 3)
    args = (f"{src}/*", f"{scratch}/lines", f"{scratch}/cp")
    S.ingest_lines(spark, *args, files_per_batch=1)
    items.write.parquet(f"{src}/replay")  # the same lines arrive again after a restart
    out = S.ingest_lines(spark, *args, files_per_batch=2)
    keys = items.where("order_id IS NOT NULL AND order_item_id IS NOT NULL").select("order_id", "order_item_id")
    assert out.count() == keys.distinct().count() == out.select("order_id", "order_item_id").distinct().count()


def test_daily_sales_and_reviews_match_batch_for_any_batching(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.001"
    items, orders = read_source(spark, sf, "order_items"), read_source(spark, sf, "shop_orders")
    reviews = read_source(spark, sf, "order_reviews")
    _split(spark, items, f"{scratch}/items", 4)
    _split(spark, reviews, f"{scratch}/reviews", 4)
    daily = S.daily_sales(spark, f"{scratch}/items/*", orders, f"{scratch}/dlog", f"{scratch}/dcp", files_per_batch=1)
    dated = items.join(S.purchase_dates(orders), "order_id").where("purchase_date IS NOT NULL")
    want = dated.groupBy("purchase_date").agg({"*": "count", "price": "sum", "freight_value": "sum"})
    want = want.select("purchase_date", "count(1)", "sum(price)", "sum(freight_value)")
    assert diff([tuple(r) for r in daily.collect()], [tuple(r) for r in want.collect()], daily.columns) is None
    agg = S.review_aggregates(spark, f"{scratch}/reviews/*", f"{scratch}/rlog", f"{scratch}/rcp", files_per_batch=2)
    ref = M.aggregate_reviews(reviews)
    assert diff([tuple(r) for r in agg.collect()], [tuple(r) for r in ref.collect()], agg.columns) is None


def test_fact_load_appends_each_line_once(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.001"
    items = read_source(spark, sf, "order_items")
    _split(spark, items, f"{scratch}/items", 3)
    fact = S.fact_load(spark, f"{scratch}/items/*", read_source(spark, sf, "shop_orders"),
                       read_source(spark, sf, "order_payments"), read_source(spark, sf, "order_reviews"),
                       f"{scratch}/lines", f"{scratch}/fact", f"{scratch}/cp", files_per_batch=1)
    assert fact.count() == items.dropDuplicates(["order_id", "order_item_id"]).count()
    assert fact.select("order_id", "order_item_id").distinct().count() == fact.count()


def test_live_fact_is_the_same_in_any_order_of_arrival(spark, data_dir, scratch):
    sources = {name: read_source(spark, f"{data_dir}/sf0.001", name) for name in V.SOURCES}
    want = M.build_conformed("fact_sales", sources).dropDuplicates(["order_id", "order_item_id"])
    paths = {name: f"{scratch}/in/{name}/*" for name in V.SOURCES}
    # Reviews and payments of some orders come first, then lines, and the orders themselves last.
    for turn, (name, part) in enumerate([("order_reviews", 0), ("order_payments", 1), ("order_items", 0), ("shop_orders", 1),
                                         ("order_items", 1), ("order_reviews", 1), ("order_payments", 0), ("shop_orders", 0)]):
        for other in V.SOURCES:
            if turn == 0:  # a stream needs its folder
                sources[other].limit(0).write.parquet(f"{scratch}/in/{other}/start")
        sources[name].where(f"pmod(hash(order_id), 2) = {part}").write.parquet(f"{scratch}/in/{name}/{turn}")
        if turn in (3, 5, 7):
            V.follow_sources(spark, paths, f"{scratch}/live", files_per_batch=2 if turn == 5 else None)
            if turn == 3:
                early = V.live_fact(spark, f"{scratch}/live")
                assert 0 < early.count() < want.count() and early.where("customer_id IS NULL").count() > 0
    V.follow_sources(spark, paths, f"{scratch}/live")  # nothing new
    live = V.live_fact(spark, f"{scratch}/live")
    assert diff([tuple(r) for r in live.collect()], [tuple(r) for r in want.collect()], want.columns) is None
