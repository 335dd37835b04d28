import os
import shutil
import tempfile

import pandas as pd
import pytest

from reelshop.plans import storage
from reelshop.sources.schemas import SHOP_TABLES
from reelshop.sources.tables import load_shop_tables
from tests.conftest import sf_dir


def test_load_reports_every_row(spark, out_dir):
    got = {r.table_name: r.rows for r in storage.load_shop_tables(spark, sf_dir("odd"), out_dir).collect()}
    expected = {t: len(pd.read_parquet(f"{sf_dir('odd')}/{t}.parquet")) for t in SHOP_TABLES}
    assert got == expected


@pytest.mark.parametrize("change", ["drop", "retype"])
def test_load_rejects_a_file_that_does_not_match(spark, change):
    folder = tempfile.mkdtemp(prefix="reelshop-bad-")
    for t in SHOP_TABLES:
        shutil.copyfile(f"{sf_dir('sf0.001')}/{t}.parquet", f"{folder}/{t}.parquet")
    ratings = pd.read_parquet(f"{sf_dir('sf0.001')}/ratings.parquet")
    ratings = ratings.drop(columns=["rating"]) if change == "drop" else ratings.astype({"rating": "string"})
    os.unlink(f"{folder}/ratings.parquet")
    ratings.to_parquet(f"{folder}/ratings.parquet", index=False)
    with pytest.raises(ValueError, match="ratings"):
        load_shop_tables(spark, folder, tempfile.mkdtemp(prefix="reelshop-load-"))


def test_clustered_orders_keep_rows_and_answer_filters(spark, out_dir):
    got = storage.write_clustered_orders(spark, sf_dir("sf0.001"), out_dir)
    src = pd.read_parquet(f"{sf_dir('sf0.001')}/shoporders.parquet")
    assert got.count() == len(src)
    assert got.where("status IS NULL").count() == int(src.status.isna().sum())
    assert got.where("order_year = 2020").count() == int((pd.to_datetime(src.orderdate).dt.year == 2020).sum())


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_load_text_exports(spark, fmt):
    from reelshop.sources.tables import read_table
    folder = tempfile.mkdtemp(prefix=f"reelshop-{fmt}-")
    tables = ("movies", "shoporders", "changelog")
    for t in tables:
        df = read_table(spark, sf_dir("sf0.001"), t)
        writer = df.coalesce(1).write.option("compression", "gzip")
        tmp = os.path.join(tempfile.mkdtemp(prefix="reelshop-part-"), "out")
        (writer.option("header", True).csv(tmp) if fmt == "csv" else writer.json(tmp))
        part = [n for n in os.listdir(tmp) if n.startswith("part-")][0]
        os.link(os.path.join(tmp, part), os.path.join(folder, f"{t}.{fmt}.gz"))
    got = {r.table_name: r.rows for r in
           load_shop_tables(spark, folder, tempfile.mkdtemp(prefix="reelshop-load-"), tables, fmt).collect()}
    assert got == {t: len(pd.read_parquet(f"{sf_dir('sf0.001')}/{t}.parquet")) for t in tables}


def test_sinks_round_trip_exactly(spark, out_dir):
    from reelshop.plans import catalogue, people
    d = sf_dir("sf0.01")

    def rows(df):
        return [tuple(r) for r in df.collect()]

    docs = catalogue.write_movie_documents(spark, d, "USA", out_dir + "/docs")
    assert sorted(rows(docs), key=str) == sorted(rows(catalogue.enriched_documents(spark, d, "USA")), key=str)
    n = docs.count()
    again = catalogue.write_movie_documents(spark, d, "USA", out_dir + "/docs")
    assert again.count() == n
    profiles = people.write_customer_profiles(spark, d, out_dir=out_dir + "/profiles")
    assert sorted(rows(profiles)) == sorted(rows(people.customer_profiles(spark, d, out_dir=out_dir + "/p2")))
    edges = catalogue.write_movie_graph(spark, d, out_dir + "/graph")
    assert sorted((r.src, r.dst, r.rel) for r in edges.collect()) == \
        sorted((r.src, r.dst, r.rel) for r in catalogue.graph_edges(spark, d).collect())
    assert edges.where("src_name IS NULL OR dst_name IS NULL").count() == 0
