"""Report jobs over the shop tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelshop.operators import reports as R
from reelshop.session import run_dir
from reelshop.sources.sinks import write_table
from reelshop.sources.tables import ShopTables


def top_sales_per_year(spark: SparkSession, data_dir: str, year1: int = 2016,
                       year2: int = 2023) -> DataFrame:
    """Best-selling movie(s) by units for each year in [year1, year2], ties kept."""
    t = ShopTables(spark, data_dir)
    return R.top_sales_per_year(t.orderdetail, t.orders, t.products, t.movies, year1, year2)


def top_titles_by_country(spark: SparkSession, data_dir: str, country: str = "USA",
                          k: int = 20) -> DataFrame:
    """The k best-selling titles of a country's movies; namesakes add up."""
    t = ShopTables(spark, data_dir)
    return R.top_titles_by_country(t.orderdetail, t.orders, t.products, t.movies,
                                   t.moviecountries, country, k)


def top_movies_by_country(spark: SparkSession, data_dir: str, country: str = "USA",
                          k: int = 20) -> DataFrame:
    """The k best-selling movies of a country, each counted on its own."""
    t = ShopTables(spark, data_dir)
    return R.top_movies_by_country(t.orderdetail, t.orders, t.products, t.movies,
                                   t.moviecountries, country, k)


def movies_bought_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each movie, the k movies most often bought in the same orders, to recommend next to it."""
    t = ShopTables(spark, data_dir)
    return R.movies_bought_together(t.orderdetail, t.orders, t.products, t.movies, k)


def top_actors_by_genre(spark: SparkSession, data_dir: str, genre: str = "Drama",
                        more_than: int = 4) -> DataFrame:
    """Actors with more than ``more_than`` films in a genre, with their first such film."""
    t = ShopTables(spark, data_dir)
    return R.top_actors_by_genre(t.credits, t.movies, t.moviegenres, genre, more_than)


def distinct_states(spark: SparkSession, data_dir: str, year: int = 2017,
                    country: str = "Peru") -> DataFrame:
    """Distinct states of a country's customers who ordered in a year."""
    t = ShopTables(spark, data_dir)
    return R.distinct_states(t.customers, t.orders, year, country)


def distinct_states_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customer states per country and order year."""
    t = ShopTables(spark, data_dir)
    return R.distinct_states_approx(t.customers, t.orders)


def count_by_status(spark: SparkSession, data_dir: str, statuses=R.DEFAULT_STATUSES) -> DataFrame:
    """Orders per requested status, NULL (open carts) included, 0 when none."""
    t = ShopTables(spark, data_dir)
    return R.count_by_status(t.orders, statuses)


def movie_rating_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute every movie's rating statistics and write movies with them."""
    t = ShopTables(spark, data_dir)
    out = run_dir(spark, "movie_rating_stats", out_dir)
    stats = R.movie_rating_stats(t.movies, t.ratings)
    written = write_table(t.movies.join(stats, "movieid", "left"), f"{out}/movies")
    return written.select("movieid", "ratingmean", "ratingcount")


def sales_by_country_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue by production country, genre and order year, with all subtotals."""
    t = ShopTables(spark, data_dir)
    return R.sales_by_country_genre_year(t.orderdetail, t.orders, t.products, t.movies, t.moviecountries, t.moviegenres)
