"""Sales, cast and customer reports.

Units sold are always counted the same way: order lines whose order and product both
exist, credited to the product's movie, with every status (open carts included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelshop.functions.columns import line_amount, year_from_text, year_range
from reelshop.functions.spread import spread_rows

DEFAULT_STATUSES = (None, "Shipped", "Paid", "Processed")


def units_by_movie(orderdetail: DataFrame, orders: DataFrame, products: DataFrame,
                   movie_ids: DataFrame | None = None, by_year: bool = False,
                   first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Sum of line quantities per movie (and per order year when ``by_year``).

    ``movie_ids`` restricts the products before they meet the lines, so that only the
    candidate movies' lines travel. The sums run after the join to orders; their partial
    aggregation on the map side shrinks the lines before the only shuffle on movie.
    """
    prods = products.select("prod_id", "movieid")
    if movie_ids is not None:
        prods = prods.join(movie_ids.select("movieid").distinct(), "movieid", "left_semi")
    lines = (orderdetail.select("orderid", "prod_id", F.col("quantity").alias("units"))
             .join(prods, "prod_id"))
    order_cols = orders.select("orderid", "orderdate")
    if first_year is not None:
        order_cols = order_cols.where(year_range(F.col("orderdate"), first_year, last_year))
    joined = lines.join(order_cols, "orderid")
    if by_year:
        return (joined.groupBy(F.year("orderdate").alias("year"), "movieid")
                .agg(F.sum("units").cast("bigint").alias("sales")))
    return joined.groupBy("movieid").agg(F.sum("units").cast("bigint").alias("sales"))


def top_sales_per_year(orderdetail, orders, products, movies, year1=2016, year2=2023) -> DataFrame:
    """For each year in [year1, year2], the movie(s) with most units that year, ties kept."""
    yearly = units_by_movie(orderdetail, orders, products, by_year=True,
                            first_year=year1, last_year=year2)
    # One row per (year, movie): the catalogue bounds each year's window.
    best = (yearly.withColumn("_best", F.max("sales").over(Window.partitionBy("year")))
            .where(F.col("sales") == F.col("_best")))
    return (best.join(movies.select("movieid", "movietitle"), "movieid")
            .select(F.col("year").cast("int"), "movieid",
                    F.substring("movietitle", 1, 100).alias("film"), "sales"))


def country_movies(movies: DataFrame, moviecountries: DataFrame, country: str) -> DataFrame:
    """Movies rows produced in ``country`` (repeated bridge rows count once)."""
    return movies.join(moviecountries.where(F.col("country") == country).select("movieid"),
                       "movieid", "left_semi")


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_titles_by_country(orderdetail, orders, products, movies, moviecountries,
                          country="USA", k=20) -> DataFrame:
    """Best-selling titles of a country's movies; namesakes add up."""
    cands = country_movies(movies, moviecountries, country).select("movieid", "movietitle")
    units = units_by_movie(orderdetail, orders, products, movie_ids=cands)
    by_title = (cands.join(units, "movieid").groupBy("movietitle")
                .agg(F.sum("sales").cast("bigint").alias("sales")))
    ranked = _ranked(by_title, [F.desc("sales"), F.asc("movietitle")], k)
    return ranked.select("pos", F.substring("movietitle", 1, 100).alias("movietitle"), "sales")


def top_movies_by_country(orderdetail, orders, products, movies, moviecountries,
                          country="USA", k=20) -> DataFrame:
    """Best-selling movies of a country, each movie on its own."""
    cands = country_movies(movies, moviecountries, country).select("movieid", "movietitle")
    units = units_by_movie(orderdetail, orders, products, movie_ids=cands)
    ranked = _ranked(cands.join(units, "movieid"), [F.desc("sales"), F.asc("movieid")], k)
    return ranked.select("pos", "movieid", "movietitle", "sales")


def movies_ranked_by_country(orderdetail, orders, products, movies, moviecountries,
                             country: str | None = None, k: int | None = None) -> DataFrame:
    """Each country's movies by units sold, as ``top_movies_by_country`` ranks them.

    Without ``country`` all countries are ranked at once; the catalogue bounds each one's window.
    """
    pairs = moviecountries.where(F.col("country").isNotNull() if country is None
                                 else F.col("country") == country).select("country", "movieid").distinct()
    cands = movies.select("movieid", "movietitle").join(pairs, "movieid")
    units = units_by_movie(orderdetail, orders, products, movie_ids=cands)
    order = Window.partitionBy("country").orderBy(F.desc("sales"), F.asc("movieid"))
    ranked = cands.join(units, "movieid").withColumn("pos", F.row_number().over(order).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("pos") <= k)
    return ranked.select("country", "pos", "movieid", "movietitle", "sales")


def movies_bought_together(orderdetail, orders, products, movies, k: int = 10, stretch: int = 500) -> DataFrame:
    """For each movie, the k other movies found in most of the orders that contain it.

    Lines are gathered into one sorted list of distinct movies per order, which the catalogue
    bounds. Each pair is counted once, the lower id first, and mirrored afterwards. The pairs of
    an order with over ``stretch`` movies are spread over tasks, so many of its movies at a time.
    """
    titles = movies.select("movieid", "movietitle").dropDuplicates(["movieid"])
    editions = (products.select("prod_id", "movieid").distinct()
                .join(titles.select("movieid"), "movieid", "left_semi"))
    lines = orderdetail.count()
    sold = (orderdetail.where(F.col("quantity") > 0).select("orderid", "prod_id")
            .join(editions, "prod_id")
            .join(orders.select("orderid"), "orderid", "left_semi"))
    bought = (spread_rows(sold, lines, "orderid").groupBy("orderid").agg(F.array_sort(F.collect_set("movieid")).alias("ids")))
    small = bought.where(F.size("ids").between(2, stretch)).select("ids", F.lit(1).alias("start"))
    large = (bought.where(F.size("ids") > stretch)
             .select("orderid", "ids", F.explode(F.sequence(F.lit(1), F.size("ids"), F.lit(stretch))).alias("start"))
             .repartition("orderid", "start").select("ids", "start"))
    firsts = small.unionByName(large).select(
        "ids", "start", F.posexplode(F.slice("ids", F.col("start"), stretch)).alias("at", "a"))
    pairs = (firsts.select("a", F.explode(F.slice("ids", F.col("start") + F.col("at") + 1, F.size("ids"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")))
    both = pairs.select("together", F.explode(F.array(
        F.struct(F.col("a").alias("movieid"), F.col("b").alias("related_movieid")),
        F.struct(F.col("b").alias("movieid"), F.col("a").alias("related_movieid")))).alias("p"))
    order = Window.partitionBy("movieid").orderBy(F.desc("together"), F.asc("related_movieid"))
    best = (spread_rows(both.select("p.*", "together"), lines, "movieid").withColumn("pos", F.row_number().over(order).cast("int"))
            .where(F.col("pos") <= k))
    return (best.join(titles.select(F.col("movieid").alias("related_movieid"),
                                    F.col("movietitle").alias("title")), "related_movieid")
            .select("movieid", "pos", "related_movieid", "title", "together"))


def top_actors_by_genre(credits, movies, moviegenres, genre="Drama", more_than=4,
                        distinct_movies=False) -> DataFrame:
    """Actors with more than ``more_than`` (film, director) pairs in a genre, and their debut.

    As in the original report, a film with two directors counts twice and a film with
    none drops out; ``distinct_movies=True`` counts each film once instead.
    """
    genre_movies = (movies.join(moviegenres.where(F.col("genre") == genre).select("movieid"),
                                "movieid", "left_semi")
                    .select("movieid", "movietitle", year_from_text(F.col("year")).alias("year")))
    actor_films = (credits.where((F.col("role") == "actor") & F.col("personname").isNotNull())
                   .select(F.col("personname").alias("actor"), "movieid").distinct()
                   .join(genre_movies, "movieid"))
    directors = (credits.where(F.col("role") == "director")
                 .groupBy("movieid", "personid").agg(F.min("personname").alias("director")))
    pairs = actor_films.join(directors, "movieid")
    first = F.min(F.struct(F.col("year").isNull().alias("no_year"), "year", "movietitle",
                           "director"))
    num = F.count_distinct("movieid") if distinct_movies else F.count(F.lit(1))
    return (pairs.groupBy("actor").agg(num.cast("bigint").alias("num"), first.alias("first"))
            .where(F.col("num") > more_than)
            .select("actor", "num", F.col("first.year").alias("debut"),
                    F.col("first.movietitle").alias("film"),
                    F.col("first.director").alias("director")))


def distinct_states(customers, orders, year=2017, country="Peru") -> DataFrame:
    """Number of distinct non-NULL states of a country's customers who ordered in ``year``.

    Buyers are made distinct first, so a customer with very many orders joins as one row.
    """
    buyers = orders.where(year_range(F.col("orderdate"), year, year)).select("customerid").distinct()
    return (customers.where(F.col("country") == country)
            .join(buyers, "customerid", "left_semi")
            .agg(F.count_distinct("state").cast("bigint").alias("n")))


def distinct_states_approx(customers, orders, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct states per (country, order year) with a HyperLogLog++ sketch.

    Orders are first reduced to distinct (customer, year) pairs, so a customer who orders
    thousands of times costs one row before the join.
    """
    buyer_years = (orders.select("customerid", F.year("orderdate").alias("year")).distinct())
    return (buyer_years.join(customers.where(F.col("country").isNotNull())
                             .select("customerid", "country", "state"), "customerid")
            .groupBy("country", "year")
            .agg(F.approx_count_distinct("state", rsd).cast("bigint").alias("n_states"))
            .select("country", F.col("year").cast("int"), "n_states"))


def count_by_status(orders, statuses=DEFAULT_STATUSES) -> DataFrame:
    """Orders per requested status; NULL matches only NULL; absent statuses give 0."""
    spark = orders.sparkSession
    wanted = spark.createDataFrame([(s,) for s in statuses], "status string")
    counts = orders.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    return (wanted.join(counts, wanted["status"].eqNullSafe(counts["status"]), "left")
            .select(wanted["status"], F.coalesce(counts["n"], F.lit(0)).cast("bigint").alias("n")))


def movie_rating_stats(movies, ratings) -> DataFrame:
    """Every movie's mean rating and count over its non-NULL stored ratings (0.0 and 0 if none)."""
    stats = (ratings.where(F.col("rating").isNotNull())
             .groupBy(F.col("movie_id").alias("movieid"))
             .agg(F.sum(F.col("rating").cast("double")).alias("_sum"),
                  F.count(F.lit(1)).alias("ratingcount")))
    return (movies.select("movieid").join(stats, "movieid", "left")
            .select("movieid",
                    F.coalesce(F.col("_sum") / F.col("ratingcount"), F.lit(0.0)).alias("ratingmean"),
                    F.coalesce(F.col("ratingcount"), F.lit(0)).cast("bigint").alias("ratingcount")))


def sales_by_country_genre_year(orderdetail, orders, products, movies, moviecountries, moviegenres) -> DataFrame:
    """Units and revenue per production country, genre and order year, with all subtotals.

    ``all_countries``, ``all_genres`` and ``all_years`` tell a sum over all values from the sales of
    movies without a country or genre; both have NULL there. Lines are first summed per movie and
    year; each movie's sum then goes to every row that it belongs to, once.
    """
    lines = (orderdetail.join(products.select("prod_id", "movieid"), "prod_id")
             .join(orders.select("orderid", F.year("orderdate").alias("year")), "orderid"))
    yearly = (lines.groupBy("movieid", "year")
              .agg(F.sum("quantity").alias("units"),
                   F.sum(F.coalesce(line_amount(F.col("price"), F.col("quantity")), F.lit(0))).alias("revenue"))
              .join(movies.select("movieid"), "movieid", "left_semi"))

    def values(bridge, name):
        return bridge.groupBy("movieid").agg(F.collect_set(name).alias(f"_{name}"))

    def choices(column):
        """A struct per value (one NULL if there are none) and one for the sum over all."""
        some = F.when(F.size(column) > 0, column).otherwise(F.array(F.lit(None).cast("string")))
        each = F.transform(some, lambda x: F.struct(x.alias("value"), F.lit(False).alias("all")))
        return F.concat(each, F.array(F.struct(F.lit(None).cast("string").alias("value"), F.lit(True).alias("all"))))

    years = F.array(F.struct(F.col("year").alias("value"), F.lit(False).alias("all")),
                    F.struct(F.lit(None).cast("int").alias("value"), F.lit(True).alias("all")))
    empty = F.array().cast("array<string>")
    rows = (yearly.join(values(moviecountries, "country"), "movieid", "left")
            .join(values(moviegenres, "genre"), "movieid", "left")
            .withColumn("c", F.explode(choices(F.coalesce("_country", empty))))
            .withColumn("g", F.explode(choices(F.coalesce("_genre", empty))))
            .withColumn("y", F.explode(years)))
    return (rows.groupBy(F.col("c.value").alias("country"), F.col("g.value").alias("genre"), F.col("y.value").alias("year"),
                         F.col("c.all").alias("all_countries"), F.col("g.all").alias("all_genres"), F.col("y.all").alias("all_years"))
            .agg(F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast("decimal(38,6)").alias("revenue")))
