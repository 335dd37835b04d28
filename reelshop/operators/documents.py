"""Nested movie documents, related-movie lists and document queries.

Related movies are found between *genre sets*, not between movies: movies are grouped
by their sorted genre list, set pairs are scored by an equi-join on exploded genres, and
each set keeps only its best few movies before sets meet. No step pairs every movie with
every other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelshop.functions.columns import year_from_text
from reelshop.operators.reports import country_movies
from reelshop.session import shared_dir

DOC_SCHEMA_DDL = ("movieid bigint, title string, year int, genres array<string>, "
                  "directors array<string>, actors array<string>, "
                  "most_related_movies array<struct<title:string,year:int>>, "
                  "related_movies array<struct<title:string,year:int>>")

def _empty_list():
    return F.array().cast("array<string>")


def movies_by_country(movies: DataFrame, moviecountries: DataFrame, country: str = "France") -> DataFrame:
    """A country's movies with title as stored and the year as a number when it is one."""
    return (country_movies(movies, moviecountries, country)
            .select("movieid", F.col("movietitle").alias("title"),
                    year_from_text(F.col("year")).alias("year")))


def movie_documents(movies, moviecountries, moviegenres, credits, country="France") -> DataFrame:
    """One record per movie of ``country``: sorted distinct genres, directors and actors."""
    base = movies_by_country(movies, moviecountries, country)
    ids = base.select("movieid")
    genres = (moviegenres.join(ids, "movieid", "left_semi").groupBy("movieid")
              .agg(F.sort_array(F.collect_set("genre")).alias("genres")))
    people = (credits.where(F.col("personname").isNotNull()
                            & F.col("role").isin("actor", "director"))
              .join(ids, "movieid", "left_semi").groupBy("movieid")
              .agg(F.sort_array(F.collect_set(F.when(F.col("role") == "director", F.col("personname"))))
                   .alias("directors"),
                   F.sort_array(F.collect_set(F.when(F.col("role") == "actor", F.col("personname"))))
                   .alias("actors")))
    return (base.join(genres, "movieid", "left").join(people, "movieid", "left")
            .select("movieid", "title", "year",
                    *[F.coalesce(F.col(c), _empty_list()).alias(c) for c in ("genres", "directors", "actors")]))


def _newest_first():
    return [F.col("year").desc_nulls_last(), F.col("movieid").asc()]


def _set_overlaps(docs: DataFrame) -> DataFrame:
    """(src_set, dst_set, n): genre sets sharing n >= 1 genres, from distinct sets only."""
    sets = docs.select(F.col("genres").alias("gset")).where(F.size("gset") > 0).distinct()
    elems = sets.select("gset", F.explode("gset").alias("genre"))
    return (elems.select(F.col("gset").alias("src_set"), "genre")
            .join(elems.select(F.col("gset").alias("dst_set"), "genre"), "genre")
            .groupBy("src_set", "dst_set").agg(F.count(F.lit(1)).alias("n")))


def _best_per_set(docs: DataFrame, keep: int) -> DataFrame:
    """Each genre set's ``keep`` newest movies (year desc, NULL last, then movieid)."""
    w = Window.partitionBy("genres").orderBy(*_newest_first())
    return (docs.select("movieid", "title", "year", "genres")
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= keep).drop("_r")
            .withColumnRenamed("genres", "dst_set"))


def _per_movie(docs: DataFrame, per_set: DataFrame) -> DataFrame:
    src = docs.select(F.col("movieid").alias("src_id"), F.col("genres").alias("src_set"))
    return src.join(per_set, "src_set")


def most_related_movies(docs: DataFrame, k: int = 10) -> DataFrame:
    """For each movie A with genres, the k newest other movies whose genres include all of A's."""
    supersets = (_set_overlaps(docs).where(F.col("n") == F.size("src_set"))
                 .select("src_set", "dst_set"))
    cands = supersets.join(_best_per_set(docs, k + 1), "dst_set")
    per_set = (cands.withColumn("_r", F.row_number().over(
        Window.partitionBy("src_set").orderBy(*_newest_first())))
        .where(F.col("_r") <= k + 1).drop("_r", "dst_set"))
    per_movie = _per_movie(docs, per_set).where(F.col("movieid") != F.col("src_id"))
    ranked = per_movie.withColumn("pos", F.row_number().over(
        Window.partitionBy("src_id").orderBy(*_newest_first())))
    return ranked.where(F.col("pos") <= k).select(
        F.col("src_id").alias("movieid"), F.col("pos").cast("int"),
        F.col("movieid").alias("related_movieid"), "title", "year")


def related_movies(docs: DataFrame, k: int = 10, min_share: float = 0.5) -> DataFrame:
    """For each movie A with g genres, up to k movies sharing n genres, min_share*g <= n < g.

    The k with the largest n (then newest, then smallest id) are kept, then numbered
    newest first.
    """
    g = F.size("src_set")
    partial = (_set_overlaps(docs)
               .where((F.col("n") >= F.lit(min_share) * g) & (F.col("n") < g) & (g > 1)))
    cands = partial.join(_best_per_set(docs, k), "dst_set")
    closest = (cands.withColumn("_r", F.row_number().over(
        Window.partitionBy("src_set").orderBy(F.col("n").desc(), *_newest_first())))
        .where(F.col("_r") <= k).drop("_r", "dst_set", "n"))
    per_movie = _per_movie(docs, closest)
    ranked = per_movie.withColumn("pos", F.row_number().over(
        Window.partitionBy("src_id").orderBy(*_newest_first())))
    return ranked.select(F.col("src_id").alias("movieid"), F.col("pos").cast("int"),
                         F.col("movieid").alias("related_movieid"), "title", "year")


def _as_list(rel: DataFrame, name: str) -> DataFrame:
    return (rel.groupBy("movieid")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "title", "year"))).alias("_l"))
            .select("movieid", F.transform("_l", lambda x: F.struct(
                x["title"].alias("title"), x["year"].alias("year"))).alias(name)))


def enriched_documents(docs: DataFrame, k: int = 10) -> DataFrame:
    """Documents with their most-related and related movies as ordered (title, year) lists.

    The documents feed three branches, so they are checkpointed once to the shared
    folder instead of being rebuilt from the catalogue three times.
    """
    shared_dir(docs.sparkSession)
    docs = docs.checkpoint(eager=True)
    empty = F.array().cast("array<struct<title:string,year:int>>")
    most = _as_list(most_related_movies(docs, k), "most_related_movies")
    rel = _as_list(related_movies(docs, k), "related_movies")
    return (docs.join(most, "movieid", "left").join(rel, "movieid", "left")
            .withColumn("most_related_movies", F.coalesce("most_related_movies", empty))
            .withColumn("related_movies", F.coalesce("related_movies", empty)))


def find_by_genre_years(docs: DataFrame, genres=("Sci-Fi",), lo: int = 1994, hi: int = 1998) -> DataFrame:
    wanted = F.array(*[F.lit(g) for g in genres])
    return (docs.where(F.arrays_overlap("genres", wanted) & F.col("year").between(lo, hi))
            .select("movieid", "title", "year"))


def find_by_genre_title(docs: DataFrame, genre: str = "Drama", year: int = 1998,
                        pattern: str = "The") -> DataFrame:
    """Documents of a genre and year whose title contains a match of ``pattern`` (case-sensitive)."""
    return (docs.where(F.array_contains("genres", genre) & (F.col("year") == year)
                       & F.col("title").rlike(pattern))
            .select("movieid", "title", "year"))


def find_by_cast(docs: DataFrame, actors) -> DataFrame:
    """Documents whose actors include every listed name."""
    if not actors:
        raise ValueError("name at least one actor")
    cond = reduce(lambda a, b: a & b, [F.array_contains("actors", name) for name in actors])
    return docs.where(cond).select("movieid", "title", "year")
