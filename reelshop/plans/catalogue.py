"""Document and graph jobs over the catalogue tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelshop.operators import documents as D
from reelshop.operators import graph as G
from reelshop.operators.reports import movies_ranked_by_country
from reelshop.operators.reports import top_movies_by_country as _top_movies
from reelshop.session import run_dir
from reelshop.sources.sinks import read_documents, read_graph, write_documents, write_graph
from reelshop.sources.tables import ShopTables


def _docs(spark, data_dir, country):
    t = ShopTables(spark, data_dir)
    return D.movie_documents(t.movies, t.moviecountries, t.moviegenres, t.credits, country)


def movies_by_country(spark: SparkSession, data_dir: str, country: str = "France") -> DataFrame:
    """A country's movies: id, title as stored and the year as a number when it is one."""
    t = ShopTables(spark, data_dir)
    return D.movies_by_country(t.movies, t.moviecountries, country)


def movie_documents(spark: SparkSession, data_dir: str, country: str = "France") -> DataFrame:
    """One nested document per movie of a country: genres, directors and actors, sorted."""
    return _docs(spark, data_dir, country)


def most_related_movies(spark: SparkSession, data_dir: str, country: str = "France", k: int = 10) -> DataFrame:
    """Per document, the k newest other movies whose genres include all of its genres."""
    return D.most_related_movies(_docs(spark, data_dir, country), k)


def related_movies(spark: SparkSession, data_dir: str, country: str = "France", k: int = 10) -> DataFrame:
    """Per document, up to k movies sharing at least half but not all of its genres."""
    return D.related_movies(_docs(spark, data_dir, country), k)


def enriched_documents(spark: SparkSession, data_dir: str, country: str = "France") -> DataFrame:
    """Documents with their most-related and related movies as ordered (title, year) lists."""
    return D.enriched_documents(_docs(spark, data_dir, country))


def find_by_genre_years(spark: SparkSession, data_dir: str, genres=("Sci-Fi",), lo: int = 1994,
                        hi: int = 1998, country: str = "France") -> DataFrame:
    """Documents with any of the genres and a year in [lo, hi]."""
    return D.find_by_genre_years(_docs(spark, data_dir, country), genres, lo, hi)


def find_by_genre_title(spark: SparkSession, data_dir: str, genre: str = "Drama", year: int = 1998,
                        pattern: str = "The", country: str = "France") -> DataFrame:
    """Documents of a genre and year whose title contains a match of a pattern."""
    return D.find_by_genre_title(_docs(spark, data_dir, country), genre, year, pattern)


def find_by_cast(spark: SparkSession, data_dir: str, actors, country: str = "France") -> DataFrame:
    """Documents whose cast includes every named actor."""
    return D.find_by_cast(_docs(spark, data_dir, country), actors)


def write_movie_documents(spark: SparkSession, data_dir: str, country: str = "France",
                          out_dir: str | None = None) -> DataFrame:
    """Build the enriched documents, store them as a collection and read them back."""
    out = run_dir(spark, "write_movie_documents", out_dir)
    docs = D.enriched_documents(_docs(spark, data_dir, country))
    write_documents(docs, f"{out}/movies")
    return read_documents(spark, f"{out}/movies", StructType.fromDDL(D.DOC_SCHEMA_DDL))


def _graph(spark, data_dir):
    t = ShopTables(spark, data_dir)
    return G.graph_vertices(t.movies, t.credits), G.graph_edges(t.movies, t.credits)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie, actor and director vertices of the cast-and-crew graph."""
    return _graph(spark, data_dir)[0]


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ACTED_IN and DIRECTED edges between existing vertices."""
    return _graph(spark, data_dir)[1]


def collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies shared by each ordered pair of different people, in any role."""
    return G.collaboration_pairs(*_graph(spark, data_dir))


def shortest_path(spark: SparkSession, data_dir: str, director_name: str, actor_name: str) -> DataFrame:
    """Shortest connections between the named directors and the named actors."""
    return G.shortest_path(*_graph(spark, data_dir), director_name, actor_name)


def actors_with_costar(spark: SparkSession, data_dir: str, exclude: str, k: int = 10) -> DataFrame:
    """First k names of actors who share a movie with another actor, ignoring one name."""
    return G.actors_with_costar(*_graph(spark, data_dir), exclude, k)


def co_co_actors(spark: SparkSession, data_dir: str, actor: str, k: int = 10) -> DataFrame:
    """First k names of co-stars of an actor's co-stars who never acted with that actor."""
    return G.co_co_actors(*_graph(spark, data_dir), actor, k)


def movie_credits(spark: SparkSession, data_dir: str, country: str = "USA", k: int = 20) -> DataFrame:
    """Movie x actor x director rows for a country's best-selling movies."""
    t = ShopTables(spark, data_dir)
    top = _top_movies(t.orderdetail, t.orders, t.products, t.movies, t.moviecountries, country, k)
    return G.movie_credits(top, t.credits)


def movie_credits_by_country(spark: SparkSession, data_dir: str, country: str | None = None,
                             k: int | None = None) -> DataFrame:
    """Movie x actor x director rows for the selling movies of every country, or of one."""
    t = ShopTables(spark, data_dir)
    ranked = movies_ranked_by_country(t.orderdetail, t.orders, t.products, t.movies, t.moviecountries,
                                      country, k)
    return G.movie_credits(ranked, t.credits, "country", "pos")


def write_movie_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the graph partitioned by label and relationship; read edges back with names."""
    out = run_dir(spark, "write_movie_graph", out_dir)
    write_graph(*_graph(spark, data_dir), f"{out}/graph")
    vertices, edges = read_graph(spark, f"{out}/graph")
    names = vertices.select("id", "name")
    return (edges.join(names.select(F.col("id").alias("src"), F.col("name").alias("src_name")), "src")
            .join(names.select(F.col("id").alias("dst"), F.col("name").alias("dst_name")), "dst")
            .select("src", "dst", "rel", "src_name", "dst_name"))
