"""The cast-and-crew graph: vertices, edges and the queries run on it.

Vertex ids are text: ``m:<movieid>``, ``a:<personid>`` for an actor, ``d:<personid>``
for a director. Someone who acts and directs has two vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelshop.session import shared_dir

def _prefix(role_col):
    return F.when(role_col == "actor", F.lit("a:")).otherwise(F.lit("d:"))


def _people(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """(role, personid, name): people with a named credit on an existing movie."""
    return (credits.where(F.col("role").isin("actor", "director") & F.col("personname").isNotNull())
            .join(movies.select("movieid"), "movieid", "left_semi")
            .groupBy("role", "personid").agg(F.min("personname").alias("name")))


def graph_vertices(movies: DataFrame, credits: DataFrame) -> DataFrame:
    movie_v = movies.select(F.concat(F.lit("m:"), F.col("movieid")).alias("id"),
                            F.lit("Movie").alias("label"), F.col("movietitle").alias("name"))
    people = _people(movies, credits).select(
        F.concat(_prefix(F.col("role")), F.col("personid")).alias("id"),
        F.when(F.col("role") == "actor", F.lit("Actor")).otherwise(F.lit("Director")).alias("label"),
        "name")
    return movie_v.unionByName(people)


def graph_edges(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Distinct person -> movie edges between existing vertices."""
    people = _people(movies, credits).select("role", "personid")
    return (credits.where(F.col("role").isin("actor", "director"))
            .select("role", "personid", "movieid")
            .join(movies.select("movieid"), "movieid", "left_semi")
            .join(people, ["role", "personid"], "left_semi")
            .select(F.concat(_prefix(F.col("role")), F.col("personid")).alias("src"),
                    F.concat(F.lit("m:"), F.col("movieid")).alias("dst"),
                    F.when(F.col("role") == "actor", F.lit("ACTED_IN"))
                    .otherwise(F.lit("DIRECTED")).alias("rel"))
            .distinct())


def collaboration_pairs(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Movies shared by each ordered pair of different people, in any role.

    Each unordered pair is counted once (src1 < src2) and then mirrored.
    """
    e = edges.select("src", "dst").distinct()
    left = e.select(F.col("src").alias("p1"), "dst")
    right = e.select(F.col("src").alias("p2"), "dst")
    once = (left.join(right, "dst").where(F.col("p1") < F.col("p2"))
            .groupBy("p1", "p2").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences")))
    both = once.unionByName(once.select(F.col("p2").alias("p1"), F.col("p1").alias("p2"), "occurrences"))
    names = vertices.where(F.col("label") != "Movie").select("id", "name")
    return (both.join(names.select(F.col("id").alias("p1"), F.col("name").alias("name1")), "p1")
            .join(names.select(F.col("id").alias("p2"), F.col("name").alias("name2")), "p2")
            .select(F.col("p1").alias("person1"), F.col("p2").alias("person2"),
                    "name1", "name2", "occurrences"))


def shortest_paths(vertices: DataFrame, edges: DataFrame, sources: DataFrame,
                   targets: DataFrame) -> DataFrame:
    """Breadth-first search over undirected edges from every source vertex.

    Each level keeps one path per (source, vertex): the least in element order among
    the shortest, which extends to the least shortest path of the next level. The
    frontier and visited set stay distributed and are checkpointed every level. The
    search ends when the frontier is empty or every (source, target) pair is reached.
    """
    spark = vertices.sparkSession
    shared_dir(spark)
    adj = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
           .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
           .distinct().checkpoint(eager=True))
    src = sources.select(F.col("id").alias("source")).distinct()
    tgt = targets.select(F.col("id").alias("v"), F.lit(True).alias("_target")).distinct()
    level = (src.select("source", F.col("source").alias("v"), F.array(F.col("source")).alias("path"))
             .withColumn("hops", F.lit(0)).checkpoint(eager=True))
    levels = [level]
    wanted = src.count() * tgt.count()
    reached = level.join(tgt, "v").count()
    hops = 0
    while wanted and reached < wanted:
        hops += 1
        visited = levels[0].select("source", "v")
        for earlier in levels[1:]:
            visited = visited.unionByName(earlier.select("source", "v"))
        level = (level.join(adj, level["v"] == adj["a"])
                 .select("source", F.col("b").alias("v"), F.concat("path", F.array("b")).alias("path"))
                 .join(visited, ["source", "v"], "left_anti")
                 .groupBy("source", "v").agg(F.min("path").alias("path"))
                 .withColumn("hops", F.lit(hops))
                 .checkpoint(eager=True))
        counts = level.join(tgt, "v", "left").agg(F.count(F.lit(1)).alias("n"),
                                                  F.count("_target").alias("hit")).first()
        if counts["n"] == 0:
            break
        reached += counts["hit"]
        levels.append(level)
    found = levels[0]
    for later in levels[1:]:
        found = found.unionByName(later)
    return (found.join(tgt, "v")
            .select(F.col("source").alias("src"), F.col("v").alias("dst"),
                    F.col("hops").cast("int"), "path"))


def shortest_path(vertices: DataFrame, edges: DataFrame, director_name: str, actor_name: str) -> DataFrame:
    """Shortest connections from every Director named ``director_name`` to every Actor named ``actor_name``."""
    sources = vertices.where((F.col("label") == "Director") & (F.col("name") == director_name))
    targets = vertices.where((F.col("label") == "Actor") & (F.col("name") == actor_name))
    return shortest_paths(vertices, edges, sources, targets)


def _actor_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    actors = vertices.where(F.col("label") == "Actor").select(F.col("id").alias("src"), "name")
    return edges.where(F.col("rel") == "ACTED_IN").select("src", "dst").distinct().join(actors, "src")


def _first_names(names: DataFrame, k: int) -> DataFrame:
    top = names.select(F.col("name").alias("actor")).distinct().orderBy("actor").limit(k)
    return top.select(F.row_number().over(Window.orderBy("actor")).cast("int").alias("pos"), "actor")


def actors_with_costar(vertices: DataFrame, edges: DataFrame, exclude: str, k: int = 10) -> DataFrame:
    """First k names of actors sharing a movie with another actor, ignoring ``exclude``."""
    ae = _actor_edges(vertices, edges).where(F.col("name") != exclude)
    shared = (ae.groupBy("dst").agg(F.count_distinct("src").alias("cast"))
              .where(F.col("cast") >= 2).select("dst"))
    return _first_names(ae.join(shared, "dst", "left_semi"), k)


def co_co_actors(vertices: DataFrame, edges: DataFrame, actor: str, k: int = 10) -> DataFrame:
    """First k names of co-stars of ``actor``'s co-stars who never acted with ``actor``."""
    ae = _actor_edges(vertices, edges)
    s = ae.where(F.col("name") == actor).select("src").distinct()
    s_movies = ae.join(s, "src", "left_semi").select("dst").distinct()
    c1 = ae.join(s_movies, "dst", "left_semi").select("src").distinct().join(s, "src", "left_anti")
    c1_movies = ae.join(c1, "src", "left_semi").select("dst").distinct()
    c2 = (ae.join(c1_movies, "dst", "left_semi").select("src", "name").distinct()
          .join(s, "src", "left_anti").join(c1, "src", "left_anti"))
    return _first_names(c2.where(F.col("name") != actor), k)


def movie_credits(top_movies: DataFrame, credits: DataFrame, *more: str) -> DataFrame:
    """One row per movie x actor x director, NULL where a movie lacks either.

    ``more`` names further columns of ``top_movies`` to put first.
    """
    ids = top_movies.select("movieid")
    people = credits.join(ids, "movieid", "left_semi")
    actors = (people.where(F.col("role") == "actor")
              .select("movieid", F.col("personid").alias("actorid"),
                      F.col("personname").alias("actorname")).distinct())
    directors = (people.where(F.col("role") == "director")
                 .select("movieid", F.col("personid").alias("directorid"),
                         F.col("personname").alias("directorname")).distinct())
    return (top_movies.select(*more, "movieid", "movietitle")
            .join(actors, "movieid", "left").join(directors, "movieid", "left")
            .select(*more, "movieid", "movietitle", "actorid", "actorname", "directorid", "directorname"))
