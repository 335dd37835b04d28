"""Movie recommendations from a factor model of all customers' ratings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshop.functions.numbering import number_rows

#: How strongly taste factors may be held back; the one with the least held-out error is used.
STRENGTHS = (0.1, 0.3, 1.0)
#: Ratings at the overall mean that each movie's own mean is mixed with.
DAMPING = 10
FACTORS = 10
#: Movies whose factors are sent to every task at a time; a larger catalogue takes several passes.
MOVIES_PER_PASS = 100_000
#: Similar movies that are scored together, or skipped if none of them can be among a customer's best.
MOVIES_PER_BLOCK = 128
_CUSTOMERS_AT_ONCE = 1024
#: More than rounding can add to a predicted rating.
_ROUNDING = 1e-9


def rating_pairs(ratings: DataFrame, movies: DataFrame, customers: DataFrame) -> DataFrame:
    """``(customerid, movieid, rating, customer, movie)``: mean valid rating of each known customer and movie.

    ``customer`` and ``movie`` number them from 0, as the model needs small ids.
    """
    pairs = (ratings.where(F.col("rating").between(1, 5))
             .groupBy(F.col("user_id").alias("customerid"), F.col("movie_id").alias("movieid"))
             .agg(F.avg(F.col("rating").cast("double")).alias("rating"))
             .join(movies.select("movieid"), "movieid", "left_semi")
             .join(customers.select("customerid"), "customerid", "left_semi").checkpoint())
    for key, number in (("customerid", "customer"), ("movieid", "movie")):
        numbered = number_rows(pairs.select(key).distinct(), [key], number, start=0)
        pairs = pairs.join(numbered.withColumn(number, F.col(number).cast("int")), key)
    return pairs.select("customerid", "movieid", "rating", "customer", "movie").checkpoint()


def _movie_offsets(pairs: DataFrame) -> tuple[float, DataFrame]:
    """The mean rating, and how far each movie lies from it."""
    mean = pairs.agg(F.avg("rating")).first()[0]
    return mean, pairs.groupBy("movie").agg(
        (F.sum(F.col("rating") - F.lit(mean)) / (F.count(F.lit(1)) + F.lit(DAMPING))).alias("lift"))


def _tastes(pairs: DataFrame, mean: float, lifts: DataFrame, strength: float, seed: int) -> ALSModel:
    """Factors of what the movies' own means leave unexplained."""
    rest = pairs.join(lifts, "movie").withColumn("rest", F.col("rating") - F.lit(mean) - F.col("lift"))
    return ALS(rank=FACTORS, regParam=strength, seed=seed, userCol="customer", itemCol="movie",
               ratingCol="rest").fit(rest.select("customer", "movie", "rest"))


def held_out_errors(pairs: DataFrame, seed: int) -> list[tuple[float, float, float]]:
    """``(strength, error, plain_error)``: root mean square errors on a random tenth of the pairs.

    The model has not seen these pairs; ``plain_error`` is that of always predicting the others' mean.
    Too few pairs to hold any out give an empty list.
    """
    tenth = F.pmod(F.xxhash64("customerid", "movieid", F.lit(seed)), F.lit(10)) == 0
    known, held_out = pairs.where(~tenth), pairs.where(tenth)
    if known.isEmpty() or held_out.isEmpty():
        return []
    mean, lifts = _movie_offsets(known)
    lifts = lifts.checkpoint()
    found = []
    for strength in STRENGTHS:
        # Customers and movies that the model has not seen have no factors: their mean is the prediction.
        guessed = _tastes(known, mean, lifts, strength, seed).transform(held_out).join(lifts, "movie", "left")
        miss = F.col("rating") - F.lit(mean)
        left = miss - F.coalesce("lift", F.lit(0.0)) - F.nanvl(F.col("prediction").cast("double"), F.lit(0.0))
        found.append((strength, *guessed.agg(F.sqrt(F.avg(left * left)), F.sqrt(F.avg(miss * miss))).first()))
    return found


def recommend(pairs: DataFrame, ratings: DataFrame, strength: float, k: int = 10, seed: int = 0) -> DataFrame:
    """``(customerid, pos, movieid, predicted)``: each customer's ``k`` movies with the highest predicted rating.

    Movies with any row of the customer in ``ratings``, valid or not, are left out. Ties go to the smaller id.
    """
    mean, lifts = _movie_offsets(pairs)
    model = _tastes(pairs, mean, lifts, strength, seed)
    rated = (ratings.where("movie_id IS NOT NULL").groupBy(F.col("user_id").alias("customerid"))
             .agg(F.collect_set("movie_id").alias("rated")))
    customers = (pairs.select("customer", "customerid").distinct()
                 .join(model.userFactors.withColumnRenamed("id", "customer"), "customer")
                 .join(rated, "customerid")
                 .select("customerid", "features", _length("features").alias("taste"), "rated",
                         F.array_repeat(F.lit(0).cast("bigint"), k).alias("movies"),
                         F.array_repeat(F.lit(-np.inf), k).alias("predicted")).checkpoint())
    usual = customers.agg(F.avg("taste")).first()[0]
    # Movies that can be rated highest come first, so that few customers need the later passes.
    catalogue = (pairs.select("movie", "movieid").distinct().join(lifts, "movie")
                 .join(model.itemFactors.withColumnRenamed("id", "movie"), "movie")
                 .select("movieid", "lift", "features", _length("features").alias("taste"))
                 .withColumn("behind", -F.col("lift") - F.col("taste") * F.lit(usual)))
    catalogue = (number_rows(catalogue, ["behind", "movieid"], "place", start=0)
                 .withColumn("pass", F.floor(F.col("place") / MOVIES_PER_PASS)).checkpoint())
    passes = catalogue.groupBy("pass").agg(F.max("lift"), F.max("taste")).orderBy("pass").collect()
    best = None
    for at, (number, *_) in enumerate(passes):
        rows = catalogue.where(F.col("pass") == number).select("movieid", "lift", "features").toArrow()
        customers = customers.mapInArrow(_best_of(rows, mean, k), customers.schema).checkpoint()
        later = passes[at + 1:]
        # No later movie is rated higher than this.
        most = F.lit(mean + max((p[1] for p in later), default=-np.inf)) + F.col("taste") * F.lit(
            max((p[2] for p in later), default=0.0))
        unsure = F.element_at("predicted", k) <= most + F.lit(_ROUNDING) if later else F.lit(False)
        done = customers.where(~unsure).select("customerid", "movies", "predicted")
        best = done if best is None else best.union(done)
        customers = customers.where(unsure)
        if later and customers.isEmpty():
            break
    return (best.select("customerid", F.posexplode(F.arrays_zip("movies", "predicted")).alias("at", "movie"))
            .where(F.col("movie.predicted") > F.lit(-np.inf))
            .select("customerid", (F.col("at") + 1).alias("pos"), F.col("movie.movies").alias("movieid"), "movie.predicted"))


def _length(features: str) -> Column:
    return F.sqrt(F.aggregate(features, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _matrix(lists: pa.Array | pa.ChunkedArray, width: int = FACTORS) -> np.ndarray:
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _alike(vectors: np.ndarray, size: int) -> np.ndarray:
    """An order of the vectors in which every ``size`` of them are near each other."""
    ready, parts = [], [np.arange(len(vectors))]
    while parts:
        part = parts.pop()
        if len(part) <= size:
            ready.append(part)
            continue
        half = -(-len(part) // size) // 2 * size
        widest = np.ptp(vectors[part], axis=0).argmax()
        part = part[np.argpartition(vectors[part, widest], half)]
        parts += [part[half:], part[:half]]
    return np.concatenate(ready)


def _best_of(rows: pa.Table, mean: float, k: int):
    """Updates each customer's ``k`` best movies with those among ``rows``, some customers at a time.

    A block of similar movies is scored only for customers whose k-th best so far is no higher than any
    rating that the block's movies could get.
    """
    ids, lift = rows["movieid"].to_numpy(), rows["lift"].to_numpy()
    factors = _matrix(rows["features"]).astype(np.float64)
    order = _alike(np.column_stack([lift, factors]), MOVIES_PER_BLOCK)
    fill = -len(order) % MOVIES_PER_BLOCK
    ids = ids[order]
    by_id = np.argsort(ids)
    sorted_ids = ids[by_id]
    ids = np.pad(ids, (0, fill)).reshape(-1, MOVIES_PER_BLOCK)
    base = np.pad(lift[order] + mean, (0, fill), constant_values=-np.inf).reshape(ids.shape)
    factors = np.pad(factors[order], ((0, fill), (0, 0)), mode="edge").reshape(*ids.shape, FACTORS)
    top, low, high = base.max(axis=1), factors.min(axis=1), factors.max(axis=1)

    def update(tastes, rated, movies, predicted):
        reach = high @ np.maximum(tastes, 0).T + low @ np.minimum(tastes, 0).T + top[:, None] + _ROUNDING
        owner, seen = np.repeat(np.arange(len(tastes)), rated.value_lengths().to_numpy()), rated.flatten().to_numpy()
        found = np.minimum(np.searchsorted(sorted_ids, seen), len(sorted_ids) - 1)
        known = sorted_ids[found] == seen
        owner, (block_of, place_of) = owner[known], np.divmod(by_id[found[known]], MOVIES_PER_BLOCK)
        # The k highest ratings so far, the lowest of them first, and all movies that were among them.
        highest = predicted[:, ::-1].copy()
        likely = [(np.repeat(np.arange(len(tastes)), k), movies.ravel().copy(), predicted.ravel().copy())]
        for block in np.argsort(-reach.mean(axis=1)):
            left = np.flatnonzero(reach[block] >= highest[:, 0])
            if not len(left):
                continue
            scores = tastes[left] @ factors[block].T + base[block]
            hidden = np.flatnonzero(block_of == block)
            hidden = hidden[np.isin(owner[hidden], left)]
            scores[np.searchsorted(left, owner[hidden]), place_of[hidden]] = -np.inf
            better = scores.max(axis=1) >= highest[left, 0]
            left, scores = left[better], scores[better]
            highest[left] = np.partition(np.hstack([highest[left], scores]), -k, axis=1)[:, -k:]
            row, place = np.nonzero(scores >= highest[left, :1])
            likely.append((left[row], ids[block][place], scores[row, place]))
        row, names, scores = map(np.concatenate, zip(*likely))
        kept = (scores >= highest[row, 0]) & (scores > -np.inf)
        row, names, scores = row[kept], names[kept], scores[kept]
        order = np.lexsort((names, -scores, row))
        row, names, scores = row[order], names[order], scores[order]
        pos = np.arange(len(row)) - np.searchsorted(row, row)
        row, names, scores, pos = (c[pos < k] for c in (row, names, scores, pos))
        predicted[:] = -np.inf
        movies[row, pos], predicted[row, pos] = names, scores

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _CUSTOMERS_AT_ONCE):
                some = batch.slice(at, _CUSTOMERS_AT_ONCE)
                movies, predicted = (_matrix(some[c], k).copy() for c in ("movies", "predicted"))
                update(_matrix(some["features"]).astype(np.float64), some["rated"], movies, predicted)
                ends = np.arange(0, movies.size + 1, k, dtype=np.int32)
                yield pa.record_batch([*(some[c] for c in ("customerid", "features", "taste", "rated")),
                                       *(pa.ListArray.from_arrays(ends, c.ravel()) for c in (movies, predicted))],
                                      names=some.schema.names)
    return run
