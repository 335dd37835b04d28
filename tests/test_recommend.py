from reelshop.operators import recommend as R
from reelshop.plans import people
from tests.conftest import sf_dir


def test_recommendations_leave_out_rated_movies_and_beat_the_mean(spark, out_dir):
    rows = people.recommend_movies(spark, sf_dir(), out_dir=out_dir).collect()
    ratings = spark.read.parquet(f"{sf_dir()}/ratings.parquet").collect()
    movies = {r.movieid for r in spark.read.parquet(f"{sf_dir()}/movies.parquet").collect()}
    customers = {r.customerid for r in spark.read.parquet(f"{sf_dir()}/customers.parquet").collect()}
    learned = [r for r in ratings if r.rating is not None and 1 <= r.rating <= 5
               and r.movie_id in movies and r.user_id in customers]
    assert {r.customerid for r in rows} == {r.user_id for r in learned}
    assert not {(r.customerid, r.movieid) for r in rows} & {(r.user_id, r.movie_id) for r in ratings}
    assert {r.movieid for r in rows} <= {r.movie_id for r in learned}
    lists = {}
    for r in sorted(rows, key=lambda r: (r.customerid, r.pos)):
        lists.setdefault(r.customerid, []).append((r.pos, -r.predicted, r.movieid))
    for found in lists.values():
        assert [pos for pos, *_ in found] == list(range(1, 11))
        assert [f[1:] for f in found] == sorted(f[1:] for f in found)
    errors = spark.read.parquet(f"{out_dir}/errors").collect()
    assert min(e.error for e in errors) <= 1.05 * errors[0].plain_error


def test_recommendations_follow_each_customers_own_taste(spark, monkeypatch):
    # Made-up ratings: even customers love even movies and dislike odd ones; odd customers the reverse.
    rows = [(u, m, 5.0 if u % 2 == m % 2 else 1.0) for u in range(60) for m in range(80) if (u * 7 + m * 3) % 5 < 2]
    ratings = spark.createDataFrame([*rows, (0, 2, None), (7, 999, 5.0)], "user_id bigint, movie_id bigint, rating double")
    movies = spark.createDataFrame([(m,) for m in range(80)], "movieid bigint")
    customers = spark.createDataFrame([(u,) for u in range(60)], "customerid bigint")
    pairs = R.rating_pairs(ratings, movies, customers)
    errors = R.held_out_errors(pairs, 0)
    strength = min(errors, key=lambda e: e[1])[0]
    found = R.recommend(pairs, ratings, strength).collect()
    assert len(found) == 600 and (0, 2) not in {(r.customerid, r.movieid) for r in found}
    assert sum(r.customerid % 2 == r.movieid % 2 for r in found) >= 540
    monkeypatch.setattr(R, "MOVIES_PER_PASS", 30)
    again = R.recommend(pairs, ratings, strength).collect()
    assert {(r.customerid, r.pos): round(r.predicted, 4) for r in again} == {
        (r.customerid, r.pos): round(r.predicted, 4) for r in found}


def test_movies_that_cannot_be_among_the_best_are_not_scored(spark, monkeypatch):
    # Made-up ratings: the first twenty movies are loved by all, the others disliked by all.
    pairs = spark.createDataFrame([(u, m, 5.0 if m < 20 else 1.0, u, m) for u in range(40) for m in range(u % 2, 120, 2)],
                                  "customerid bigint, movieid bigint, rating double, customer int, movie int")
    ratings = pairs.where("movieid >= 20").selectExpr("customerid AS user_id", "movieid AS movie_id", "rating")
    passes, best_of = [], R._best_of
    monkeypatch.setattr(R, "_best_of", lambda *options: passes.append(1) or best_of(*options))
    monkeypatch.setattr(R, "MOVIES_PER_PASS", 30)
    found = R.recommend(pairs, ratings, 1.0).collect()
    assert len(found) == 400 and all(r.movieid < 20 for r in found)
    assert len(passes) == 1
