import pytest

from reelshop.plans import catalogue, reports
from reelshop.plans.sql import register_shop_sql
from tests.conftest import assert_same_rows, sf_dir

CASES = [
    ("SELECT * FROM top_sales_per_year(2016, 2023)", lambda s, d: reports.top_sales_per_year(s, d, 2016, 2023)),
    ("SELECT * FROM top_sales_per_year()", lambda s, d: reports.top_sales_per_year(s, d)),
    ("SELECT * FROM top_titles_by_country('USA', 20)", lambda s, d: reports.top_titles_by_country(s, d)),
    ("SELECT * FROM top_movies_by_country('France', 5)", lambda s, d: reports.top_movies_by_country(s, d, "France", 5)),
    ("SELECT * FROM distinct_states(2017, 'Peru')", lambda s, d: reports.distinct_states(s, d)),
    ("SELECT * FROM movies_by_country('France')", lambda s, d: catalogue.movies_by_country(s, d)),
    ("SELECT * FROM top_actors_by_genre('Drama', 4)", lambda s, d: reports.top_actors_by_genre(s, d)),
    ("SELECT * FROM count_by_status()", lambda s, d: reports.count_by_status(s, d)),
]


@pytest.mark.parametrize("sql, job", CASES, ids=[c[0] for c in CASES])
def test_sql_functions_equal_jobs(spark, sql, job):
    register_shop_sql(spark, sf_dir())
    assert_same_rows(spark.sql(sql).collect(), job(spark, sf_dir()).collect())
