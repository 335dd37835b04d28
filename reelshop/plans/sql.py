"""The reports as SQL table functions, for callers who work in Spark SQL.

``register_shop_sql(spark, data_dir)`` registers the shop tables as temporary views
and the reports as temporary table functions, so that for example
``SELECT * FROM top_sales_per_year(2016, 2023)`` returns what the DataFrame job
``plans.reports.top_sales_per_year`` returns.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelshop.sources.schemas import SHOP_TABLES
from reelshop.sources.tables import read_table

_UNITS = """
    SELECT p.movieid, CAST(year(o.orderdate) AS INT) AS year, od.quantity
    FROM orderdetail od JOIN shoporders o ON od.orderid = o.orderid
    JOIN products p ON od.prod_id = p.prod_id"""

# Function parameters resolve in FROM-clause subqueries, so filters by a parameter are
# written as semi-joins against derived tables rather than IN (subquery).
_COUNTRY_MOVIES = """
    SELECT m.movieid, m.movietitle FROM movies m
    LEFT SEMI JOIN (SELECT movieid FROM moviecountries WHERE country = {param}) mc ON mc.movieid = m.movieid"""

SHOP_SQL_FUNCTIONS = {
    "top_sales_per_year": f"""
CREATE OR REPLACE TEMPORARY FUNCTION top_sales_per_year(year1 INT DEFAULT 2016, year2 INT DEFAULT 2023)
RETURNS TABLE (year INT, movieid BIGINT, film STRING, sales BIGINT)
RETURN
  WITH units AS (
    SELECT year, movieid, CAST(SUM(quantity) AS BIGINT) AS sales FROM ({_UNITS}
      WHERE o.orderdate >= make_date(year1, 1, 1) AND o.orderdate < make_date(year2 + 1, 1, 1))
    GROUP BY year, movieid),
  best AS (SELECT *, MAX(sales) OVER (PARTITION BY year) AS top FROM units)
  SELECT b.year, b.movieid, substring(m.movietitle, 1, 100) AS film, b.sales
  FROM best b JOIN movies m ON m.movieid = b.movieid WHERE b.sales = b.top""",
    "top_titles_by_country": f"""
CREATE OR REPLACE TEMPORARY FUNCTION top_titles_by_country(country_name STRING DEFAULT 'USA', k INT DEFAULT 20)
RETURNS TABLE (pos INT, movietitle STRING, sales BIGINT)
RETURN
  WITH c AS ({_COUNTRY_MOVIES.format(param="country_name")}),
  t AS (SELECT c.movietitle, CAST(SUM(u.quantity) AS BIGINT) AS sales
        FROM c JOIN ({_UNITS}) u ON u.movieid = c.movieid GROUP BY c.movietitle),
  r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY sales DESC, movietitle) AS INT) AS pos, * FROM t)
  SELECT pos, substring(movietitle, 1, 100), sales FROM r WHERE pos <= k""",
    "top_movies_by_country": f"""
CREATE OR REPLACE TEMPORARY FUNCTION top_movies_by_country(country_name STRING DEFAULT 'USA', k INT DEFAULT 20)
RETURNS TABLE (pos INT, movieid BIGINT, movietitle STRING, sales BIGINT)
RETURN
  WITH c AS ({_COUNTRY_MOVIES.format(param="country_name")}),
  t AS (SELECT c.movieid, c.movietitle, CAST(SUM(u.quantity) AS BIGINT) AS sales
        FROM c JOIN ({_UNITS}) u ON u.movieid = c.movieid GROUP BY c.movieid, c.movietitle),
  r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY sales DESC, movieid) AS INT) AS pos, * FROM t)
  SELECT pos, movieid, movietitle, sales FROM r WHERE pos <= k""",
    "distinct_states": """
CREATE OR REPLACE TEMPORARY FUNCTION distinct_states(order_year INT DEFAULT 2017, country_name STRING DEFAULT 'Peru')
RETURNS TABLE (n BIGINT)
RETURN
  SELECT CAST(COUNT(DISTINCT c.state) AS BIGINT)
  FROM (SELECT customerid, state FROM customers WHERE country = country_name) c
  LEFT SEMI JOIN (SELECT customerid FROM shoporders
                  WHERE orderdate >= make_date(order_year, 1, 1)
                    AND orderdate < make_date(order_year + 1, 1, 1)) o ON o.customerid = c.customerid""",
    "top_actors_by_genre": """
CREATE OR REPLACE TEMPORARY FUNCTION top_actors_by_genre(genre_name STRING DEFAULT 'Drama', more_than INT DEFAULT 4)
RETURNS TABLE (actor STRING, num BIGINT, debut INT, film STRING, director STRING)
RETURN
  WITH gm AS (
    SELECT m.movieid, m.movietitle, CASE WHEN m.year RLIKE '^[0-9]{4}\\\\z' THEN CAST(m.year AS INT) END AS year
    FROM movies m LEFT SEMI JOIN (SELECT movieid FROM moviegenres WHERE genre = genre_name) g
      ON g.movieid = m.movieid),
  af AS (SELECT DISTINCT personname AS actor, movieid FROM credits
         WHERE role = 'actor' AND personname IS NOT NULL),
  d AS (SELECT movieid, personid, MIN(personname) AS director FROM credits
        WHERE role = 'director' GROUP BY movieid, personid),
  p AS (SELECT af.actor, gm.year, gm.movietitle, d.director
        FROM af JOIN gm ON af.movieid = gm.movieid JOIN d ON d.movieid = gm.movieid),
  a AS (SELECT actor, COUNT(*) AS num,
               MIN(named_struct('no_year', year IS NULL, 'year', year, 'title', movietitle,
                                'director', director)) AS first
        FROM p GROUP BY actor)
  SELECT actor, CAST(num AS BIGINT), first.year, first.title, first.director FROM a WHERE num > more_than""",
    "count_by_status": """
CREATE OR REPLACE TEMPORARY FUNCTION count_by_status()
RETURNS TABLE (status STRING, n BIGINT)
RETURN
  SELECT w.status, CAST(COUNT(o.orderid) AS BIGINT)
  FROM VALUES (CAST(NULL AS STRING)), ('Shipped'), ('Paid'), ('Processed') AS w(status)
  LEFT JOIN shoporders o ON o.status <=> w.status
  GROUP BY w.status""",
    "movies_by_country": """
CREATE OR REPLACE TEMPORARY FUNCTION movies_by_country(country_name STRING DEFAULT 'France')
RETURNS TABLE (movieid BIGINT, title STRING, year INT)
RETURN
  SELECT m.movieid, m.movietitle, CASE WHEN m.year RLIKE '^[0-9]{4}\\\\z' THEN CAST(m.year AS INT) END
  FROM movies m
  LEFT SEMI JOIN (SELECT movieid FROM moviecountries WHERE country = country_name) mc ON mc.movieid = m.movieid""",
}


def register_shop_sql(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the shop tables as temporary views and the reports as SQL table functions."""
    for table in SHOP_TABLES:
        read_table(spark, data_dir, table).createOrReplaceTempView(table)
    for statement in SHOP_SQL_FUNCTIONS.values():
        spark.sql(statement)
    return sorted(SHOP_SQL_FUNCTIONS)
