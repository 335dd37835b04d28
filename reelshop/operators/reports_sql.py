"""Plain SQL statements of what some reports return, for checking them in another engine.

Each statement reads the shop tables as views named after the tables.
"""

TOP_SALES_PER_YEAR_SQL = """
WITH units AS (
  SELECT CAST(EXTRACT(year FROM o.orderdate) AS INTEGER) AS year, p.movieid, SUM(od.quantity) AS sales
  FROM orderdetail od JOIN shoporders o ON od.orderid = o.orderid
  JOIN products p ON od.prod_id = p.prod_id
  WHERE EXTRACT(year FROM o.orderdate) BETWEEN 2016 AND 2023
  GROUP BY 1, 2),
best AS (SELECT year, MAX(sales) AS sales FROM units GROUP BY year)
SELECT u.year, u.movieid, substr(m.movietitle, 1, 100) AS film, CAST(u.sales AS BIGINT) AS sales
FROM units u JOIN best b ON u.year = b.year AND u.sales = b.sales
JOIN movies m ON m.movieid = u.movieid
"""

MOVIE_UNITS_CTE = """
units AS (
  SELECT p.movieid, SUM(od.quantity) AS sales
  FROM orderdetail od JOIN shoporders o ON od.orderid = o.orderid
  JOIN products p ON od.prod_id = p.prod_id GROUP BY 1),
cands AS (SELECT * FROM movies WHERE movieid IN (SELECT movieid FROM moviecountries WHERE country = 'USA'))
"""

TOP_TITLES_BY_COUNTRY_SQL = "WITH " + MOVIE_UNITS_CTE + """,
t AS (SELECT c.movietitle, SUM(u.sales) AS sales FROM cands c JOIN units u ON c.movieid = u.movieid
      GROUP BY c.movietitle)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sales DESC, movietitle) AS INTEGER) AS pos,
       substr(movietitle, 1, 100) AS movietitle, CAST(sales AS BIGINT) AS sales
FROM t ORDER BY sales DESC, t.movietitle LIMIT 20
"""

TOP_MOVIES_BY_COUNTRY_SQL = "WITH " + MOVIE_UNITS_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY u.sales DESC, c.movieid) AS INTEGER) AS pos,
       c.movieid, c.movietitle, CAST(u.sales AS BIGINT) AS sales
FROM cands c JOIN units u ON c.movieid = u.movieid
ORDER BY u.sales DESC, c.movieid LIMIT 20
"""

DISTINCT_STATES_SQL = """
SELECT CAST(COUNT(DISTINCT state) AS BIGINT) AS n FROM customers c
WHERE country = 'Peru' AND EXISTS (SELECT 1 FROM shoporders o WHERE o.customerid = c.customerid
  AND o.orderdate >= DATE '2017-01-01' AND o.orderdate < DATE '2018-01-01')
"""

COUNT_BY_STATUS_SQL = """
SELECT w.status, CAST(COUNT(o.orderid) AS BIGINT) AS n
FROM (VALUES (NULL), ('Shipped'), ('Paid'), ('Processed')) AS w(status)
LEFT JOIN shoporders o ON o.status IS NOT DISTINCT FROM w.status
GROUP BY w.status
"""

TOP_ACTORS_BY_GENRE_SQL = """
WITH gm AS (
  SELECT movieid, movietitle,
         CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN CAST(year AS INTEGER) END AS year
  FROM movies WHERE movieid IN (SELECT movieid FROM moviegenres WHERE genre = 'Drama')),
af AS (SELECT DISTINCT personname AS actor, movieid FROM credits
       WHERE role = 'actor' AND personname IS NOT NULL),
d AS (SELECT movieid, personid, MIN(personname) AS director FROM credits
      WHERE role = 'director' GROUP BY movieid, personid),
p AS (SELECT af.actor, gm.movieid, gm.movietitle, gm.year, d.director
      FROM af JOIN gm ON af.movieid = gm.movieid JOIN d ON d.movieid = gm.movieid),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY actor
        ORDER BY year IS NULL, year, movietitle, director NULLS FIRST) AS rn,
        COUNT(*) OVER (PARTITION BY actor) AS num FROM p)
SELECT actor, CAST(num AS BIGINT) AS num, year AS debut, movietitle AS film, director
FROM r WHERE rn = 1 AND num > 4
"""

MOVIE_RATING_STATS_SQL = """
SELECT m.movieid,
       COALESCE(SUM(CAST(r.rating AS DOUBLE)) / COUNT(r.rating), 0.0) AS ratingmean,
       CAST(COUNT(r.rating) AS BIGINT) AS ratingcount
FROM movies m LEFT JOIN ratings r ON r.movie_id = m.movieid
GROUP BY m.movieid
"""

MOVIES_BOUGHT_TOGETHER_SQL = """
WITH bought AS (
  SELECT DISTINCT od.orderid, p.movieid
  FROM orderdetail od JOIN products p ON od.prod_id = p.prod_id
  WHERE od.quantity > 0 AND od.orderid IN (SELECT orderid FROM shoporders)
    AND p.movieid IN (SELECT movieid FROM movies)),
pairs AS (
  SELECT x.movieid, y.movieid AS related_movieid, COUNT(*) AS together
  FROM bought x JOIN bought y ON x.orderid = y.orderid AND x.movieid <> y.movieid
  GROUP BY x.movieid, y.movieid),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY movieid ORDER BY together DESC, related_movieid) AS pos FROM pairs)
SELECT r.movieid, CAST(r.pos AS INTEGER) AS pos, r.related_movieid, m.movietitle AS title,
       CAST(r.together AS BIGINT) AS together
FROM ranked r JOIN movies m ON m.movieid = r.related_movieid
WHERE r.pos <= 10
"""

MOVIE_CREDITS_BY_COUNTRY_SQL = """
WITH units AS (
  SELECT p.movieid, SUM(od.quantity) AS sales
  FROM orderdetail od JOIN shoporders o ON od.orderid = o.orderid
  JOIN products p ON od.prod_id = p.prod_id
  GROUP BY p.movieid),
ranked AS (
  SELECT c.country, m.movieid, m.movietitle,
         ROW_NUMBER() OVER (PARTITION BY c.country ORDER BY u.sales DESC, m.movieid) AS pos
  FROM (SELECT DISTINCT country, movieid FROM moviecountries WHERE country IS NOT NULL) c
  JOIN movies m ON m.movieid = c.movieid JOIN units u ON u.movieid = m.movieid),
people AS (SELECT DISTINCT movieid, role, personid, personname FROM credits)
SELECT r.country, CAST(r.pos AS INTEGER) AS pos, r.movieid, r.movietitle, a.personid AS actorid,
       a.personname AS actorname, d.personid AS directorid, d.personname AS directorname
FROM ranked r
LEFT JOIN people a ON a.movieid = r.movieid AND a.role = 'actor'
LEFT JOIN people d ON d.movieid = r.movieid AND d.role = 'director'
"""

SALES_BY_COUNTRY_GENRE_YEAR_SQL = """
WITH sale AS (
  SELECT ROW_NUMBER() OVER () AS id, p.movieid, CAST(YEAR(o.orderdate) AS INTEGER) AS year, od.quantity AS units,
         COALESCE(od.price * od.quantity, 0) AS revenue
  FROM orderdetail od JOIN shoporders o ON o.orderid = od.orderid JOIN products p ON p.prod_id = od.prod_id
  WHERE p.movieid IN (SELECT movieid FROM movies)),
placed AS (
  SELECT s.*, c.country, g.genre
  FROM sale s LEFT JOIN moviecountries c ON c.movieid = s.movieid LEFT JOIN moviegenres g ON g.movieid = s.movieid),
flag AS (SELECT * FROM (VALUES (TRUE), (FALSE)) f(v)),
counted AS (
  SELECT DISTINCT id, units, revenue, CASE WHEN NOT a.v THEN country END AS country,
         CASE WHEN NOT b.v THEN genre END AS genre, CASE WHEN NOT c.v THEN year END AS year,
         a.v AS all_countries, b.v AS all_genres, c.v AS all_years
  FROM placed, flag a, flag b, flag c)
SELECT country, genre, year, all_countries, all_genres, all_years, CAST(SUM(units) AS BIGINT) AS units,
       SUM(revenue) AS revenue
FROM counted GROUP BY ALL
"""
