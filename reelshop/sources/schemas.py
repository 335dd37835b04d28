"""Declared schemas of the twelve shop tables as the jobs receive them."""

from __future__ import annotations

from pyspark.sql.types import StructType

# DDL of each raw shop file, in column order.
SHOP_TABLE_DDL = {
    "movies": "movieid bigint, movietitle string, year string",
    "moviegenres": "movieid bigint, genre string",
    "moviecountries": "movieid bigint, country string",
    "credits": "movieid bigint, personid bigint, personname string, role string, "
               "billing int, charactername string",
    "products": "prod_id bigint, movieid bigint, price decimal(18,6), description string, "
                "stock bigint, sales bigint",
    "customers": "customerid bigint, firstname string, lastname string, email string, "
                 "phone string, state string, country string, password string, "
                 "balance decimal(18,3), loyalty bigint, promo decimal(5,2)",
    "shoporders": "orderid bigint, customerid bigint, orderdate date, status string, "
                  "tax decimal(5,2), netamount decimal(18,6), totalamount decimal(18,6)",
    "orderdetail": "orderid bigint, prod_id bigint, price decimal(18,6), quantity int",
    "ratings": "user_id bigint, movie_id bigint, rating decimal(3,2)",
    "changelog": "seq bigint, ts timestamp, source string, op string, before string, after string",
    "visits": "seq bigint, ts timestamp, email string",
    "userrequests": "seq bigint, ts timestamp, username string, method string, body string",
}

SHOP_TABLES = tuple(SHOP_TABLE_DDL)


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(SHOP_TABLE_DDL[table])


# Row images carried by the change feed, per source table.
CHANGE_IMAGE_DDL = {
    "orderdetail": "orderid bigint, prod_id bigint, price decimal(18,6), quantity int",
    "ratings": "user_id bigint, movie_id bigint, rating decimal(3,2)",
    "orders": "orderid bigint, status string",
    "customers": "customerid bigint, promo decimal(5,2)",
}

# Key fields of each image; a usable image has all of them as JSON integers.
CHANGE_KEY_FIELDS = {
    "orderdetail": ("orderid", "prod_id"),
    "ratings": ("user_id", "movie_id"),
    "orders": ("orderid",),
    "customers": ("customerid",),
}
