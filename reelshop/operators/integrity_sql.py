"""Plain SQL statements of what some integrity checks return, over views named after the tables."""

AMOUNT_MISMATCHES_SQL = """
WITH s AS (SELECT orderid, CAST(SUM(price * quantity) AS DECIMAL(18,6)) AS lines_amount
           FROM orderdetail WHERE price IS NOT NULL GROUP BY orderid)
SELECT o.orderid, o.netamount, s.lines_amount, CAST(o.netamount - s.lines_amount AS DECIMAL(18,6)) AS difference
FROM shoporders o LEFT JOIN s ON s.orderid = o.orderid
WHERE o.netamount IS NOT NULL AND (s.lines_amount IS NULL OR s.lines_amount <> o.netamount)
"""

STATUS_VARIANTS_SQL = """
SELECT status, CAST(COUNT(*) AS BIGINT) AS n FROM shoporders
WHERE status IS NOT NULL AND status NOT IN ('Paid', 'Processed', 'Shipped')
GROUP BY status
"""
