"""The order-book sequence steps as plain SQL over a view named ``l3_events``."""

NORMALIZED_L3_EVENTS_SQL = """
SELECT book, seq_num,
       CASE WHEN COALESCE(add_order_id, '') <> '' THEN 'ADD'
            WHEN COALESCE(update_order_id, '') <> '' THEN 'UPDATE'
            WHEN COALESCE(delete_order_id, '') <> '' THEN 'DELETE' ELSE 'TRADE' END AS op,
       COALESCE(add_order_id, '') || COALESCE(update_order_id, '') || COALESCE(delete_order_id, '')
         || COALESCE(trade_order_id, '') AS order_id,
       COALESCE(add_side, '') || COALESCE(update_side, '') || COALESCE(delete_side, '')
         || COALESCE(trade_side, '') AS side,
       CAST(substr(time, 1, 19) AS TIMESTAMP)
         + to_microseconds(CAST(rpad(regexp_extract(time, '\\.([0-9]+)', 1), 6, '0') AS BIGINT)) AS time,
       COALESCE(add_price, 0) + COALESCE(update_price, 0) + COALESCE(trade_price, 0) AS price,
       CAST(COALESCE(add_qty, 0) + COALESCE(update_qty, 0) + COALESCE(trade_qty, 0) AS BIGINT) AS qty
FROM l3_events
"""

_BOUNDS = """
WITH s AS (SELECT DISTINCT book, seq_num FROM l3_events),
g AS (SELECT a.book, MIN(a.seq_num + 1) AS first_missing
      FROM s a LEFT JOIN s b ON b.book = a.book AND b.seq_num = a.seq_num + 1
      WHERE b.seq_num IS NULL GROUP BY a.book)
"""

SEQUENCE_AUDIT_SQL = _BOUNDS + """,
st AS (SELECT book, COUNT(*) AS rows, MIN(seq_num) AS first_seq, MAX(seq_num) AS last_seq
       FROM l3_events GROUP BY book),
d AS (SELECT book, COUNT(*) AS distinct_seqs FROM s GROUP BY book),
a AS (SELECT s.book, COUNT(*) AS applied_events FROM s JOIN g ON g.book = s.book
      WHERE s.seq_num < g.first_missing GROUP BY s.book)
SELECT st.book, st.rows, st.first_seq, st.last_seq, d.distinct_seqs,
       st.rows - d.distinct_seqs AS repeated_rows,
       CASE WHEN g.first_missing < st.last_seq THEN g.first_missing END AS first_missing_seq,
       a.applied_events
FROM st JOIN d ON d.book = st.book JOIN g ON g.book = st.book JOIN a ON a.book = st.book
"""

RESEQUENCED_L3_EVENTS_SQL = _BOUNDS + """,
n AS (""" + NORMALIZED_L3_EVENTS_SQL + """),
u AS (SELECT DISTINCT * FROM n)
SELECT u.* FROM u JOIN g ON g.book = u.book WHERE u.seq_num < g.first_missing
"""
