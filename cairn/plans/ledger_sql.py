"""Reference SQL for the ledger queries whose results do not depend on hashed ids.

Written for DuckDB over the ledger_txs table registered as a view.
"""

LEDGER_WALLETS_BY_ADDRESS_SQL = """
    WITH tx AS (SELECT DISTINCT ON (hash) hash, inputs, outputs FROM ledger_txs),
    moves AS (
      SELECT coalesce(i.address, '') AS a, coalesce(i.value, 0) AS iv, 1 AS ic, 0.0 AS ov, 0 AS oc
      FROM (SELECT unnest(inputs) AS i FROM tx) x
      UNION ALL
      SELECT coalesce(o.address, ''), 0.0, 0, coalesce(o.value, 0), 1
      FROM (SELECT unnest(outputs) AS o FROM tx) y)
    SELECT [a] AS orig, sum(iv) AS input_value, sum(ic) AS input_count,
           sum(ov) AS output_value, sum(oc) AS output_count
    FROM moves GROUP BY a"""

LEDGER_TABLE_COUNTS_SQL = """
    WITH counts AS (
    WITH tx AS (SELECT DISTINCT ON (hash) hash, inputs, outputs FROM ledger_txs),
    addr AS (
      SELECT coalesce(i.address, '') AS a FROM (SELECT unnest(inputs) AS i FROM tx) x
      UNION SELECT coalesce(o.address, '') FROM (SELECT unnest(outputs) AS o FROM tx) y),
    scripts AS (
      SELECT coalesce(i.script_hex, '') AS s FROM (SELECT unnest(inputs) AS i FROM ledger_txs) x
      UNION SELECT coalesce(o.script_hex, '') FROM (SELECT unnest(outputs) AS o FROM ledger_txs) y)
    SELECT 'transactions' AS table_name, (SELECT count(*) FROM tx) AS rows
    UNION ALL SELECT 'wallets', (SELECT count(*) FROM addr)
    UNION ALL SELECT 'scripts', (SELECT count(*) FROM scripts))
    SELECT table_name, rows,
           CASE WHEN rows < 1000 THEN printf('%.2f', CAST(rows AS DOUBLE))
                WHEN rows < 1000000 THEN printf('%.2f thousand', rows / 1e3)
                WHEN rows < 1000000000 THEN printf('%.2f million', rows / 1e6)
                WHEN rows < 1000000000000 THEN printf('%.2f billion', rows / 1e9)
                ELSE printf('%.2f trillion', rows / 1e12) END AS readable
    FROM counts"""

LEDGER_UNSPENT_OUTPUTS_SQL = """
    WITH tx AS (SELECT DISTINCT ON (hash) hash, outputs, block_number FROM ledger_txs),
    coins AS (SELECT hash, unnest(outputs) AS o, generate_subscripts(outputs, 1) - 1 AS output_index, block_number
              FROM tx),
    used AS (SELECT unnest(inputs) AS i FROM ledger_txs)
    SELECT hash, output_index::BIGINT AS output_index, o.address, o.type, o.value, block_number FROM coins
    WHERE NOT EXISTS (SELECT 1 FROM used WHERE i.spent_transaction_hash = hash
                      AND i.spent_output_index = output_index)"""

LEDGER_ADDRESS_CLUSTERS_SQL = """
    WITH RECURSIVE spent AS (
      SELECT hash, unnest(list_distinct(list_transform(inputs, lambda i: i.address))) AS address FROM ledger_txs),
    named AS (SELECT DISTINCT hash, address FROM spent WHERE address <> ''),
    links AS (SELECT DISTINCT a.address AS a, b.address AS b FROM named a JOIN named b USING (hash)),
    reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
    every AS (SELECT unnest(list_concat(list_transform(coalesce(inputs, []), lambda i: i.address),
                                        list_transform(outputs, lambda o: o.address))) AS address FROM ledger_txs)
    SELECT e.address, coalesce(min(r.b), e.address) AS cluster, greatest(count(r.b), 1) AS cluster_size
    FROM (SELECT DISTINCT address FROM every WHERE address <> '') e LEFT JOIN reached r ON r.a = e.address
    GROUP BY e.address"""

LEDGER_FEE_RATES_SQL = """
    WITH tx AS (SELECT DISTINCT ON (hash) * FROM ledger_txs),
    paid AS (SELECT unnest([date[:7], 'all']) AS month, fee * 100000000 / virtual_size AS rate
             FROM tx WHERE NOT is_coinbase AND fee IS NOT NULL AND virtual_size > 0),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY rate) AS place,
                      count(*) OVER (PARTITION BY month) AS transactions FROM paid)
    SELECT month, percent, transactions, rate FROM ranked, (SELECT unnest([1, 10, 25, 50, 75, 90, 99]) AS percent)
    WHERE place = greatest((transactions * percent + 99) // 100, 1)"""
