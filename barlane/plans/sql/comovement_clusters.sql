WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS near, unnest([symbol_b, symbol_a]) AS far
    FROM correlated_peers
    WHERE correlation >= 0.5
), reach AS (
    SELECT symbol, symbol AS reached FROM listed_symbols
    UNION
    SELECT symbol, far FROM reach JOIN links ON near = reached
)
SELECT symbol, min(reached) AS cluster, count(*) AS cluster_size FROM reach GROUP BY symbol
