SELECT * FROM correlated_peers
