SELECT * FROM resolved_renames
