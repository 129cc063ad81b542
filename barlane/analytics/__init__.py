"""Reports on topics, bar table data quality and prices."""
