"""``DataFrame -> DataFrame`` operators: joins, aggregates, sets, numbering,
statistics, page extraction and the link fold."""
