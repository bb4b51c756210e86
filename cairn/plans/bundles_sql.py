"""Expected-result SQL for bundle counts, for DuckDB over the tables as views."""

BUNDLE_ROW_COUNTS_SQL = """
    SELECT 'weather_obs' AS table_name, count(*) AS rows FROM weather_obs
    UNION ALL SELECT 'carriers', count(*) FROM carriers
    UNION ALL SELECT 'flights', count(*) FROM flights
    UNION ALL SELECT 'hits', count(*) FROM hits
    UNION ALL SELECT 'ledger_txs', count(*) FROM ledger_txs"""

BUNDLE_PARTITION_KEYS_SQL = """
    SELECT 'weather_obs' AS table_name, strftime(weather_date, '%Y%m') AS partition_key, count(*) AS rows
    FROM weather_obs GROUP BY 2
    UNION ALL SELECT 'carriers', 'all', count(*) FROM carriers
    UNION ALL SELECT 'flights', strftime(FlightDate, '%Y%m'), count(*) FROM flights GROUP BY 2
    UNION ALL SELECT 'hits', strftime(date, '%Y%m'), count(*) FROM hits GROUP BY 2"""

# The stored table derives its calendar columns from FlightDate.
FLIGHTS_PARQUET_LOAD_SQL = """
    SELECT CAST(year(FlightDate) AS INT) AS Year, CAST(quarter(FlightDate) AS INT) AS Quarter,
           CAST(month(FlightDate) AS INT) AS Month, CAST(day(FlightDate) AS INT) AS DayofMonth,
           CAST(isodow(FlightDate) AS INT) AS DayOfWeek,
           * EXCLUDE (Year, Quarter, Month, DayofMonth, DayOfWeek)
    FROM flights"""
