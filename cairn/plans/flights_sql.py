"""Reference SQL for the flights queries, in the portable dialect DuckDB and Spark share.

Tests run each statement over the same tables, registered as views, and compare
the result with the DataFrame query of the same name.
"""

FLIGHTS_SQL = {
    "flights_avg_monthly": """
        SELECT CAST(avg(c) AS DOUBLE) AS avg_flights FROM (
          SELECT year(FlightDate) AS y, month(FlightDate) AS m, count(*) AS c
          FROM flights GROUP BY 1, 2) t""",
    "flights_by_weekday": """
        SELECT CAST(isodow(FlightDate) AS INT) AS DayOfWeek, count(*) AS c
        FROM flights GROUP BY 1""",
    "flights_delays_by_weekday": """
        SELECT CAST(isodow(FlightDate) AS INT) AS DayOfWeek, count(*) AS c FROM flights
        WHERE DepDelay > 10 AND year(FlightDate) BETWEEN 2000 AND 2008 GROUP BY 1""",
    "flights_delays_by_origin": """
        SELECT Origin, count(*) AS c FROM flights
        WHERE DepDelay > 10 AND year(FlightDate) BETWEEN 2000 AND 2008
        GROUP BY Origin ORDER BY c DESC, Origin LIMIT 10""",
    "flights_delays_by_carrier": """
        SELECT IATA_CODE_Reporting_Airline AS Carrier, count(*) AS c FROM flights
        WHERE DepDelay > 10 AND year(FlightDate) = 2007 GROUP BY 1""",
    "flights_delay_pct_join": """
        WITH scored AS (
          SELECT IATA_CODE_Reporting_Airline AS Carrier, coalesce(DepDelay > 10, false) AS late
          FROM flights WHERE FlightDate >= DATE '2000-01-01' AND FlightDate < DATE '2009-01-01')
        SELECT Carrier, count_if(late)::BIGINT AS c, count(*) AS c2, 100.0::DOUBLE * count_if(late) / count(*) AS c3
        FROM scored GROUP BY Carrier HAVING bool_or(late)""",
    "flights_delay_pct": """
        SELECT IATA_CODE_Reporting_Airline AS Carrier,
               CAST(avg(CASE WHEN DepDelay > 10 THEN 1 ELSE 0 END) * 100 AS DOUBLE) AS c3
        FROM flights GROUP BY 1""",
    "flights_yearly_delay_join": """
        WITH scored AS (
          SELECT date_part('year', FlightDate)::INT AS Year, coalesce(DepDelay > 10, false) AS late FROM flights)
        SELECT Year, 100.0::DOUBLE * count_if(late) / count(*) AS pct
        FROM scored GROUP BY Year HAVING bool_or(late)""",
    "flights_yearly_delay": """
        SELECT CAST(year(FlightDate) AS INT) AS Year,
               CAST(avg(CASE WHEN DepDelay > 10 THEN 1 ELSE 0 END) * 100 AS DOUBLE) AS pct
        FROM flights GROUP BY 1""",
    "flights_connected_cities": """
        SELECT DestCityName, count(DISTINCT OriginCityName) AS u FROM flights
        WHERE year(FlightDate) BETWEEN 2000 AND 2010
        GROUP BY DestCityName ORDER BY u DESC, DestCityName LIMIT 10""",
    "flights_by_year": """
        SELECT CAST(year(FlightDate) AS INT) AS Year, count(*) AS c1 FROM flights GROUP BY 1""",
    "flights_carrier_reliability": """
        SELECT CAST(min(year(FlightDate)) AS INT) AS min_year, CAST(max(year(FlightDate)) AS INT) AS max_year,
               IATA_CODE_Reporting_Airline AS Carrier, count(*) AS cnt,
               count(*) FILTER (WHERE ArrDelayMinutes > 30) AS flights_delayed,
               round_even(count(*) FILTER (WHERE ArrDelayMinutes > 30) / count(*), 2) AS rate
        FROM flights
        WHERE DayOfWeek NOT IN (6, 7) AND FlightDate < DATE '2010-01-01'
          AND OriginState NOT IN ('AK', 'HI', 'PR', 'VI') AND DestState NOT IN ('AK', 'HI', 'PR', 'VI')
        GROUP BY 3 HAVING count(*) > 100 AND max_year > 1990""",
    "flights_avg_monthly_delayed": """
        SELECT CAST(avg(c) AS DOUBLE) AS avg_delayed FROM (
          SELECT year(FlightDate), month(FlightDate), count(*) AS c FROM flights
          WHERE DepDel15 = 1 GROUP BY 1, 2) t""",
    "flights_top_routes": """
        SELECT OriginCityName, DestCityName, count(*) AS c FROM flights
        GROUP BY 1, 2 ORDER BY c DESC, OriginCityName, DestCityName LIMIT 10""",
    "flights_top_origins": """
        SELECT OriginCityName, count(*) AS c FROM flights
        GROUP BY 1 ORDER BY c DESC, OriginCityName LIMIT 10""",
    "flights_delay_causes": """
        WITH minutes AS (
          UNPIVOT (SELECT date_part('year', FlightDate)::INT AS Year, Reporting_Airline,
                          CarrierDelay AS carrier, WeatherDelay AS weather, NASDelay AS nas,
                          SecurityDelay AS security, LateAircraftDelay AS late_aircraft FROM flights)
          ON carrier, weather, nas, security, late_aircraft INTO NAME cause VALUE m)
        SELECT Year, Reporting_Airline, cause, any_value(c.name) AS name, count(*) AS flights,
               sum(m)::BIGINT AS minutes,
               100.0::DOUBLE * sum(m) / sum(sum(m)) OVER (PARTITION BY Year, Reporting_Airline) AS share
        FROM minutes LEFT JOIN carriers c ON c.code = Reporting_Airline WHERE m > 0
        GROUP BY Year, Reporting_Airline, cause""",
}
