"""Table descriptions and readers for the four data families.

A :class:`TableSpec` names a table, its Spark schema, the expression its data is
partitioned by (or none), its sort key and the columns derived on read rather
than stored.  Readers always pass an explicit schema so that files written by
older producers (missing columns or nested fields) read as NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.session import ensure_utc


@dataclass(frozen=True)
class TableSpec:
    """Name, schema, partition expression, sort key and derived columns.

    ``columns`` is either Spark DDL text or a ``StructType``; DDL is resolved
    lazily because parsing it needs an active session.
    """

    name: str
    columns: str | T.StructType
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    derived: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        if isinstance(self.columns, T.StructType):
            return self.columns
        return T.StructType.fromDDL(self.columns)

    def partition_column(self) -> Column:
        """The partition key of a row as text; ``'all'`` when unpartitioned."""
        if self.partition_by is None:
            return F.lit("all")
        return F.expr(self.partition_by).cast("string")

    def stored_schema(self) -> T.StructType:
        return T.StructType([f for f in self.schema.fields if f.name not in self.derived])

    def to_json(self) -> dict:
        return {
            "name": self.name,
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "sort_by": list(self.sort_by),
            "derived": dict(self.derived),
        }

    @staticmethod
    def from_json(doc: dict) -> "TableSpec":
        return TableSpec(
            name=doc["name"],
            columns=T.StructType.fromJson(doc["schema"]),
            partition_by=doc.get("partition_by"),
            sort_by=tuple(doc.get("sort_by") or ()),
            derived=dict(doc.get("derived") or {}),
        )


# Columns marked NOT NULL never hold NULL in the source; text inputs that lose
# the difference between NULL and '' are conformed to '' for these strings.
FLIGHTS_SCHEMA = (
    "Year INT NOT NULL, Quarter INT NOT NULL, Month INT NOT NULL, DayofMonth INT NOT NULL, "
    "DayOfWeek INT NOT NULL, FlightDate DATE NOT NULL, Reporting_Airline STRING NOT NULL, "
    "DOT_ID_Reporting_Airline INT NOT NULL, IATA_CODE_Reporting_Airline STRING NOT NULL, "
    "Tail_Number STRING NOT NULL, Flight_Number_Reporting_Airline STRING NOT NULL, "
    "OriginAirportID INT NOT NULL, Origin STRING NOT NULL, OriginCityName STRING NOT NULL, "
    "OriginState STRING NOT NULL, DestAirportID INT NOT NULL, Dest STRING NOT NULL, "
    "DestCityName STRING NOT NULL, DestState STRING NOT NULL, CRSDepTime INT NOT NULL, DepTime INT, "
    "DepDelay INT, DepDelayMinutes INT, DepDel15 BIGINT, CRSArrTime INT NOT NULL, ArrTime INT, "
    "ArrDelay INT, ArrDelayMinutes BIGINT, ArrDel15 INT, Cancelled DOUBLE NOT NULL, "
    "CancellationCode STRING NOT NULL, Diverted DOUBLE NOT NULL, CRSElapsedTime INT NOT NULL, "
    "ActualElapsedTime INT, Distance DOUBLE NOT NULL, CarrierDelay INT, WeatherDelay INT, NASDelay INT, "
    "SecurityDelay INT, LateAircraftDelay INT, Div2AirportNull STRING, Div2AirportIDNull BIGINT")

# Calendar columns of the flights table are computed from FlightDate on read.
FLIGHTS_DERIVED = {
    "Year": "year(FlightDate)",
    "Quarter": "quarter(FlightDate)",
    "Month": "month(FlightDate)",
    "DayofMonth": "dayofmonth(FlightDate)",
    "DayOfWeek": "weekday(FlightDate) + 1",
}

FLIGHTS = TableSpec("flights", FLIGHTS_SCHEMA, "date_format(FlightDate, 'yyyyMM')",
                    ("FlightDate", "Reporting_Airline"), FLIGHTS_DERIVED)

CARRIERS = TableSpec("carriers", (
    "code STRING, dot_id INT, name STRING, active_from DATE, active_to DATE"), None, ("code",))

WEATHER = TableSpec("weather_obs", (
    "station_id STRING, station_name STRING, weather_date DATE, precipitation FLOAT, "
    "snow_depth FLOAT, snowfall INT, max_temperature FLOAT, min_temperature FLOAT, "
    "average_wind_speed FLOAT"), "date_format(weather_date, 'yyyyMM')", ("station_id", "weather_date"))

HITS = TableSpec("hits", (
    "date DATE, counterid SMALLINT, timestamp TIMESTAMP, userid BIGINT, sessionid BIGINT, "
    "path1 STRING, path2 STRING, utm_medium STRING, utm_source STRING, ref_domain STRING, "
    "external_userid BIGINT, ip_hash BIGINT, useragentid BIGINT, device_type STRING, "
    "products ARRAY<STRUCT<id: BIGINT, price: BIGINT, quantity: INT, category: BIGINT>>"),
    "date_format(date, 'yyyyMM')", ("counterid", "userid", "sessionid", "timestamp"))

_OUTPUT = ("STRUCT<address: STRING, index: BIGINT, required_signatures: BIGINT, script_asm: STRING, "
           "script_hex: STRING, type: STRING, value: DOUBLE>")
_INPUT = ("STRUCT<address: STRING, index: BIGINT, required_signatures: BIGINT, script_asm: STRING, "
          "script_hex: STRING, sequence: BIGINT, spent_output_index: BIGINT, "
          "spent_transaction_hash: STRING, txinwitness: ARRAY<STRING>, type: STRING, value: DOUBLE>")

# The superset of every generation of ledger files: older files lack `inputs`
# or `inputs.txinwitness`, which then read as NULL.
LEDGER_SCHEMA = (
    "hash STRING, version BIGINT, size BIGINT, block_hash STRING, block_number BIGINT, index BIGINT, "
    "virtual_size BIGINT, lock_time BIGINT, input_count BIGINT, output_count BIGINT, "
    f"is_coinbase BOOLEAN, output_value DOUBLE, outputs ARRAY<{_OUTPUT}>, block_timestamp TIMESTAMP, "
    "date STRING, last_modified TIMESTAMP, fee DOUBLE, input_value DOUBLE, "
    f"inputs ARRAY<{_INPUT}>")

LEDGER = TableSpec("ledger_txs", LEDGER_SCHEMA, "date", ("block_number", "index"))

SPECS = {spec.name: spec for spec in (FLIGHTS, CARRIERS, WEATHER, HITS, LEDGER)}


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one table of a data set folder with its declared schema."""
    ensure_utc(spark)
    spec = SPECS.get(name)
    reader = spark.read
    if spec is not None:
        reader = reader.schema(spec.schema)
    return reader.parquet(table_path(sf_dir, name))


def with_derived(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a table's derived columns and return them in schema order."""
    missing = {k: F.expr(v).cast(spec.schema[k].dataType)
               for k, v in spec.derived.items() if k not in df.columns}
    return df.withColumns(missing).select(*[f.name for f in spec.schema.fields])


def flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "flights")


def hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "hits")


def ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "ledger_txs")
