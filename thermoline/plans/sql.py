"""Caller-supplied SQL over the stored tables.

Statements run in Spark SQL against temporary views named after the tables,
so Catalyst plans them like any DataFrame job: filters and column pruning
reach the Parquet scans and joins are planned from measured sizes.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, statement: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run ``statement`` over ``tables``, which it finds under their names.

    Temporary views that the caller has under the same names are back in place
    afterwards: names are resolved when the statement is planned.
    """
    theirs = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name in tables}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(statement)
    finally:
        for name in tables:
            if name in theirs:
                theirs[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def statement(name: str) -> str:
    """The text of a packaged statement, ``<name>.sql`` beside this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text().strip()


# The monitor's threshold report, as the text that is sent to the engine.
BAND_REPORT = "band_report"

# A default ad-hoc statement: in-band readings per sensor with the sensor's
# name (null for sensors without a row). The join sees one row per sensor.
SENSOR_BAND_SUMMARY = """
SELECT r.sensor_id, s.name, r.n, r.max_temp
FROM (
  SELECT sensor_id, count(*) AS n, max(temp) AS max_temp
  FROM readings WHERE temp > 70 AND temp < 100 GROUP BY sensor_id
) r LEFT JOIN sensors s ON s.id = r.sensor_id
ORDER BY r.sensor_id
"""
