"""Loading delivered CSV files into an existing typed table.

Deliveries name their columns as they please, so columns are matched by position. Every
value is read as text and converted to the type that the table declares. A row with a
value that its type can't hold is set aside with the names of those columns, instead of
being loaded with a NULL in its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from sparkfolio.sources.files import CSV_TEXT

#: An unquoted empty field is NULL and a quoted one is empty text. The parser marks the former
#: with the null value, so this must be a text that no field holds.
_OPTIONS = CSV_TEXT | {"multiLine": True, "nullValue": "\0", "emptyValue": ""}
_UNREADABLE = "_unreadable"


def inferred_types(spark: SparkSession, path: str, date_format: str = "yyyy-MM-dd", sampling_ratio: float = 1.0) -> DataFrame:
    """The headings of a delivery, in order, with the types that its values suggest: (position, heading, data_type)."""
    options = _OPTIONS | {"inferSchema": True, "dateFormat": date_format, "samplingRatio": sampling_ratio}
    fields = spark.read.options(**options).csv(path).schema.fields
    rows = [(at, field.name, field.dataType.simpleString()) for at, field in enumerate(fields, 1)]
    return spark.createDataFrame(rows, "position int, heading string, data_type string")


def _converted(text: Column, kind: DataType, date_format: str) -> Column:
    """``text`` as the given type; NULL if the type can't hold it as it is."""
    if isinstance(kind, DateType):
        return F.try_to_date(text, date_format)
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return F.try_to_timestamp(text).try_cast(kind)
    value = text.try_cast(kind)
    if isinstance(kind, DecimalType):  # a decimal with too many places would be rounded
        return F.when(value == text.try_cast("decimal(38,18)"), value)
    return value


def load_csv(spark: SparkSession, path: str, table: str, date_format: str = "yyyy-MM-dd") -> dict[str, int]:
    """Add the headed CSV files under ``path`` to ``table``; returns how many rows were loaded and set aside.

    Rows that don't fit go to ``<table>_rejected``, as text with the list ``misfits`` of the
    columns at fault. A row with too few or too many fields has the misfit ``_unreadable``,
    which then holds the whole line. That table is made when it is first needed.
    """
    columns = spark.table(table).schema.fields
    as_text = StructType([StructField(f.name, StringType()) for f in [*columns, StructField(_UNREADABLE, StringType())]])
    rows = spark.read.schema(as_text).options(**_OPTIONS, columnNameOfCorruptRecord=_UNREADABLE).csv(path)
    typed = {f.name: _converted(F.col(f"`{f.name}`"), f.dataType, date_format) for f in columns}
    misfits = F.array_compact(F.array(
        F.when(F.col(_UNREADABLE).isNotNull(), F.lit(_UNREADABLE)),
        *[F.when(F.col(f"`{name}`").isNotNull() & value.isNull(), F.lit(name)) for name, value in typed.items()],
    ))
    checked = rows.withColumn("misfits", misfits)
    fits = F.size("misfits") == 0
    seen = Observation("delivery")
    loaded = checked.observe(seen, F.count_if(fits).alias("loaded"), F.count_if(~fits).alias("set_aside"))
    loaded.filter(fits).select(*[value.alias(name) for name, value in typed.items()]).write.insertInto(table)
    # The files are read again only if something has to be set aside.
    if seen.get["set_aside"]:
        checked.filter(~fits).write.mode("append").saveAsTable(f"{table}_rejected")
    return {name: int(seen.get[name]) for name in ("loaded", "set_aside")}
