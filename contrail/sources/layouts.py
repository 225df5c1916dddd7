"""Approved layouts of the landed CSV files, and typed columns from any of them.

A publisher may add, drop or move columns. Each approved header is a layout
with a number, kept as one line of the schema store together with the table
schema from then on. Files are read as text fields by position; the layout of a
file tells which field is which column, so files of all layouts load side by
side. A field that does not fit its column's type becomes NULL there, and its
text is kept in ``rescued`` with the name of the column.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.sources.landing import header_names

# Fields read beyond the widest layout, so that a line with too many loses none unseen.
SPARE_FIELDS = 8
RESCUED = "rescued"
RESCUED_TYPE = T.ArrayType(T.StructType([T.StructField("column_name", T.StringType()), T.StructField("raw_value", T.StringType())]))


@dataclass(frozen=True)
class Layouts:
    """The table schema and every approved header; layout ``n`` is ``headers[n - 1]``."""

    schema: T.StructType
    headers: list[list[str]]

    def number(self, header: Column) -> Column:
        """Number of the layout that a header line has, or NULL."""
        names = header_names(header)
        return F.coalesce(*[F.when(names == F.array(*map(F.lit, columns)), F.lit(number))
                            for number, columns in enumerate(self.headers, 1)])

    @property
    def width(self) -> int:
        return max(map(len, self.headers)) + SPARE_FIELDS

    def field_schema(self) -> T.StructType:
        """Fields by position, as text."""
        return T.StructType([T.StructField(f"field_{i}", T.StringType()) for i in range(self.width)])

    def typed(self, fields: DataFrame, layout: str = "layout") -> DataFrame:
        """The table's columns from text fields and the layout number of each line; other columns stay.

        ``rescued`` lists the fields that do not fit and those beyond the header, or is NULL.
        """
        columns, unfit = [], []
        for column in self.schema.fields:
            raw = F.coalesce(F.lit(None).cast("string"), *[
                F.when(F.col(layout) == number, F.col(f"field_{header.index(column.name)}"))
                for number, header in enumerate(self.headers, 1) if column.name in header])
            if isinstance(column.dataType, T.StringType):
                columns.append(raw.alias(column.name))
                continue
            value = raw.try_cast(column.dataType)
            columns.append(value.alias(column.name))
            unfit.append(F.when(value.isNull() & (raw != ""), _kept(F.lit(column.name), raw)))
        widths = F.element_at(F.array(*[F.lit(len(header)) for header in self.headers]), F.col(layout))
        for i in range(min(map(len, self.headers)), self.width):
            unfit.append(F.when((widths <= i) & (F.col(f"field_{i}") != ""), _kept(F.lit(f"field {i + 1}"), F.col(f"field_{i}"))))
        rescued = F.filter(F.array(*unfit), lambda value: value.isNotNull())
        others = [c for c in fields.columns if c != layout and c not in self.field_schema().names]
        return fields.select(*columns, F.when(F.size(rescued) > 0, rescued).cast(RESCUED_TYPE).alias(RESCUED), *others)


def _kept(name: Column, raw: Column) -> Column:
    return F.struct(name.alias("column_name"), raw.alias("raw_value"))


def store_layout(spark: SparkSession, store: str, header: list[str], schema: T.StructType, number: int = 1) -> None:
    """Append an approved header and the table schema that goes with it."""
    line = json.dumps({"layout": number, "columns": header, "schema": schema.jsonValue()})
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(store)


def read_layouts(spark: SparkSession, store: str) -> Layouts:
    """All layouts kept at ``store``, with the newest table schema."""
    # One line for each layout ever approved.
    lines = sorted((json.loads(r.value) for r in spark.read.text(store).collect()), key=lambda line: line["layout"])
    return Layouts(T.StructType.fromJson(lines[-1]["schema"]), [line["columns"] for line in lines])


def approve_layout(spark: SparkSession, store: str, header: list[str], types: dict[str, str] | None = None) -> Layouts:
    """Accept files with this header from now on; the layouts known afterwards.

    Columns that the table lacks are added at its end, as text unless ``types``
    names another type. Columns that the header lacks stay, NULL for such files.
    """
    known = read_layouts(spark, store)
    if len(set(header)) < len(header):
        raise ValueError("a layout names each column once")
    if header in known.headers:
        return known
    schema = T.StructType(list(known.schema.fields))
    for name in header:
        if name not in known.schema.names:
            schema.add(name, T.DataType.fromDDL((types or {}).get(name, "string")))
    store_layout(spark, store, header, schema, len(known.headers) + 1)
    return read_layouts(spark, store)
