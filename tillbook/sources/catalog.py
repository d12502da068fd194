"""Register stored tables in the catalog so they can be queried by name in SQL.

Each table is exposed as a persistent view over its current data directories. The store tracks which
tables are registered and replaces a view whenever a commit changes the underlying table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StructField, StructType

from tillbook.sources.filesystem import Folder

_TOTAL_TYPE = "decimal(38,2)"


def create_view(
    spark: SparkSession,
    database: str,
    view_name: str,
    schema: StructType,
    comment: str,
    filters_by_path: Mapping[str, str],
) -> None:
    """Create or replace a view, with comments, over Parquet directories filtered by their own SQL predicates."""
    select_list = ", ".join(_quote_identifier(field.name) for field in schema)
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
        for field in schema
    )
    empty_query = f"SELECT {', '.join(null_exprs)} WHERE false"
    queries = [
        f"SELECT {select_list} FROM parquet.{_quote_identifier(path)} WHERE {predicate}"
        for path, predicate in filters_by_path.items()
        if Folder(spark, path).size().bytes
    ]
    column_defs = ", ".join(
        _quote_identifier(field.name)
        + _format_comment_clause(field.metadata.get("comment"))
        for field in schema
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(view_name)} ({column_defs}){_format_comment_clause(comment)} "
        f"AS {' UNION ALL '.join(queries or [empty_query])}"
    )


def profile_tables(
    spark: SparkSession, database: str, table_names: Sequence[str]
) -> DataFrame:
    """Profile each column of the given tables: data type, comments, row count, null count and, if numeric, sum."""
    return reduce(
        DataFrame.union,
        (_profile_table(spark, database, table_name) for table_name in table_names),
    )


def _profile_table(spark: SparkSession, database: str, table_name: str) -> DataFrame:
    qualified_name = f"{_quote_identifier(database)}.{_quote_identifier(table_name)}"
    df = spark.table(qualified_name)
    table_comment = spark.catalog.getTable(qualified_name).description

    def profile_column(field: StructField) -> Column:
        is_summable = isinstance(field.dataType, IntegralType | DecimalType)
        return F.struct(
            F.lit(table_name.lower()).alias("table_name"),
            F.lit(field.name.lower()).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(field.name)).alias("null_count"),
            F.sum(
                (F.col(field.name) if is_summable else F.lit(None)).cast(_TOTAL_TYPE)
            ).alias("total"),
            F.lit(table_comment).cast("string").alias("table_comment"),
            F.lit(field.metadata.get("comment")).cast("string").alias("column_comment"),
        )

    return df.agg(F.array(*map(profile_column, df.schema)).alias("columns")).select(
        F.inline("columns")
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _format_comment_clause(text: str | None) -> str:
    escaped = (text or "").replace("\\", "\\\\").replace("'", "\\'")
    return f" COMMENT '{escaped}'" if text else ""
