"""Read each input table from its raw text files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.operators.cleaning import cast_columns, text_columns
from fitloom.sources import schemas
from fitloom.sources.delimited import with_record_number, read_delimited


@dataclass(frozen=True)
class TextLinesFormat:
    """Raw text lines with no quote handling, to be parsed by the jobs."""

    column: str
    key: str | None = None

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the files, adding line numbers in the column ``key`` if it is set."""
        lines_df = spark.read.text(path).select(F.col("value").alias(self.column))
        return with_record_number(lines_df, self.key) if self.key else lines_df


@dataclass(frozen=True)
class HeaderlessFormat:
    """Headerless delimited files in schema order. The schema's first column is a generated record number."""

    schema: str
    separator: str = ","

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the files with the declared schema."""
        key, *fields = StructType.fromDDL(self.schema)
        df = read_delimited(
            spark, path, schema=StructType(fields), separator=self.separator
        )
        return with_record_number(df, key.name)


@dataclass(frozen=True)
class DeclaredSchemaCsvFormat:
    """CSV files with a header and a declared schema, whose first column (the key) the files may omit.

    Columns are matched to the schema by name. Unmatched columns take the remaining names in order.
    """

    schema: str
    multi_line: bool = False

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the files with the declared schema, generating record numbers if the key column is missing."""
        schema = StructType.fromDDL(self.schema)
        key, *fields = schema.names
        df = read_delimited(spark, path, header=True, multi_line=self.multi_line)
        header = [name.lower() for name in df.columns]
        if not set(fields) <= set(header):
            if len(header) not in (len(fields), len(schema)):
                raise ValueError(
                    f"{path} has the columns {header}, which do not fit {schema.names}"
                )
            remaining = [
                name for name in schema.names[-len(header) :] if name not in header
            ]
            if len(remaining) != sum(name not in schema.names for name in header):
                raise ValueError(
                    f"{path} has the columns {header}, which leave no place for all of {remaining}"
                )
            header = [
                name if name in schema.names else remaining.pop(0) for name in header
            ]
        renamed_df = (
            df.toDF(*header)
            if key in header
            else with_record_number(df, key).toDF(key, *header)
        )
        return cast_columns(
            renamed_df.select(*schema.names),
            {field.name: field.dataType for field in schema},
        )


@dataclass(frozen=True)
class InferredSchemaCsvFormat:
    """CSV files with lower-cased column names from the header and inferred types.

    A single ``NA`` causes a column to be inferred as string. Such columns are cast if in the DDL schema ``never_text``.
    """

    key: str
    never_text: str

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the files, generating record numbers if the ``key`` column is missing."""
        df = read_delimited(spark, path, header=True, infer_types=True)
        if self.key not in map(str.lower, df.columns):
            df = with_record_number(df, self.key)
        df = df.toDF(*map(str.lower, df.columns))
        fields_to_cast = (
            field
            for field in StructType.fromDDL(self.never_text)
            if field.name in text_columns(df)
        )
        return cast_columns(
            df,
            {
                self.key: "BIGINT",
                **{field.name: field.dataType for field in fields_to_cast},
            },
        )


RAW_FORMATS = {
    "sms_lines": TextLinesFormat("line", key="line_id"),
    "sms_prose": TextLinesFormat("line", key="line_id"),
    "flower_lines": TextLinesFormat("line", key="line_id"),
    "life_lines": TextLinesFormat("line", key="line_id"),
    "stop_words": TextLinesFormat("word"),
    "wine_samples": HeaderlessFormat(schemas.WINE_SAMPLES_SCHEMA, separator=";"),
    "pen_strokes": HeaderlessFormat(schemas.PEN_STROKES_SCHEMA),
    "flights": DeclaredSchemaCsvFormat(schemas.FLIGHTS_SCHEMA),
    "house_sales": DeclaredSchemaCsvFormat(schemas.HOUSE_SALES_SCHEMA),
    "forum_posts": DeclaredSchemaCsvFormat(schemas.FORUM_POSTS_SCHEMA, multi_line=True),
    "outlet_sales": InferredSchemaCsvFormat("row_id", schemas.OUTLET_NUMERIC_SCHEMA),
    "churn_accounts": InferredSchemaCsvFormat("row_id", schemas.CHURN_NUMERIC_SCHEMA),
}


def read_raw(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read the text file or directory at ``path`` as the input table ``table``."""
    return RAW_FORMATS[table].read(spark, path)
