"""Read and write nested records as JSON Lines, the import format used by document stores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, replace, struct, to_json
from pyspark.sql.types import StructType

from doorstep.sources.versions import VersionedFolder

# JSON allows these line breaks unescaped, but some importers split their input on them.
_UNICODE_LINE_BREAKS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


def document_json(record: Column) -> Column:
    """Serialize a struct to single-line JSON, preserving null fields and accented characters."""
    line = to_json(record, {"ignoreNullFields": "false"})
    for character in _UNICODE_LINE_BREAKS:
        line = replace(line, lit(character), lit(f"\\u{ord(character):04x}"))
    return line


def write_json_lines(df: DataFrame, path: str) -> str:
    """Publish `df`, replacing the previous export at `path`, and return the output folder."""
    with VersionedFolder(df.sparkSession, path).publishing("json") as version:
        df.select(document_json(struct(*df.columns))).write.text(version.path)
    return version.path


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the latest export at `path` as a raw `document_json` column plus its parsed fields."""
    lines_df = spark.read.text(VersionedFolder(spark, path).latest().path, lineSep="\n")
    parsed = from_json("value", schema, {"mode": "FAILFAST"})
    return lines_df.select(
        col("value").alias("document_json"), parsed.alias("parsed")
    ).select("document_json", "parsed.*")
