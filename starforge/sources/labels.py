"""Code-list extraction from code-book documents written in SAS ``value`` syntax.

A code book holds blocks such as::

    /* I94MODE - how the traveler arrived */
    value modes
        1 = 'Air'
        9 = 'Not reported' ;

For each list name, the block runs from the first occurrence of the name
(case-sensitive, comments included) up to the first ``;`` after it. Lines of
the block holding exactly one ``=`` give a code and a value. The work is a
generator over (document, list) pairs and one over the lines of a block, so
documents are processed in parallel and no text passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import equals_count, lit_sql, unquote_sql
from starforge.schemas import CODE_LISTS

# Columns each code list takes when it becomes a two-column table.
CODE_LIST_COLUMNS = {
    "I94MODE": ("mode_id", "mode_name"),
    "I94ADDR": ("state_code", "state_name"),
    "I94VISA": ("visa_type_id", "visa_type"),
    "I94PORT": ("port_code", "port_name"),
    "I94RES": ("country_code", "country_name"),
}


def read_label_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read code-book text files, one row per file: ``file_name``, ``text``.

    Each file is read whole (``wholetext``), one task per file.
    """
    return (
        spark.read.text(path, wholetext=True)
        .select(
            F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
            F.col("value").alias("text"),
        )
    )


def label_blocks(label_files: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """One row per (document, list) whose block exists: file_name, label, block."""
    labels = labels or CODE_LISTS
    names = ", ".join(lit_sql(x) for x in labels)
    docs = label_files.selectExpr("file_name", "text", f"explode(array({names})) AS label")
    with_rest = docs.selectExpr(
        "file_name", "label", "instr(text, label) AS start", "substring(text, instr(text, label)) AS rest"
    )
    return with_rest.where("start > 0 AND instr(rest, ';') > 0").selectExpr(
        "file_name", "label", "substring(rest, 1, instr(rest, ';') - 1) AS block"
    )


def block_lines(label_files: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Every line of every block: file_name, label, line_no, line, equals_count."""
    lines = label_blocks(label_files, labels).selectExpr(
        "file_name", "label", "posexplode(split(block, '\\n', -1)) AS (line_no, line)"
    )
    return lines.withColumn("equals_count", equals_count("line"))


def label_codes(label_files: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Code and value pairs of the code lists in every document.

    Output columns: file_name, label, code, value. Lines with zero or several
    ``=`` are skipped; repeated and empty codes are kept.
    """
    kept = block_lines(label_files, labels).where("equals_count = 1")
    code = unquote_sql("substring_index(line, '=', 1)")
    value = unquote_sql("substring_index(line, '=', -1)")
    return kept.selectExpr("file_name", "label", f"{code} AS code", f"{value} AS value")


def label_lines_rejected(label_files: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Block lines that extraction skips because they hold zero or several ``=``."""
    return (
        block_lines(label_files, labels)
        .where(F.col("equals_count") != 1)
        .select("file_name", "label", "line", "equals_count")
    )


def code_list(codes: DataFrame, label: str = "I94PORT") -> DataFrame:
    """One list of ``label_codes`` output as a two-column table, repeats kept."""
    return codes.where(F.col("label") == label).select("code", "value")


def code_list_conflicts(codes: DataFrame) -> DataFrame:
    """Codes given more than one distinct value within a list, across documents."""
    return (
        codes.groupBy("label", "code")
        .agg(F.count_distinct("value").alias("distinct_values"), F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("distinct_values") > 1)
    )
