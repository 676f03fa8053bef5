"""CSV transaction exports: header validation, permissive loading and row-level validation.

Spark's CSV source maps fields by position, so it silently loads a file with two swapped columns,
and it cannot report the line number of a malformed record. The exports are therefore read as
text, with large files scanned in parallel splits, and each line is parsed with the declared schema.
Zero-byte files produce no rows and are silently ignored.
"""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions import csv_lines
from tillwatch.functions.csv_lines import PARSE_ERRORS, HEADER
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.runtime import files
from tillwatch.runtime.scratch import materialize, replace_table

logger = logging.getLogger(__name__)

# Directory names for validation output.
HEADER_LINES = "header_lines"
REJECTED_FILES = "rejected_files"
FAULTY_LINES = "faulty_lines"


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each row of a batch or streaming text scan."""
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line_text",
    )


def _relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return the URL-decoded `file` path relative to `root`, or the full path if `root` is the file itself."""
    prefix = files.encoded_path(spark, root).rstrip("/") + "/"
    path = F.col("file")
    relative_path = F.when(
        path.contains(prefix), F.substr(path, F.instr(path, prefix) + len(prefix))
    )
    return F.url_decode(
        F.replace(F.coalesce(relative_path, path), F.lit("+"), F.lit("%2B"))
    )


@dataclass(frozen=True)
class Exports:
    """A set of export files, held in `lines` with columns `file`, `split`, `place` and `line_text`.

    `split` orders the splits of a file, starting at 0. If `numbered` is true, `place` is the line
    number. Otherwise it is consecutive only within a split and is not stable across scans, because
    Spark recomputes file splits when executors are added or removed.
    """

    lines: DataFrame
    file_name: Column
    numbered: bool

    @classmethod
    def from_path(cls, spark: SparkSession, path: str) -> Self:
        """Read the file at `path`, or all files under it recursively. Raises FileNotFoundError if it is missing."""
        files.require_exists(spark, path, "CSV input")
        return cls.from_text(
            with_file_metadata(spark.read.text(str(path), recursiveFileLookup=True)),
            path,
        )

    @classmethod
    def from_text(cls, text_df: DataFrame, root: str) -> Self:
        """Build from the output of `with_file_metadata`, naming each file by its path relative to `root`."""
        lines = text_df.withColumn("place", F.monotonically_increasing_id())
        return cls(
            lines, _relative_file_path(text_df.sparkSession, root), numbered=False
        )

    @classmethod
    def from_lines(cls, archive_df: DataFrame) -> Self:
        """Build from an archive table with columns `file_name`, `line_number` and `line_text`."""
        lines = archive_df.selectExpr(
            "file_name AS file", "0L AS split", "line_number AS place", "line_text"
        )
        return cls(lines, F.col("file"), numbered=True)

    def _first_place(self) -> Column:
        """Return an aggregate expression for the position of the first line in a split."""
        return F.lit(1) if self.numbered else F.min("place")

    def _check_headers(self, report_dir: str) -> tuple[DataFrame, DataFrame]:
        """Return the header check result for each file, and the positions of all lines that match the header."""
        position = F.col("place")
        header_position = F.col("header_place")
        # A file's non-header lines aggregate into one row, which shows whether any of them precedes the header.
        positions_df = self.lines.groupBy(
            "file", F.when(F.col("line_text") == HEADER, position).alias("header_place")
        ).agg(F.min(F.when(F.col("split") == 0, position)).alias("place"))
        positions_df = replace_table(positions_df, report_dir, HEADER_LINES)
        first_header = F.min(F.when(header_position.isNotNull(), position))
        header_checks = positions_df.groupBy(
            "file", self.file_name.alias("file_name")
        ).agg(
            first_header.alias("first_header"),
            F.coalesce(first_header == self._first_place(), F.lit(False)).alias(
                "header_ok"
            ),
        )
        return header_checks, positions_df.filter(header_position.isNotNull()).select(
            "file", "header_place"
        )

    def load(self, report_dir: str) -> DataFrame:
        """Load the records of files with a valid header, with `file_name` as the first column.

        Rejected files are listed as JSON Lines in `REJECTED_FILES` under `report_dir`. Missing
        fields and unparseable numbers become null; the rest of the row is kept.
        """
        header_checks, header_lines = self._check_headers(report_dir)
        rejected_df = header_checks.filter("NOT header_ok").select("file_name")
        rejected_df.write.mode("overwrite").json(f"{report_dir}/{REJECTED_FILES}")
        if count := rejected_df.count():
            logger.warning(
                "Skipping %d file(s) with a wrong header, see %s/%s",
                count,
                report_dir,
                REJECTED_FILES,
            )
        # A header repeated later in a file is treated as data. Only the positions from the first scan
        # distinguish it from the real header, so all matching lines are taken from that scan.
        line = F.col("line_text")
        return (
            self.lines.select("file", "line_text")
            .filter((line != HEADER) & ~csv_lines.is_blank(line))
            .unionByName(
                header_lines.withColumn("line_text", F.lit(HEADER)),
                allowMissingColumns=True,
            )
            .join(broadcast_if_small(header_checks.filter("header_ok")), "file")
            .filter("NOT header_place <=> first_header")
            .withColumn("fields", csv_lines.fields(line))
            .select("file_name", *csv_lines.values(F.col("fields")))
        )

    def _findings(self) -> DataFrame:
        """Return one row per malformed line and a per-split `count` of the other lines, using a single scan."""
        line = F.col("line_text")
        is_malformed = F.greatest(*PARSE_ERRORS)
        error_flags = {
            name: flag & ~F.col("blank")
            for name, flag in csv_lines.parse_error_flags(F.col("fields")).items()
        }
        parsed_df = self.lines.withColumns(
            {"blank": csv_lines.is_blank(line), "fields": csv_lines.fields(line)}
        )
        flagged_df = parsed_df.withColumns(error_flags)
        results_df = materialize(
            flagged_df.withColumn("line_text", F.when(is_malformed, line))
            .withColumn("faulty_place", F.when(is_malformed, F.col("place")))
            .groupBy(
                "file", "split", "blank", "faulty_place", "line_text", *PARSE_ERRORS
            )
            .agg(F.count("*").alias("count"), F.min("place").alias("place")),
            "findings",
        )
        preceding_line_count = F.sum("count").over(
            Window.partitionBy("file").orderBy("split")
        ) - F.col("count")
        split_offsets = (
            results_df.groupBy("file", "split")
            .agg(
                F.sum("count").alias("count"), self._first_place().alias("first_place")
            )
            .select(
                "file",
                "split",
                (preceding_line_count + 1 - F.col("first_place")).alias("shift"),
            )
        )
        return results_df.join(
            broadcast_if_small(split_offsets), ["file", "split"]
        ).withColumns(
            {
                "file_name": self.file_name,
                "line_number": F.col("place") + F.col("shift"),
            }
        )

    def validate(self, quarantine_dir: str) -> DataFrame:
        """Quarantine malformed lines in `FAULTY_LINES` under `quarantine_dir` and return counts per file.

        Every non-blank line after the first is validated, even if the file's header is invalid.
        """
        results_df = self._findings()
        is_first_line = F.col("line_number") == 1
        is_malformed = F.greatest(*PARSE_ERRORS) & ~is_first_line
        malformed_df = results_df.filter(is_malformed).select(
            "file_name", "line_number", "line_text", *PARSE_ERRORS
        )
        replace_table(malformed_df, quarantine_dir, FAULTY_LINES)
        return results_df.groupBy("file_name").agg(
            F.bool_or(is_first_line & F.col("line_text").eqNullSafe(HEADER)).alias(
                "header_ok"
            ),
            F.sum(
                F.when(F.col("blank"), 0).otherwise(
                    F.col("count") - is_first_line.cast("int")
                )
            ).alias("data_lines"),
            *(
                F.count_if(is_malformed & F.col(error)).alias(f"{error}_lines")
                for error in PARSE_ERRORS
            ),
            F.count_if(is_malformed).alias("faulty_lines"),
        )
