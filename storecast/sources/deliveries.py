"""Read CSV delivery folders as typed rows or as a table of raw lines."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    shiftleft,
    split,
    substring_index,
    url_decode,
    when,
)

from storecast.operators.numbering import number_rows
from storecast.operators.skew import attach
from storecast.sources.csv_layouts import Layout, parse_lines, typed_lines
from storecast.sources.files import qualify_path
from storecast.sources.scratch import materialize

# The files that make up a complete delivery.
EXPECTED_FILES = ("sample_submission.csv", "store.csv", "test.csv", "train.csv")
LINE_BITS = 32
WHOLE_FILE_BYTES = 16 << 20
LOCAL_SCHEME = "^file:/+"


def get_delivery_id(spark: SparkSession, folder: str) -> str:
    """Return the folder's full path, which is the `delivery_id` of its files."""
    return re.sub(LOCAL_SCHEME, "/", unquote(qualify_path(spark, folder)))


@dataclass(frozen=True)
class DeliveredLines:
    """Deliveries already ingested into a table with the `csv_lines` schema."""

    lines: DataFrame

    def deliveries(self) -> DataFrame:
        """Return the distinct `delivery_id` values."""
        return self.lines.select("delivery_id").distinct()

    def scan(self, layout: Layout) -> DataFrame:
        """Parse the data lines of the layout's files into the `typed_lines` format."""
        return parse_lines(self.lines, layout)

    def incomplete(self) -> DataFrame:
        """Return the `check_deliveries` results for incomplete deliveries."""
        return check_deliveries(self.lines).filter("not complete")


class DeliveredFiles:
    """Delivery files under `folder`. A file's `delivery_id` is its parent folder's full path.

    `files` lists them without reading their contents. Each `line_id` combines a file ID with the
    line number, and is unique and greater than `after_id`.
    """

    def __init__(self, spark: SparkSession, folder: str, after_id: int = 0) -> None:
        self.spark, self.folder = spark, folder
        listing = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
        paths = listing.select("_metadata.file_path", "_metadata.file_size")
        decoded_path = url_decode(replace("file_path", lit("+"), lit("%2B")))
        path = regexp_replace(decoded_path, LOCAL_SCHEME, "/")
        file_columns = {
            "file_id": shiftleft(
                col("position") + (after_id >> LINE_BITS) + 1, LINE_BITS
            ),
            "delivery_id": regexp_extract(path, "(.*)/", 1),
            "file_name": substring_index(path, "/", -1),
        }
        self.files = materialize(
            number_rows(paths, ["file_path"]).withColumns(file_columns)
        )
        last_id, max_file_size = self.files.agg(
            F.max("file_id"), F.max("file_size")
        ).first()
        self.last_id = last_id or after_id
        self._whole_bytes = min(WHOLE_FILE_BYTES, spark._jconf.filesMaxPartitionBytes())
        self._has_large = (max_file_size or 0) > self._whole_bytes

    def deliveries(self) -> DataFrame:
        """Return the distinct `delivery_id` values."""
        return self.files.select("delivery_id").distinct()

    def scan(self, layout: Layout) -> DataFrame:
        """Parse the data lines of the layout's files with `typed_lines`, reading each file once.

        No other files are opened. `line_text` is retained only for rejected lines.
        """

        def parse(lines: DataFrame) -> DataFrame:
            rejected_text = when(~col("accepted"), col("line_text"))
            return typed_lines(lines, layout).withColumn("line_text", rejected_text)

        return self._read(layout.file_name, parse).filter(col("line_no") > 1)

    def lines(self) -> DataFrame:
        """Read all files into a DataFrame with the `csv_lines` columns."""
        return self._read("*", lambda lines: lines)

    def incomplete(self) -> DataFrame:
        """Return the `check_deliveries` results for incomplete deliveries.

        No files are read if every delivery is complete.
        """
        incomplete_df = _check_files(self.files.withColumn("n_lines", lit(0))).filter(
            "not complete"
        )
        if incomplete_df.isEmpty():
            return incomplete_df
        lines = self._text("*").select("_metadata.file_path")
        line_counts = lines.groupBy("file_path").agg((count("*") - 1).alias("n_lines"))
        return _check_files(self.files.join(line_counts, "file_path")).filter(
            "not complete"
        )

    def _read(
        self, pattern: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read, number and transform the lines of the files matching `pattern`.

        Small files are read whole, which gives line numbers directly. Large files are read in
        splits, and their transformed rows are materialized so each split's offset can be computed.
        """
        is_small = col("_metadata.file_size") <= self._whole_bytes
        line_array = split(regexp_replace("value", r"\n\z", ""), "\n")
        small_files = self._text(pattern, wholetext=True).filter(is_small)
        lines = small_files.select(
            "_metadata.file_path", posexplode(line_array).alias("at", "line_text")
        )
        df = transform(lines.selectExpr("file_path", "at + 1L as line_no", "line_text"))
        if self._has_large:
            lines = self._text(pattern).filter(~is_small)
            indexed_lines = lines.select(
                "_metadata.file_path",
                "_metadata.file_block_start",
                monotonically_increasing_id().alias("serial"),
                col("value").alias("line_text"),
            )
            df = df.unionByName(
                _with_line_numbers(materialize(transform(indexed_lines)))
            )

        joined_df = attach(df, self.files, ["file_path"], "inner")
        line_id = (col("file_id") + col("line_no")).alias("line_id")
        return joined_df.select(
            line_id, "delivery_id", "file_name", *df.drop("file_path").columns
        )

    def _text(self, pattern: str, wholetext: bool = False) -> DataFrame:
        return self.spark.read.text(
            self.folder,
            wholetext,
            lineSep="\n",
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
        )


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Add `line_no`: the position within a split plus the row count of the file's prior splits."""
    key = ["file_path", "file_block_start"]
    splits = df.groupBy(key).agg(
        F.min("serial").alias("first"), count("*").alias("n_lines")
    )
    running_total = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = splits.select(
        *key, (running_total - col("n_lines") - col("first") + 1).alias("shift")
    )
    joined_df = attach(df, materialize(offsets), key, "inner")
    numbered_df = joined_df.withColumn("line_no", col("serial") + col("shift"))
    return numbered_df.drop("file_block_start", "serial", "shift")


def read_delivery_folders(
    spark: SparkSession, folder: str, after_id: int = 0
) -> DataFrame:
    """Read the files under `folder` into a DataFrame with the `csv_lines` columns."""
    return DeliveredFiles(spark, folder, after_id).lines()


def check_deliveries(lines: DataFrame) -> DataFrame:
    """Report each delivery's completeness, missing files, extra file count and data line count."""
    n_lines = count_if(col("line_no") > 1).alias("n_lines")
    return _check_files(lines.groupBy("delivery_id", "file_name").agg(n_lines))


def _check_files(files: DataFrame) -> DataFrame:
    file_name = col("file_name")
    is_expected = file_name.isin(*EXPECTED_FILES)
    missing_files = [when(~bool_or(file_name == name), name) for name in EXPECTED_FILES]
    return files.groupBy("delivery_id").agg(
        (count_if(is_expected) == len(EXPECTED_FILES)).alias("complete"),
        concat_ws(",", *missing_files).alias("missing_files"),
        count_if(~is_expected).alias("n_other_files"),
        F.sum(when(is_expected, col("n_lines")).otherwise(0)).alias("n_data_lines"),
    )
