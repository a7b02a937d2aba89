"""The CSV hand-off between the profile build and the uploader.

Profiles leave the warehouse as a folder of CSV files with a header row and
come back as text cells bound by column name. Fields holding a delimiter,
quote or line break are quoted with inner quotes doubled (RFC 4180), and
leading and trailing spaces are kept on both sides. Multi-line cells make a
file unsplittable, so the reader parallelises across files; the writer emits
one file per partition.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Files whose header rows are read at the same time.
HEADER_READERS = 16

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def header_texts(spark: SparkSession, files: list[str]) -> list[str]:
    """The header row of each CSV file as it stands there, read by the driver without Spark jobs."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    new_path, new_reader, new_lines = jvm.org.apache.hadoop.fs.Path, jvm.java.io.InputStreamReader, jvm.java.io.BufferedReader
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    storage = new_path(files[0]).getFileSystem(conf) if files else None

    def header(file: str) -> str:
        path = new_path(file)
        stream = storage.open(path)
        try:
            codec = codecs.getCodec(path)
            lines = new_lines(new_reader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
            text = ""
            while (line := lines.readLine()) is not None:
                text += line
                if text.strip() and text.count('"') % 2 == 0:  # a quoted name may hold a line break
                    break
            return text
        finally:
            stream.close()

    with ThreadPoolExecutor(HEADER_READERS) as pool:
        return [text.removeprefix("\ufeff") for text in pool.map(header, files)]


def read_csv_as_text(spark: SparkSession, path: str | list[str], multi_line: bool = True, file_column: str | None = None) -> DataFrame:
    """Read CSV files with a header, every cell as text (no type inference).

    ``path`` may be files, folders or object-store URIs. ``multi_line``
    allows quoted line breaks; turn it off for very large single files whose
    cells never contain line breaks, so that they split across tasks. Files of
    one folder may order their columns differently or lack some: cells are bound
    by each file's own header, and a missing column is NULL. ``file_column``
    adds the path of each row's file.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("multiLine", "true" if multi_line else "false")

    def read(paths: str | list[str], header: str) -> DataFrame:
        names = next(csv.reader([header]), [])
        plain = all(names) and len({n.lower() for n in names}) == len(names)
        text = T.StructType([T.StructField(n, T.StringType()) for n in names])
        table = (reader.schema(text) if plain else reader.option("inferSchema", "false")).csv(paths)
        return table.select("*", F.col("_metadata.file_path").alias(file_column)) if file_column else table

    files, by_header = [unquote(f) for f in spark.read.text(path).inputFiles()], defaultdict(list)
    for file, header in zip(files, header_texts(spark, files)):
        by_header[header].append(file)
    if len(by_header) > 1:
        by_header.pop("", None)  # empty files
    if len(by_header) < 2:
        return read(path, *by_header)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [read(same, header) for header, same in by_header.items()])


def read_extract_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a profile extract; bind its columns with ``bind_extract_columns``."""
    return read_csv_as_text(spark, path, multi_line=multi_line)


def write_profiles_csv(profiles: DataFrame, path: str) -> None:
    """Write a table as CSV with a header into one folder, replacing it.

    Booleans are written as ``true``/``false``, dates as ``YYYY-MM-DD`` and
    NULL as an empty field.
    """
    text = profiles.select([F.col(c).cast("string").alias(c) for c in profiles.columns])
    text.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
