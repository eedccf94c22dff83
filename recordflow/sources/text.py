"""Delivered text files read as one row per physical line.

Spark's text source splits at LF, CRLF and CR by default; delivered files may
carry a CR at the end of each line (CRLF files), which must stay part of the
line, so the line separator is pinned to LF.  Large files are split across
tasks at line boundaries; no line is merged, split, trimmed or re-decoded.

A byte-order mark at the start of a file is left out, so that its first line equals
the header.  Scans that must return files unchanged ask for the marks.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.session import new_work_folder

BYTE_ORDER_MARK = "\ufeff"


def _root_uri(spark: SparkSession, root: str) -> str:
    """The fully qualified form of ``root``, as it appears in file metadata."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(hadoop_conf)
    return fs.makeQualified(path).toString().rstrip("/") + "/"


def _relative_path(prefix: str) -> Column:
    """The file's path below the root (its name, when the root is the file itself), as on disk.

    File metadata gives special characters as ``%XX``.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.when(F.startswith(path, F.lit(prefix)), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(F.substring_index(path, "/", -1))


def marked_files(spark: SparkSession, files: list[str]) -> list[str]:
    """Those of ``files`` (URIs) whose text starts with a UTF-8 byte-order mark.

    Reads three bytes of each file, of its decompressed text where Hadoop knows the
    file's compression.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def is_marked(file: str) -> bool:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        stream = path.getFileSystem(conf).open(path)
        try:
            codec = codecs.getCodec(path)
            text = codec.createInputStream(stream) if codec else stream
            return all(text.read() == byte for byte in BYTE_ORDER_MARK.encode())
        finally:
            stream.close()

    with ThreadPoolExecutor(16) as pool:
        return [file for file, marked in zip(files, pool.map(is_marked, files), strict=True) if marked]


def read_lines(spark: SparkSession, root: str, byte_order_marks: bool = False) -> DataFrame:
    """Every file under ``root`` (recursively) as rows ``file, line``.

    ``file`` is the path relative to ``root``.  Empty lines, lines of spaces
    and repeated lines are all kept.  With ``byte_order_marks``, the first line of a
    file that starts with such a mark keeps it; only these files are read a second
    time, to find their first lines.
    """
    prefix = _root_uri(spark, root)
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(root)
    )
    marked = marked_files(spark, raw.inputFiles()) if byte_order_marks else []
    if not marked:
        return raw.select(_relative_path(prefix).alias("file"), F.col("value").alias("line"))
    # File metadata writes local paths with one slash.
    is_marked = F.col("_metadata.file_path").isin([*marked, *(x.replace("file:///", "file:/") for x in marked)])
    plain = raw.where(~is_marked).select(_relative_path(prefix).alias("file"), F.col("value").alias("line"))
    numbered = _numbered(raw.where(is_marked), prefix)
    restored = F.when(F.col("line_no") == 1, F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line"))
    return plain.unionByName(numbered.select("file", restored.alias("line")))


def read_numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Like :func:`read_lines`, adding ``line_no``, the 1-based position in its file, and
    ``arrived_at``, the file's modification time.

    Spark numbers no lines itself.  One scan writes the lines with their place in it to the
    shared work folder: each input split is read in order by one task, so
    ``monotonically_increasing_id`` increases along a split.  A small table with one row per
    split (not per line) gives each split's starting line number and is sent to every task,
    so that no line is moved to number it.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    return _numbered(raw, _root_uri(spark, root))


def _numbered(raw: DataFrame, prefix: str) -> DataFrame:
    """``file, line_no, arrived_at, line`` for a text scan."""
    spark = raw.sparkSession
    raw = raw.select(
        _relative_path(prefix).alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )
    # Written, since a second scan of the text may be split in another way when executors come or go.
    folder = new_work_folder(spark, "scanned-lines")
    raw.write.parquet(folder)
    scanned = spark.read.schema(raw.schema).parquet(folder)
    splits = scanned.groupBy("path", "block").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("rows")
    )
    per_file = Window.partitionBy("path").orderBy("block")
    splits = splits.select(
        "path",
        "block",
        "first_seq",
        (F.sum("rows").over(per_file) - F.col("rows")).alias("lines_before"),
    )
    numbered = scanned.join(F.broadcast(splits), ["path", "block"])
    return numbered.select(
        F.col("path").alias("file"),
        (F.col("lines_before") + F.col("seq") - F.col("first_seq") + 1).cast("long").alias("line_no"),
        "arrived_at",
        "line",
    )
