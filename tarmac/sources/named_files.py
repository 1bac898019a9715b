"""Export a table of lines back to its original bzip2 files.

File sizes can be heavily skewed and compression is slow, so Spark's writer compresses range
partitions in parallel. Since bzip2 supports multi-stream files, a task then builds each output file
by concatenating its part files.
"""

import bz2
import shutil
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.runtime import count_input_partitions, get_task_slots
from tarmac.sources.folders import Folder, get_executor_file_system
from tarmac.sources.text import BYTE_ORDER_MARK


def write_named_files(lines: DataFrame, path: str) -> None:
    """Atomically write one bzip2 file per `file_name`, with its lines in `line_id` order.

    File names are encoded so that they are valid on any file system and never hidden. Use
    `decode_file_name` to recover the originals.
    """
    spark = lines.sparkSession
    num_partitions = max(get_task_slots(spark), count_input_partitions(lines))
    # Add a prefix so that an empty file name is still an ordinary partition value.
    partition_column = F.concat(F.lit("f"), F.url_encode("file_name")).alias("file")
    sorted_df = (
        lines.select(partition_column, "line_id", "line")
        .repartitionByRange(num_partitions, "file", "line_id")
        .sortWithinPartitions("file", "line_id")
    )
    writer = (
        sorted_df.drop("line_id")
        .write.partitionBy("file")
        .option("maxRecordsPerFile", 0)
    )
    with Folder(spark, path).publishing() as staging_path, Folder(
        spark, staging_path
    ).workspace() as workspace:
        parts_folder = workspace / "parts"
        writer.text(parts_folder.path, compression="bzip2")
        if parts_folder.size():
            _concatenate_on_executors(parts_folder, staging_path, num_partitions)


def decode_file_name(file_name: Column | str) -> Column:
    """Recover the original `file_name` of a file written by `write_named_files`."""
    return F.url_decode(F.ltrim(file_name, F.lit("+")))


def _encode_file_name(file_name: str) -> str:
    name = f"{quote(file_name, safe='')}.bz2"
    return f"+{name}" if name.startswith(("_", ".")) else name


def _concatenate_on_executors(
    parts_folder: Folder, target_dir: str, num_partitions: int
) -> None:
    """Concatenate each subfolder of `parts_folder` into one file in `target_dir`, on executors."""
    scratch_dir = parts_folder.path

    def concatenate_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                name = _encode_file_name(unquote_plus(row["file"][1:]))
                _concatenate_parts(
                    row["paths"],
                    f"{scratch_dir}/_{uuid.uuid4().hex}",
                    f"{target_dir}/{name}",
                )
            yield batch.select(["file"])

    parts_df = parts_folder.spark.read.load(
        parts_folder.path, "binaryFile"
    ).repartition(num_partitions, "file")
    part_number = F.regexp_extract("path", r"/part-(\d+)[^/]*$", 1).cast("int")
    paths = F.sort_array(F.collect_list(F.struct(part_number, "path")))["path"].alias(
        "paths"
    )
    parts_df.groupBy("file").agg(paths).mapInArrow(
        concatenate_files, "file string"
    ).count()


def _concatenate_parts(parts: list[str], temp_path: str, target_path: str) -> None:
    """Concatenate compressed part files into `temp_path`, then rename it to `target_path`."""
    file_system, temp_path = get_executor_file_system(temp_path)
    parts, bom = [
        get_executor_file_system(part)[1] for part in parts
    ], BYTE_ORDER_MARK.encode()
    with file_system.open_output_stream(temp_path) as output:
        # Readers strip a leading BOM, so write an extra one if the data itself starts with a BOM.
        with file_system.open_input_stream(parts[0], compression="bz2") as first_part:
            output.write(bz2.compress(bom) if first_part.read(len(bom)) == bom else b"")
        for part in parts:
            with file_system.open_input_stream(part, compression=None) as compressed:
                shutil.copyfileobj(compressed, output)
    file_system.move(temp_path, get_executor_file_system(target_path)[1])
