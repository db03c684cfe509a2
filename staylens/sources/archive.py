"""Restore a delivery's files, under their original paths, from an archive table of lines.

The executors write the files. Large files are split into volumes, as in a multi-volume archive, to
limit the number of lines of a file that one task writes::

    root/volume-0/year=2016/export.csv
    root/volume-1/year=2016/export.csv
"""

import itertools
import operator
import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat,
    expr,
    first,
    lit,
    min_by,
    row_number,
    shiftright,
)

from staylens.functions.text import is_blank
from staylens.sources.booking_files import BookingFiles, is_data_file
from staylens.storage.filesystem import SharedPath, escape_glob
from staylens.storage.workspace import new_scratch_path

# Pickle this module's task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOLUME_BITS = 18


def restore_delivery(
    lines: DataFrame,
    *years: int,
    folder: str | None = None,
    volume_bits: int = VOLUME_BITS,
) -> BookingFiles:
    """Restore data files from (file_path, line_no, line_text) rows and return a reader for them.

    Only the given years are read and written (all by default). A volume holds up to
    ``2 ** volume_bits`` lines of a file. Files are written to ``folder``, or to scratch space by
    default. Files restored by an earlier call are not overwritten.
    """
    spark = lines.sparkSession
    target = SharedPath(spark, folder or new_scratch_path(spark, "delivery"))
    if not target.child("volume-0").exists():
        target.child("volume-0").make_folder()
    root = target.qualified()
    lines_with_volume = filter_data_file_lines(lines, *years).withColumn(
        "volume", shiftright("line_no", volume_bits)
    )
    sorted_lines = (
        lines_with_volume.unionByName(
            _continuation_headers(lines_with_volume), allowMissingColumns=True
        )
        .repartition("file_path", "volume")
        .sortWithinPartitions("file_path", "volume", asc_nulls_first("line_no"))
        .select(
            concat(lit("volume-"), "volume", lit("/"), _hadoop_safe_path()).alias(
                "path"
            ),
            concat("line_text", lit("\n")).cast("binary").alias("line"),
        )
    )
    written_paths = sorted_lines.mapInArrow(partial(_write_files, root), "path string")
    written_paths.write.format("noop").mode("append").save()
    return BookingFiles(spark, f"{escape_glob(root)}/volume-*", escaped_names=True)


def filter_data_file_lines(lines: DataFrame, *years: int) -> DataFrame:
    """Keep data file lines for the given years (all by default). The year filter is pushed down."""
    year_filters = [col("file_path").startswith(f"year={year:04d}/") for year in years]
    return (
        lines.filter(reduce(operator.or_, year_filters)) if years else lines
    ).filter(is_data_file())


def _hadoop_safe_path() -> Column:
    """Percent-encode ``%`` and ``:`` in the path, since Hadoop does not allow colons in names."""
    return expr("replace(replace(file_path, '%', '%25'), ':', '%3A')")


def _continuation_headers(lines_with_volume: DataFrame) -> DataFrame:
    """Repeat a file's header for each volume after the first, as the reader skips one per volume."""
    volumes = lines_with_volume.filter(~is_blank("line_text")).groupBy(
        "file_path", "volume"
    )
    file_window = Window.partitionBy("file_path").orderBy("volume")
    return (
        volumes.agg(min_by("line_text", "line_no").alias("first_line"))
        .withColumn("line_text", first("first_line").over(file_window))
        .withColumn("place", row_number().over(file_window))
        .filter("place > 1")
        .select("file_path", "volume", "line_text")
    )


def _write_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write consecutive lines that share a path to one file, atomically so that retries are safe."""
    filesystem, base_path = _resolve_filesystem(root)
    file_buffers = itertools.chain.from_iterable(map(_iter_file_buffers, batches))
    for path, chunks in itertools.groupby(file_buffers, key=operator.itemgetter(0)):
        target_path = f"{base_path}/{path}"
        if filesystem.get_file_info(target_path).is_file:
            continue
        folder = posixpath.dirname(target_path)
        staging_path = f"{folder}/.{uuid.uuid4().hex}"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(staging_path) as stream:
            stream.writelines(chunk for _, chunk in chunks)
        filesystem.move(staging_path, target_path)
        yield pa.record_batch({"path": [path]})


def _iter_file_buffers(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Iterate over the paths in a batch, each paired with a buffer of its concatenated lines."""
    paths = pc.run_end_encode(batch["path"])
    lines = pa.ListArray.from_arrays([0, *paths.run_ends.to_pylist()], batch["line"])
    contents = pc.binary_join(lines, pa.scalar(b"", batch["line"].type))
    return zip(paths.values.to_pylist(), (content.as_buffer() for content in contents))


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, location = root.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")
