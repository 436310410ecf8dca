"""Rolling UTF-8 text files with a file-name prefix and suffix, as a Python data source.

Spark's text writer can only cap records per file.  This writer rolls a file
when it reaches a byte size, an age or an idle time, and never splits a
line.  Files are first written into a staging folder of the task attempt,
which moves them into the target folder when all of them are whole.  A list
of the commit then makes the files of all tasks visible, all at once.  It has
one line for each task, so a commit takes no longer with more files.
A commit that comes again finds its list and drops its new files, so lines
written again after a failure appear once.  The folder must be on a file
system every executor mounts.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    DataSourceStreamArrowWriter,
    InputPartition,
    WriterCommitMessage,
)

from gaugeflow.session import ship_by_value

FORMAT = "gaugeflow_rolling_text"
STAGING = "_staging"
COMMITS = "_commits"
LINES_AT_ONCE = 10_000


@dataclass
class FilesWritten(WriterCommitMessage):
    """The numbered files of a task: ``stem``, number, ``suffix``.  Without a suffix the stem is a whole name."""

    stem: str
    suffix: str | None
    first: int
    stop: int

    def names(self) -> list[str]:
        return [self.stem] if self.suffix is None else [f"{self.stem}{n:05d}{self.suffix}" for n in range(self.first, self.stop)]


class _Roller:
    def __init__(self, options: dict):
        self.folder = options["path"]
        self.prefix = options.get("prefix", "part-")
        self.suffix = options.get("suffix", ".txt")
        self.commit = options.get("commit") or uuid.uuid4().hex
        self.max_bytes = int(options.get("maxBytes", 1024))
        self.max_age = float(options.get("maxAgeSeconds", 15 * 60))
        self.max_idle = float(options.get("maxIdleSeconds", 5 * 60))

    def write(self, batches: Iterator[pa.RecordBatch]) -> FilesWritten:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        tag = f"{ctx.partitionId() if ctx else 0}-{ctx.attemptNumber() if ctx else 0}-{uuid.uuid4().hex[:8]}"
        staging = os.path.join(self.folder, STAGING, tag)
        os.makedirs(staging, exist_ok=True)
        stem, count, handle = f"{self.prefix}{tag}-", 0, None
        size = opened = last = 0.0
        for line in (line for batch in batches for line in batch.column(0).to_pylist()):
            data = ((line or "") + "\n").encode("utf-8")
            now = time.monotonic()
            if handle is not None and (size + len(data) > self.max_bytes or now - opened >= self.max_age or now - last >= self.max_idle):
                handle.close()
                handle = None
            if handle is None:
                handle = open(os.path.join(staging, f"{stem}{count:05d}{self.suffix}"), "wb")
                count += 1
                size, opened = 0, now
            handle.write(data)
            size += len(data)
            last = now
        if handle is not None:
            handle.close()
        written = FilesWritten(stem, self.suffix, 0, count)
        for name in written.names():
            os.replace(os.path.join(staging, name), os.path.join(self.folder, name))
        os.rmdir(staging)
        return written

    def publish(self, messages, commit: str) -> None:
        listed = os.path.join(self.folder, COMMITS, commit)
        if os.path.exists(listed):
            self.discard(messages)
            return
        os.makedirs(os.path.dirname(listed), exist_ok=True)
        unfinished = os.path.join(self.folder, STAGING, f"{commit}-{uuid.uuid4().hex[:8]}")
        os.makedirs(os.path.dirname(unfinished), exist_ok=True)
        with open(unfinished, "w", encoding="utf-8") as handle:
            handle.write("\n".join(f"{m.stem}\t{m.suffix}\t{m.stop}" for m in messages if m is not None and m.stop))
        os.replace(unfinished, listed)

    def discard(self, messages) -> None:
        for message in messages:
            for name in message.names() if message is not None else []:
                os.remove(os.path.join(self.folder, name))


class RollingTextWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.roller = _Roller(options)

    def write(self, iterator):
        return self.roller.write(iterator)

    def commit(self, messages):
        self.roller.publish(messages, self.roller.commit)

    def abort(self, messages):
        self.roller.discard(messages)


class RollingTextStreamWriter(DataSourceStreamArrowWriter):
    def __init__(self, options: dict):
        self.roller = _Roller(options)

    def write(self, iterator):
        return self.roller.write(iterator)

    def commit(self, messages, batchId):
        self.roller.publish(messages, f"batch-{batchId}")

    def abort(self, messages, batchId):
        self.roller.discard(messages)


def finished_files(folder: str) -> list[FilesWritten]:
    """The files of all commits.  A line of a list is a task's files or, in older folders, the name of one file."""
    commits, found = os.path.join(folder, COMMITS), []
    for commit in sorted(os.listdir(commits)) if os.path.isdir(commits) else []:
        with open(os.path.join(commits, commit), encoding="utf-8") as handle:
            for line in filter(None, handle.read().split("\n")):
                stem, *numbered = line.split("\t")
                found.append(FilesWritten(stem, numbered[0], 0, int(numbered[1])) if numbered else FilesWritten(stem, None, 0, 1))
    return found


class FileGroup(InputPartition):
    def __init__(self, files: list[FilesWritten]):
        self.files = files


class RollingTextReader(DataSourceReader):
    """Reads the finished files of a folder, many small files per task."""

    def __init__(self, options: dict):
        self.folder = options["path"]
        self.prefix = options.get("prefix", "part-")
        self.suffix = options.get("suffix", ".txt")
        self.files_per_task = int(options.get("filesPerTask", 512))

    def partitions(self):
        groups, room = [[]], self.files_per_task
        for files in finished_files(self.folder):
            if not files.stem.startswith(self.prefix) or not (files.stem if files.suffix is None else files.suffix).endswith(self.suffix):
                continue
            first = files.first
            while first < files.stop:
                if not room:
                    groups.append([])
                    room = self.files_per_task
                stop = min(files.stop, first + room)
                groups[-1].append(FilesWritten(files.stem, files.suffix, first, stop))
                room -= stop - first
                first = stop
        return [FileGroup(group) for group in groups]

    def read(self, partition: FileGroup):
        lines: list[str] = []
        for name in (name for files in partition.files for name in files.names()):
            with open(os.path.join(self.folder, name), encoding="utf-8", newline="\n") as handle:
                lines += handle.read().removesuffix("\n").split("\n")
            if len(lines) >= LINES_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["value"])
                lines = []
        if lines:
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["value"])


class RollingTextSource(DataSource):
    """Rolling text files: write one-column string rows as lines (options: path, prefix, suffix,
    maxBytes, maxAgeSeconds, maxIdleSeconds, commit) and read the finished files back.  A ``commit`` that the folder
    already has writes nothing; micro-batches are told apart by their number."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return "value string"

    def reader(self, schema):
        return RollingTextReader(self.options)

    def writer(self, schema, overwrite):
        return RollingTextWriter(self.options)

    def streamWriter(self, schema, overwrite):
        return RollingTextStreamWriter(self.options)


def register(spark) -> None:
    spark.dataSource.register(RollingTextSource)


def write_rolling_text(df, folder: str, prefix: str, suffix: str, max_bytes: int = 1024, commit: str = "") -> None:
    """Write the single string column of ``df`` into rolling files in ``folder``, once for each ``commit`` that is named.

    Inputs with fewer partitions than cores are spread round-robin first, so
    every core writes files.
    """
    register(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    (
        df.write.format(FORMAT)
        .mode("append")
        .option("path", folder)
        .option("prefix", prefix)
        .option("suffix", suffix)
        .option("maxBytes", str(max_bytes))
        .option("commit", commit)
        .save()
    )


def read_rolling_text(spark, folder: str, prefix: str, suffix: str):
    """All lines of the finished files in ``folder`` (files still staged are not read)."""
    register(spark)
    return spark.read.format(FORMAT).option("path", folder).option("prefix", prefix).option("suffix", suffix).load()


# Instances of these classes run on Python workers.
ship_by_value(__name__)
