"""Small metadata operations on the cluster filesystem (HDFS, object stores, local).

They go through Hadoop's ``FileSystem`` in the session's JVM, so they work on
whatever store the paths name.  Only metadata and tiny text files (manifests,
pointers, headers) move through here; table data is always read and written by
Spark jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


_FS_CACHE: dict[tuple[int, str], object] = {}


def _fs(spark: SparkSession, path: str):
    """The FileSystem of ``path``, looked up once per session and scheme/authority."""
    scheme = path.split("/", 3)[:3] if "://" in path else [path.split(":", 1)[0] if ":" in path else ""]
    key = (id(spark.sparkContext), "/".join(scheme))
    handle = _FS_CACHE.get(key)
    if handle is None:
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        handle = _path(spark, path).getFileSystem(conf)
        _FS_CACHE[key] = handle
    return handle


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def write_text(spark: SparkSession, path: str, text: str, atomic: bool = True) -> None:
    """Write a small text file; with ``atomic`` it appears complete or not at all."""
    fs = _fs(spark, path)
    target = _path(spark, path)
    tmp = _path(spark, f"{path}._writing") if atomic else target
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if atomic:  # readers see the old file or the new one, never none
        jvm, gateway = _jvm(spark), spark.sparkContext._gateway
        rename = jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename")
        options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = rename.getEnumConstants()[1]  # OVERWRITE
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(target).toUri(), conf)
        files.rename(fs.makeQualified(tmp), fs.makeQualified(target), options)


def read_text(spark: SparkSession, path: str) -> str:
    fs = _fs(spark, path)
    stream = fs.open(_path(spark, path))
    try:
        reader = _jvm(spark).java.io.BufferedReader(
            _jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


_CODECS: dict[int, object] = {}


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, decompressed by its extension (e.g. ``.gz``)."""
    jvm = _jvm(spark)
    factory = _CODECS.get(id(spark.sparkContext))
    if factory is None:
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
        _CODECS[id(spark.sparkContext)] = factory
    p = _path(spark, path)
    stream = _fs(spark, path).open(p)
    try:
        codec = None if path.endswith((".csv", ".txt")) else factory.getCodec(p)
        raw = codec.createInputStream(stream) if codec is not None else stream
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(raw, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def list_files(spark: SparkSession, directory: str, recursive: bool = False) -> list[tuple[str, int]]:
    """(path, size) of the data files under ``directory``, skipping hidden names."""
    fs = _fs(spark, directory)
    root = _path(spark, directory)
    if not fs.exists(root):
        return []
    out = []
    it = fs.listFiles(root, recursive)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        out.append((st.getPath().toString(), int(st.getLen())))
    return sorted(out)


def list_paths(spark: SparkSession, directory: str, glob: str | None = None) -> list[str]:
    """All data files under ``directory`` (recursively), listed by one Spark job.

    The binary file source lists in parallel and reads no content when only
    the path is selected; hidden files (``_*``, ``.*``) are skipped.
    """
    if not exists(spark, directory):
        return []
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return sorted(r.path for r in reader.load(directory).select("path").collect())


def list_dirs(spark: SparkSession, directory: str) -> list[str]:
    fs = _fs(spark, directory)
    root = _path(spark, directory)
    if not fs.exists(root):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    return bool(_fs(spark, src).rename(_path(spark, src), _path(spark, dst)))


def rename_all(spark: SparkSession, moves: dict[str, str], at_once: int = 16) -> None:
    """Rename many files, several at a time; folders that they go to are made first."""
    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(lambda folder: mkdirs(spark, folder), {new.rsplit("/", 1)[0] for new in moves.values()}))
        done = pool.map(lambda move: rename(spark, *move), moves.items())
        failed = [old for old, fine in zip(moves, done, strict=True) if not fine]
    if failed:
        raise OSError(f"{len(failed)} file(s) could not be renamed, such as {failed[0]}")


def delete_own(spark: SparkSession, path: str, recursive: bool = True) -> None:
    """Remove a path this job created earlier in the same run (scratch output)."""
    _fs(spark, path).delete(_path(spark, path), recursive)


def qualified(spark: SparkSession, path: str) -> str:
    fs = _fs(spark, path)
    return fs.makeQualified(_path(spark, path)).toString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs = _fs(spark, path)
    size = int(fs.getFileStatus(_path(spark, path)).getLen())
    stream = fs.open(_path(spark, path))
    try:
        buf = _jvm(spark).org.apache.commons.io.IOUtils.toByteArray(stream, size)
        return bytes(buf)
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    out = _fs(spark, path).create(_path(spark, path), True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
