"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(self._settings)
        self._is_local = self._system.getUri().getScheme() == "file"
        if self._is_local:
            # Avoid checksum sidecar files, which go stale when a file is edited manually.
            self._system = getattr(
                self._jvm, "org.apache.hadoop.fs.RawLocalFileSystem"
            )()
            self._system.initialize(self._system.getUri(), self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted non-hidden entry names, or an empty list if it is missing."""
        if not self.is_folder(folder):
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def any_name(self, folder: str) -> str:
        """Return one non-hidden entry name, or an empty string, without listing the full folder."""
        if self.is_folder(folder):
            entries = self._system.listStatusIterator(self._path(folder))
            while entries.hasNext():
                if not (name := entries.next().getPath().getName()).startswith(
                    (".", "_")
                ):
                    return name
        return ""

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path`` as it appears in Spark's metadata column."""
        qualified_path = self._system.makeQualified(self._path(path)).toString()
        return self._path(qualified_path).toUri().toString()

    def parquet_layout(self, path: str) -> str:
        """Read the schema from a Parquet file's footer without starting a Spark job."""
        input_file_cls = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_cls = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        options_cls = getattr(self._jvm, "org.apache.parquet.HadoopReadOptions")
        input_file = input_file_cls.fromPath(self._path(path), self._settings)
        reader = reader_cls.open(
            input_file, options_cls.builder(self._settings).build()
        )
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a new file atomically."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, src: str, dst: str) -> None:
        """Move a file or folder to ``dst``, which must not already exist."""
        if self.exists(dst):
            raise FileExistsError(dst)
        dst_path = self._path(dst)
        self._system.mkdirs(dst_path.getParent())
        if not self._system.rename(self._path(src), dst_path):
            raise OSError(f"cannot move {src} to {dst}")

    def save_as(self, src: str, dst: str) -> None:
        """Atomically create or overwrite the file ``dst`` with the contents of ``src``."""
        if self.is_folder(dst):
            raise IsADirectoryError(dst)
        src_path = self._path(src)
        dst_path = self._path(dst)
        if self._is_local:
            if not self._system.rename(src_path, dst_path):
                raise OSError(f"cannot save {dst}")
        elif self._system.getUri().getScheme() in ("hdfs", "viewfs"):
            hadoop = self._jvm.org.apache.hadoop.fs
            options = self._jvm.java.lang.reflect.Array.newInstance(
                hadoop.Options.Rename.OVERWRITE.getClass(), 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._system.getUri(), self._settings
            )
            context.rename(src_path, dst_path, options)
        else:
            # Object stores have no atomic rename, but an upload is only visible once complete.
            self._jvm.org.apache.hadoop.fs.FileUtil.copy(
                self._system,
                src_path,
                self._system,
                dst_path,
                False,
                True,
                self._settings,
            )

    def remove_own(self, path: str) -> None:
        """Recursively delete a folder. Use only on folders the caller created in this run."""
        self._system.delete(self._path(path), True)
