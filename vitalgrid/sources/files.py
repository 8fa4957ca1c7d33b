"""File system operations not provided by Spark's readers and writers."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession

REPLACED_FOLDER = "_replaced"


class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem API with Spark's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location)
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path(self._location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        child = copy(self)
        child._location = f"{self._location.rstrip('/')}/{name}"
        child._path = self._hadoop.fs.Path(child._location)
        return child

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._fs.makeQualified(self._path).depth()

    def is_within(self, directory: "SharedPath") -> bool:
        path_uri, directory_uri = (
            path._fs.makeQualified(path._path).toString() for path in (self, directory)
        )
        return f"{path_uri}/".startswith(f"{directory_uri.rstrip('/')}/")

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List this directory's entry names, sorted, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def next_numbered(self) -> "SharedPath":
        """Return the next sequentially numbered child path (000001, 000002, ...)."""
        return (
            self
            / f"{max(map(int, filter(str.isdigit, self.names())), default=0) + 1:06d}"
        )

    def read_text(self) -> str:
        """Read a small text file, such as a marker or a manifest."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file. The path must not already exist."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(text.encode())

    def publish_text(self, text: str) -> None:
        """Atomically write a small text file. The path must not already exist."""
        with self.staging() as staging_dir:
            staged_path = staging_dir / "draft"
            staged_path.write_text(text)
            staged_path.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to `target`, which must not already exist."""
        rename_options = self._hadoop.fs.Options.Rename
        context = self._hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(
            self._path,
            target._path,
            self._java_array(rename_options, [rename_options.NONE]),
        )

    def set_aside(self) -> None:
        """Move this path, if it exists, to a numbered backup in a hidden sibling directory."""
        if self.exists():
            backup_dir = self._parent() / REPLACED_FOLDER / self.name
            self.move_to(backup_dir.make_folder().next_numbered())

    @contextmanager
    def replacement(self) -> Iterator["SharedPath"]:
        """Yield a staging path to write to. On success, back up this path and replace it."""
        with self.staging() as staging_dir:
            yield staging_dir / "draft"
            self.set_aside()
            (staging_dir / "draft").move_to(self)

    def publish_joined(self, parts: Sequence["SharedPath"]) -> None:
        """Concatenate `parts` into a new file, streaming the bytes through the driver."""
        with self.staging() as staging_dir:
            staged_path = staging_dir / "draft"
            with closing(self._fs.create(staged_path._path, False)) as target:
                for part in parts:
                    with closing(part._fs.open(part._path)) as source:
                        self._hadoop.io.IOUtils.copyBytes(
                            source, target, self._fs.getConf(), False
                        )
            staged_path.move_to(self)

    def make_folder(self) -> "SharedPath":
        self._fs.mkdirs(self._path)
        return self

    def staging(self) -> AbstractContextManager["SharedPath"]:
        """Return a context manager for a temporary, hidden staging directory next to this path."""
        return self._parent().temporary("_staging")

    @contextmanager
    def temporary(self, prefix: str) -> Iterator["SharedPath"]:
        """Yield a temporary subdirectory that is deleted when the context exits."""
        temp_dir = OwnFolder(self, prefix)
        try:
            yield temp_dir
        finally:
            temp_dir.discard()

    def scratch(self) -> "OwnFolder":
        """Create a scratch subdirectory that is deleted on application exit, if not earlier."""
        scratch_dir = OwnFolder(self, "scratch")
        self._fs.deleteOnExit(scratch_dir._path)
        return scratch_dir

    def _parent(self) -> "SharedPath":
        return SharedPath(
            self._spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def _java_array(self, element_type, items: Sequence):
        array = self._spark.sparkContext._gateway.new_array(element_type, len(items))
        array[:] = items
        return array


class OwnFolder(SharedPath):
    """A uniquely named directory created by this run. Only this path type supports deletion."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent._spark, str(parent / f"{prefix}-{uuid4().hex}"))
        self.make_folder()

    def discard(self) -> None:
        self._fs.delete(self._path, True)
