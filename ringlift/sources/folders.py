"""Hadoop file system operations that Spark's Python API does not expose."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system, with entries addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_type(path)
        self._system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._path_type(self._root, name)

    def entries(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        return sorted(
            status.getPath().getName()
            for status in self._system.globStatus(self._child(f"{name}/*")) or []
        )

    def holds(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._system.exists(self._child(name))

    def create(self, name: str) -> None:
        """Create a subdirectory and any missing parents."""
        self._system.mkdirs(self._child(name))

    def touch(self, name: str) -> None:
        """Create an empty file and any missing parents. The file must not already exist."""
        self._system.create(self._child(name), False).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The destination must not already exist."""
        if not self._system.rename(self._child(name), self._child(new_name)):
            raise OSError(
                f"Could not rename {name} to {new_name} in {self._root.toString()}."
            )

    def change_extensions(self, old_suffix: str, new_suffix: str) -> None:
        """Recursively replace `old_suffix` with `new_suffix` in file names, renaming one file at a time."""
        pending_dirs = [self._root]
        while pending_dirs:
            for status in self._system.listStatus(pending_dirs.pop()):
                if status.isDirectory():
                    pending_dirs.append(status.getPath())
                elif (file_path := status.getPath().toString()).endswith(old_suffix):
                    self.rename(
                        file_path, file_path.removesuffix(old_suffix) + new_suffix
                    )

    def name_after_partitions(self, name: str, suffix: str) -> None:
        """Move the single file of each partition under `name` into this directory, named by its partition value."""
        partitions = self._system.listStatusIterator(self._child(name))
        while partitions.hasNext():
            if (partition := partitions.next()).isDirectory():
                (file_status,) = self._system.globStatus(
                    self._path_type(partition.getPath(), f"*{suffix}")
                )
                self.rename(
                    file_status.getPath().toString(),
                    partition.getPath().getName().partition("=")[2],
                )

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only on directories created by the current job."""
        self._system.delete(self._child(name), True)
