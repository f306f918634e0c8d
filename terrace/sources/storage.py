"""Directory operations on any Hadoop-compatible file system.

Data from earlier runs is never deleted. Each directory a run creates contains that run's marker
file, and only those directories are ever deleted. Anything else that is replaced or removed is
archived under `<root>/_retired`, from where it can be restored.
"""

import logging
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark import SparkContext

log = logging.getLogger(__name__)

_RUN_PREFIX = "_run-"
RUN_MARKER = f"{_RUN_PREFIX}{uuid.uuid4().hex}"
HIDDEN_PREFIXES = (".", "_")
# Subdirectory of a staged merge whose files are appended instead of replacing existing files.
ADDED = "added"
# Prefix of a versioned table's subdirectories.
VERSION_PREFIX = "version-"
# Prefix of the backup that a directory is renamed to while its replacement is swapped in.
PREVIOUS = ".previous."
_PENDING = ".pending"

# A standalone file cannot contain a marker, so files written by this run are tracked in memory.
_own_files: set[tuple] = set()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def timestamp() -> str:
    """Return the current UTC time as a string that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"


class Storage:
    """File system operations under a root directory."""

    def __init__(self, context: SparkContext, root: str):
        self._path = context._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(str(root)).getFileSystem(
            context._jsc.hadoopConfiguration()
        )
        self.root = (
            self._files.makeQualified(self._path(str(root))).toString().rstrip("/")
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def subfolders(self, directory: str) -> list[str]:
        """List the names of the non-hidden directories directly under `directory`."""
        if not self.exists(directory):
            return []
        statuses = self._files.listStatus(self._path(directory))
        names = (
            status.getPath().getName() for status in statuses if status.isDirectory()
        )
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def partitions(self, directory: str) -> list[str]:
        """List the names of the `column=value` partitions directly under `directory`."""
        return self.names(directory, "[^.]*=*")

    def has_content(self, directory: str) -> bool:
        """Return whether `directory` contains anything besides markers and uncommitted output."""
        return bool(self._matching(directory, "[^._]*"))

    def total_size(self, path: str) -> int:
        return self._files.getContentSummary(self._path(path)).getLength()

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def modified(self, path: str) -> int:
        return self._files.getFileStatus(self._path(path)).getModificationTime()

    def names(self, directory: str, pattern: str) -> list[str]:
        """List the names of the entries directly under `directory` that match a glob pattern."""
        return sorted(
            status.getPath().getName() for status in self._matching(directory, pattern)
        )

    def touch(self, path: str) -> None:
        self._files.createNewFile(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        with closing(self._files.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def upload(self, local_path: str, path: str) -> None:
        self._files.copyFromLocalFile(
            False, False, self._path(str(local_path)), self._path(path)
        )

    def claim(self, path: str) -> None:
        """Mark the newly created file or directory at `path` as owned by this run."""
        if self.is_file(path):
            _own_files.add(self._identity(path))
        else:
            self.touch(f"{path}/{RUN_MARKER}")

    def name_parts(self, directory: str, extension: str) -> None:
        """Change the extension of the Spark part files in `directory`."""
        for name in self.names(directory, "part-*"):
            self._move(
                f"{directory}/{name}",
                f"{directory}/{name.partition('.')[0]}{extension}",
            )

    def make_temporary_folder(self, label: str) -> str:
        """Create a directory under the root that is deleted when the application exits."""
        temp_dir = f"{self.root}/{label}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(temp_dir))
        self._files.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def making(self, directory: str) -> Iterator[None]:
        """Mark `directory` as owned by this run if the `with` block creates it."""
        existed = self.exists(directory)
        yield
        if not existed and self.exists(directory):
            self.touch(f"{directory}/{RUN_MARKER}")

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a temporary staging directory that is hidden from readers.

        Cleanup is skipped if the process is interrupted, as tasks may still be writing to it.
        """
        staging_dir = f"{self.root}/_staging/{uuid.uuid4().hex}"
        self.touch(f"{staging_dir}/{RUN_MARKER}")
        try:
            yield staging_dir
        except Exception:
            self._files.delete(self._path(staging_dir), True)
            raise
        self._files.delete(self._path(staging_dir), True)

    def mark_partitions(self, staging_dir: str) -> list[str]:
        """Mark the staged partitions as owned by this run and return their names."""
        names = self.partitions(staging_dir)
        for name in names:
            self.touch(f"{staging_dir}/{name}/{RUN_MARKER}")
        return names

    def swap_in(self, staged_path: str, path: str) -> None:
        """Move staged output to `path`, replacing any existing data."""
        self._settle(path)
        backup_path = self._previous(path)
        target_exists = self.exists(path)
        if target_exists:
            self._move(path, backup_path)
        self._move(staged_path, path)
        if target_exists:
            self._clear(backup_path, known_as=path)

    @contextmanager
    def merging(self, staging_dir: str, target_dir: str) -> Iterator[None]:
        """Merge the contents of `staging_dir` into `target_dir`, then run the `with` block.

        An empty staged partition drops the matching target partition. A single rename commits the
        merge: after an interruption, it has either had no effect or can be completed by `recover`.
        """
        self._move(staging_dir, f"{target_dir}/{_PENDING}")
        self._merge_pending(target_dir)
        yield
        self.discard(f"{target_dir}/{_PENDING}")

    def recover(self, directory: str) -> bool:
        """Recover interrupted swaps and return whether a pending merge was completed."""
        self._settle(directory)
        leftover_names = self.names(directory, f"{{{PREVIOUS}*,{_PENDING}}}")
        for name in leftover_names:
            self._settle(f"{directory}/{name.removeprefix(PREVIOUS)}")
        if _PENDING in leftover_names:
            self._merge_pending(directory)
            self.discard(f"{directory}/{_PENDING}")
        return _PENDING in leftover_names

    def retirement(self, path: str) -> str:
        """Return the archive directory for data that earlier runs wrote to `path`."""
        return f"{self.root}/_retired/{path.removeprefix(f'{self.root}/')}"

    def discard(self, path: str) -> None:
        """Delete `path` if this run created it; otherwise archive it."""
        self._settle(path)
        if self.exists(path):
            self._clear(path, known_as=path)

    def _settle(self, path: str) -> None:
        backup_path = self._previous(path)
        if not self.exists(backup_path):
            return
        if self.exists(path):
            self._clear(backup_path, known_as=path)
        else:
            self._move(backup_path, path)

    def _merge_pending(self, target_dir: str) -> None:
        pending_dir = f"{target_dir}/{_PENDING}"
        for name in self.names(pending_dir, "[^.]*"):
            if name == ADDED:
                self._add_files(f"{pending_dir}/{name}", target_dir)
            elif "=" in name and not self.has_content(f"{pending_dir}/{name}"):
                self.discard(f"{target_dir}/{name}")
            elif name.startswith(_RUN_PREFIX):
                # Once a second run writes to a directory, neither run owns it.
                if self.names(target_dir, f"{_RUN_PREFIX}*"):
                    self.touch(f"{target_dir}/{name}")
            elif name != "_SUCCESS":
                self.swap_in(f"{pending_dir}/{name}", f"{target_dir}/{name}")

    def _add_files(self, source: str, target_dir: str) -> None:
        for name in self.names(source, "[^._]*"):
            move_fn = self._add_files if "=" in name else self._move
            move_fn(f"{source}/{name}", f"{target_dir}/{name}")

    def _clear(self, path: str, known_as: str) -> None:
        if self._is_own(path, known_as):
            self._system_for(path).delete(self._path(path), True)
            return
        archive_path = f"{self.retirement(known_as)}/{timestamp()}"
        self._move(path, archive_path)
        log.info("the earlier %s is kept at %s", known_as, archive_path)

    def _is_own(self, path: str, known_as: str | None = None) -> bool:
        if self.is_file(path):
            return self._identity(path, known_as) in _own_files
        is_sole_owner = (
            self.exists(f"{path}/{RUN_MARKER}")
            and len(self.names(path, f"{_RUN_PREFIX}*")) == 1
        )
        subdirs = self.names(path, f"{{[^.]*=*,{VERSION_PREFIX}*}}")
        return is_sole_owner and all(self._is_own(f"{path}/{name}") for name in subdirs)

    def _identity(self, path: str, known_as: str | None = None) -> tuple:
        return RUN_MARKER, known_as or path, self.modified(path), self.total_size(path)

    def _system_for(self, *paths: str):
        """Return the file system for `paths`, bypassing checksums where necessary.

        Hadoop cannot build the checksum path for a local file whose name contains a colon.
        """
        has_colon = any(":" in posixpath.basename(path) for path in paths)
        skip_checksum = has_colon and self.root.startswith("file:")
        return self._files.getRawFileSystem() if skip_checksum else self._files

    def _matching(self, directory: str, pattern: str) -> Sequence:
        return (
            self._files.globStatus(self._path(f"{escape_glob(directory)}/{pattern}"))
            or []
        )

    def _move(self, source: str, target: str) -> None:
        for path in (source, target):
            if not path.startswith(f"{self.root}/") or ".." in path.split("/"):
                raise ValueError(f"{path} lies outside {self.root}")
        self._files.mkdirs(self._path(posixpath.dirname(target)))
        fs = self._system_for(source, target)
        if self.exists(target) or not fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    @staticmethod
    def _previous(path: str) -> str:
        parent, name = posixpath.split(path)
        return f"{parent}/{PREVIOUS}{name}"
