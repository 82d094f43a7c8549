"""Atomic commits for output folders.

Spark's overwrite mode deletes the old output before the new one exists, and its append mode can leave partial output.
Each write therefore goes to a new versioned subfolder and commits by claiming its version number with a file in
``_commits``. Only one write can claim a version, so the later of two concurrent writes is rejected. Readers of older
output are unaffected, and failed writes are never visible.
"""

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from shipseal import storage
from shipseal.errors import ConflictError

FULL = "full"
APPEND = "append"
CHANGES = "changes"
# A FOLD commit compacts and replaces the last FOLDED_AT_ONCE active commits before it. That count is part of the
# storage format.
FOLD = "fold"
FOLDED_AT_ONCE = 16

_CLAIMS = "_commits"
# Legacy commit marker, used before claim files were introduced.
_OLD_MARKER = "_COMMITTED"
_KIND = "|".join([FULL, APPEND, CHANGES, FOLD])
_NAME = re.compile(
    rf"(?P<number>\d{{10}})\.(?P<kind>{_KIND})\.[0-9a-f]+(?:\.(?P<batch>[\w-]+))?"
)


class Commit(NamedTuple):
    """A committed write. ``folds`` is the number of times its rows were compacted, set by ``get_active_commits``."""

    path: str
    number: int
    kind: str
    batch: str | None
    folds: int = 0


def _list_children(
    spark: SparkSession, folder: str
) -> list[tuple[str, re.Match | None]]:
    """List the non-hidden children of ``folder``, each with its commit name match or None."""
    children = [
        (path, path.rpartition("/")[2]) for path in storage.list_children(spark, folder)
    ]
    return [
        (path, _NAME.fullmatch(name))
        for path, name in children
        if not name.startswith(("_", "."))
    ]


def list_commits(spark: SparkSession, folder: str) -> list[Commit]:
    """List completed commits, oldest first, using two directory listings regardless of the commit count.

    A claim file is read only if an interrupted write left another subfolder with the same version number.
    """
    claims = {
        path.rpartition("/")[2]: path
        for path in storage.list_children(spark, f"{folder}/{_CLAIMS}")
    }
    writes = [(path, match) for path, match in _list_children(spark, folder) if match]
    writes_per_version = Counter(match["number"] for _, match in writes)

    def is_committed(path: str, match: re.Match) -> bool:
        if match["number"] not in claims:
            return storage.exists(spark, f"{path}/{_OLD_MARKER}")
        return (
            writes_per_version[match["number"]] == 1
            or storage.read_bytes(spark, claims[match["number"]]).decode() == match[0]
        )

    committed = (write for write in writes if is_committed(*write))
    return [
        Commit(path, int(match["number"]), match["kind"], match["batch"])
        for path, match in committed
    ]


def has_commits(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has any FULL writes. Unlike ``list_commits``, this loads no listing into Python."""
    return storage.matches_any(spark, f"{folder}/{'[0-9]' * 10}.{FULL}.*/_*")


def version(spark: SparkSession, folder: str) -> int:
    """Return the latest commit's version number, or 0 if there are no commits."""
    return max((commit.number for commit in list_commits(spark, folder)), default=0)


def get_active_commits(
    spark: SparkSession, folder: str, before: str | None = None
) -> list[Commit]:
    """Return the commits in the current snapshot, or in the snapshot preceding batch ``before`` if given."""
    active_commits = []
    for commit in list_commits(spark, folder):
        if before and commit.batch == before:
            break
        if commit.kind == FULL:
            active_commits.clear()
        elif commit.kind == FOLD:
            commit = commit._replace(folds=active_commits[-1].folds + 1)
            del active_commits[-FOLDED_AT_ONCE:]
        active_commits.append(commit)
    return active_commits


def get_latest_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest completed commit, such as the current report or export."""
    commits = list_commits(spark, folder)
    if not commits:
        raise FileNotFoundError(f"Nothing has been written to {folder}")
    return commits[-1].path


def list_external_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the paths in ``folder`` that were written by other tools."""
    return [path for path, match in _list_children(spark, folder) if not match]


@contextmanager
def new_commit(
    spark: SparkSession,
    folder: str,
    kind: str = FULL,
    batch: str | None = None,
    based_on: int | None = None,
) -> Iterator[str]:
    """Yield an output path and commit it as the next version unless the block raises.

    Raises ConflictError if another write has committed since the block began, or since version ``based_on`` if given.
    The output of a failed or rejected write is deleted.
    """
    next_version = (
        f"{1 + (version(spark, folder) if based_on is None else based_on):010d}"
    )
    name = f"{next_version}.{kind}.{uuid.uuid4().hex}" + (f".{batch}" if batch else "")
    if not _NAME.fullmatch(name):
        raise ValueError(
            f"A batch name may hold only letters, digits, '_' and '-': {batch!r}"
        )
    path = f"{folder}/{name}"
    try:
        yield path
    except Exception:
        storage.delete_own_folder(spark, path)
        raise
    if not storage.create_if_absent(
        spark,
        f"{folder}/{_CLAIMS}/{next_version}",
        name.encode(),
        draft=f"{path}/_claim",
    ):
        storage.delete_own_folder(spark, path)
        raise ConflictError(
            f"Another job has written to {folder} meanwhile, so this write was refused. Run it again."
        )
