"""Versioned bundles of related outputs, such as an export request, published atomically.

A bundle is staged with a manifest of all its files, then published under the next version with a
single rename: ``request-000001``, ``request-000002``. Published bundles are immutable, so the
latest version is complete even if a run is interrupted. Concurrent writers are not supported.
"""

import json
import logging
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.functions import sha2

from claimspan.sources.files import STAGING_DIR, Folder, generate_run_id

log = logging.getLogger(__name__)

MANIFEST = "manifest.json"
INTACT = "intact"


class DamagedBundle(ValueError):
    """Raised when a bundle's files differ from those that were published."""


@dataclass(frozen=True)
class Bundle:
    """A set of files and their manifest, stored under ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def publish(
        cls,
        spark: SparkSession,
        parent: str,
        kind: str,
        write_fn: Callable[[str], Any],
        metadata: Mapping[str, Any],
    ) -> "Bundle":
        """Stage files with ``write_fn`` and publish the next version of ``kind`` in ``parent``."""
        folder = Folder(spark, parent)
        staging_dir = f"{STAGING_DIR}/{kind}-{generate_run_id()}"
        folder.create(staging_dir)
        write_fn(folder.path(staging_dir))
        manifest = {
            "facts": metadata,
            "sha256": cls(spark, folder.path(staging_dir))._digests(),
        }
        folder.write_text(f"{staging_dir}/{MANIFEST}", json.dumps(manifest, indent=2))
        name = _format_version_name(kind, _get_latest_version(folder, kind) + 1)
        folder.move(staging_dir, name)
        log.info("published %s", folder.path(name))
        return cls(spark, folder.path(name))

    @classmethod
    def find(cls, spark: SparkSession, path: str, kind: str) -> "Bundle":
        """Return the bundle at ``path``, or else the latest version of ``kind`` under it."""
        folder = Folder(spark, path)
        if folder.holds(MANIFEST):
            return cls(spark, folder.root)
        if version := _get_latest_version(folder, kind):
            return cls(spark, folder.path(_format_version_name(kind, version)))
        raise FileNotFoundError(f"{path} holds no {kind} and no {MANIFEST}")

    @classmethod
    def series(cls, spark: SparkSession, parent: str, kind: str) -> list["Bundle"]:
        """List all versions of ``kind`` in order. Missing ones are listed but fail verification."""
        folder = Folder(spark, parent)
        versions = range(1, _get_latest_version(folder, kind) + 1)
        return [
            cls(spark, folder.path(_format_version_name(kind, version)))
            for version in versions
        ]

    @property
    def facts(self) -> Mapping[str, Any]:
        """The metadata recorded in the manifest at publish time."""
        return self._manifest["facts"]

    def file_states(self) -> dict[str, str]:
        """Map each file to ``intact``, ``changed``, ``missing`` or ``unlisted`` in the manifest."""
        expected = self._manifest["sha256"]
        actual = self._digests()
        states = dict.fromkeys(actual, "unlisted") | dict.fromkeys(expected, "missing")
        for file in expected.keys() & actual.keys():
            states[file] = INTACT if actual[file] == expected[file] else "changed"
        return dict(sorted(states.items()))

    def verified(self) -> "Bundle":
        """Return this bundle, or raise if a file was changed, removed or added after publishing."""
        states = self.file_states().items()
        if errors := [
            f"{file} is {state}" for file, state in states if state != INTACT
        ]:
            raise DamagedBundle(f"in {self.root}, {'; '.join(errors)}")
        return self

    @cached_property
    def _manifest(self) -> Mapping[str, Any]:
        folder = Folder(self.spark, self.root)
        if not folder.holds(MANIFEST):
            raise DamagedBundle(f"in {self.root}, {MANIFEST} is missing")
        return json.loads(folder.read_text(MANIFEST))

    def _digests(self) -> dict[str, str | None]:
        """Hash each file on the executors. Files that fail the file system checksum map to None."""
        options = {"recursiveFileLookup": True, "ignoreCorruptFiles": True}
        files_df = self.spark.read.load(self.root, "binaryFile", **options)
        digests = files_df.select("_metadata.file_path", sha2("content", 256)).collect()
        root_segment = f"/{self.root.rpartition('/')[2]}/"
        path_digests = [
            *((path, None) for path in sorted(files_df.inputFiles())),
            *digests,
        ]
        digests_by_file = {
            unquote(path).rpartition(root_segment)[2]: digest
            for path, digest in path_digests
        }
        return {
            file: digest for file, digest in digests_by_file.items() if file != MANIFEST
        }


def _format_version_name(kind: str, version: int) -> str:
    return f"{kind}-{version:06}"


def _get_latest_version(folder: Folder, kind: str) -> int:
    names = folder.children(".") if folder.holds(".") else []
    matches = filter(None, (re.fullmatch(rf"{kind}-(\d+)", name) for name in names))
    return max((int(match[1]) for match in matches), default=0)
