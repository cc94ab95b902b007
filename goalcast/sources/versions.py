"""Atomic, versioned job outputs.

Each run writes to a new numbered folder under its output location and publishes it by creating an empty
marker file. Readers use the latest published folder. As a result, a rerun atomically replaces all tables
from the previous run, an interrupted run has no visible effect, and no job ever deletes a file:

    model/v00000001/...             an earlier run
    model/v00000002/...             an interrupted run, never visible to readers
    model/v00000003/...             the current version
    model/_published/v00000001
    model/_published/v00000003

Each location supports one writer at a time and any number of readers.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from goalcast.sources import folders

logger = logging.getLogger(__name__)

_MARKER_DIR = "_published"
_VERSION_PATTERN = re.compile(r"v([0-9]{8,})(?:-(.+))?")


class Version(NamedTuple):
    """The output folder of a single run. The tag identifies the writer, such as a streaming micro-batch."""

    number: int
    tag: str
    folder: str


def _parse_versions(location: str, names: list[str]) -> list[Version]:
    matches = filter(None, map(_VERSION_PATTERN.fullmatch, names))
    return sorted(
        Version(int(match[1]), match[2] or "", f"{location}/{match[0]}")
        for match in matches
    )


def list_published(spark: SparkSession, location: str) -> list[Version]:
    """List the published versions, oldest first."""
    return _parse_versions(
        location, folders.list_folder(spark, f"{location}/{_MARKER_DIR}")
    )


def get_latest(spark: SparkSession, location: str) -> Version:
    """Return the latest published version."""
    versions = list_published(spark, location)
    if not versions:
        raise FileNotFoundError(f"nothing has been published at {location}")
    return versions[-1]


def find_by_tag(spark: SparkSession, location: str, tag: str) -> Version | None:
    """Return the latest published version with the given tag, or None."""
    return next(
        (
            version
            for version in reversed(list_published(spark, location))
            if version.tag == tag
        ),
        None,
    )


def has_tag(spark: SparkSession, location: str, tag: str) -> bool:
    return find_by_tag(spark, location, tag) is not None


@contextmanager
def publishing(spark: SparkSession, location: str, tag: str = "") -> Iterator[str]:
    """Yield a new version folder to write to, and publish it if the block exits without an exception."""
    existing_versions = _parse_versions(location, folders.list_folder(spark, location))
    number = existing_versions[-1].number + 1 if existing_versions else 1
    name = f"v{number:08d}-{tag}" if tag else f"v{number:08d}"
    folders.create_marker(spark, f"{location}/{name}/_STARTED")
    yield f"{location}/{name}"
    folders.create_marker(spark, f"{location}/{_MARKER_DIR}/{name}")
    logger.info("published %s/%s", location, name)
