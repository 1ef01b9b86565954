"""Find superseded output versions that exceed the retention limit.

A job deletes only data it wrote in the same run. Versions from earlier runs are listed instead,
so that storage lifecycle rules or an operator can delete them.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from flagfall.errors import InputError
from flagfall.functions.literals import create_literal_df
from flagfall.storage.files import HadoopFileSystem
from flagfall.storage.store import KEEP_VERSIONS

_VERSION_ID_GLOB = "[0-9a-f]" * 32


def expired_versions(
    spark: SparkSession, output: str, keep_versions: int = KEEP_VERSIONS
) -> DataFrame:
    """List old versions of an output, its tables and partitions beyond the latest `keep_versions`.

    Each row has the expired directory's `path` and its original location in `version_of`. Only
    backup directories created by this library are listed.
    """
    if keep_versions < 0:
        raise InputError("the number of versions to keep cannot be negative")
    fs = HadoopFileSystem(spark, output)
    versions_by_path = defaultdict(list)
    root = fs.absolute(output)
    parent, _, name = root.rpartition("/")
    for table_glob in (
        f"{parent}/_replaced/{name}",
        f"{root}/_replaced/*",
        f"{root}/*/_replaced/*",
    ):
        for path, mtime in fs.modified(f"{table_glob}-{_VERSION_ID_GLOB}").items():
            directory, _, version = path.rpartition("/_replaced")
            versions_by_path[directory + version.rpartition("-")[0]].append(
                (mtime, path)
            )
    for backup_dir, mtime in fs.modified(
        f"{root}/_changes/applied/*/superseded"
    ).items():
        for path in fs.modified(f"{backup_dir}/{{*=*,*/*=*}}"):
            versions_by_path[root + path.removeprefix(backup_dir)].append((mtime, path))
    expired = (
        {"version_of": current_path, "path": path}
        for current_path, versions in versions_by_path.items()
        for _, path in sorted(versions, reverse=True)[keep_versions:]
    )
    return create_literal_df(spark, expired, "version_of string, path string")
