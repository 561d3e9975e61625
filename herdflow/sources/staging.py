"""Staging area for accepted files that have not been loaded yet."""

from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from herdflow import file_tasks
from herdflow.folders import Folder, foreach_arrow_partition
from herdflow.functions.names import (
    LENIENT_STAGED_NAME_PATTERN,
    percent_decode,
    percent_encode,
    staged_name,
    staged_name_parts,
)
from herdflow.operators.files import LONG_FILE_BYTES
from herdflow.operators.skew import spread
from herdflow.session import get_parallelism

# Most file systems allow 255 bytes. Leave room for Hadoop's longer checksum file names.
MAX_FILE_NAME_LENGTH = 240


class Staging:
    """A folder of staged files named ``<receive_ns>_<tenant_id>.<extension>``.

    ``put`` writes each file to a subfolder named after its upload id to avoid name collisions.
    Files moved in by external programs are also read, but have no id. Characters reserved by
    file systems or URIs are percent-encoded. If the encoded name is too long, it is replaced by
    its digest and stored in a hidden sidecar file.
    """

    def __init__(self, folder: Folder, long_file_bytes: int = LONG_FILE_BYTES):
        self.folder = folder.create()
        self._long_file_bytes = long_file_bytes

    def put(self, files_df: DataFrame) -> None:
        """Write each row's ``content`` to a staged file. The operation is idempotent."""

        def build_file_struct(name: Column, content: Column) -> Column:
            path = F.concat("upload_id", F.lit("/"), name)
            return F.struct(path.alias("path"), content.cast("binary").alias("content"))

        name = percent_encode(staged_name())
        content = F.col("content")
        digest = F.concat(F.lit("~"), F.sha2(name, 256))
        with_sidecar = F.array(
            build_file_struct(F.lit(file_tasks.NAME_FILE), name),
            build_file_struct(digest, content),
        )
        single_file = F.when(
            F.length(name) <= MAX_FILE_NAME_LENGTH,
            F.array(build_file_struct(name, content)),
        )
        output_df = spread(files_df, "upload_id").select(
            F.inline(single_file.otherwise(with_sidecar))
        )
        foreach_arrow_partition(
            output_df, partial(file_tasks.write_files, self.folder.uri)
        )

    def described(self, listing_df: DataFrame) -> DataFrame:
        """Parse metadata from ``Folder.files`` names, adding ``staged_path`` and full ``path``."""
        relative_path = F.col("path")
        root_uri = self.folder.uri
        is_digest = relative_path.rlike(r"\A-?\d+/~[0-9a-f]{64}\z")
        read_name_udf = F.arrow_udf(file_tasks.read_long_names, "string")
        long_name = read_name_udf(F.lit(root_uri), F.when(is_digest, relative_path))
        encoded_name = F.coalesce(long_name, F.substring_index(relative_path, "/", -1))
        metadata_df = listing_df.select(
            F.concat(F.lit(unquote(root_uri).rstrip("/") + "/"), relative_path).alias(
                "path"
            ),
            relative_path.alias("staged_path"),
            F.regexp_extract(relative_path, r"\A(-?\d+)/[^/]+\z", 1)
            .try_cast("long")
            .alias("upload_id"),
            percent_decode(encoded_name).alias("file_name"),
            F.col("length").alias("file_size"),
        )
        return metadata_df.withColumns(
            staged_name_parts("file_name", LENIENT_STAGED_NAME_PATTERN)
        )

    def with_content(self, files_df: DataFrame) -> DataFrame:
        """Add ``content`` to ``described`` files (null if large; see ``split_large_files``)."""
        read = partial(
            file_tasks.read_short_files, self.folder.uri, self._long_file_bytes
        )
        repartitioned_df = files_df.repartition(
            get_parallelism(files_df.sparkSession), "staged_path"
        )
        return repartitioned_df.mapInArrow(
            read, StructType(list(files_df.schema)).add("content", "binary")
        )

    def clear(self, files_df: DataFrame) -> None:
        """Delete files from ``put`` by ``upload_id``, but only if this run created the folder."""
        if self.folder.own:
            uploads_df = files_df.where(F.isnotnull("upload_id"))
            self.folder.remove_subfolders(
                uploads_df.select(F.col("upload_id").cast("string"))
            )

    def archive(self, files_df: DataFrame, target: Folder) -> None:
        """Move files, identified by ``staged_path``, to a folder on the same file system."""
        paths_df = spread(files_df.select("staged_path"), "staged_path")
        foreach_arrow_partition(
            paths_df, partial(file_tasks.move_files, self.folder.uri, target.uri)
        )
