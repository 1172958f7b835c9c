"""Read incoming ingest requests from the landing location."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from triplake.schema import REQUEST_SCHEMA
from triplake.sources.files import STREAM_ALL_FILES_OPTIONS

REQUEST_FORMATS = ("parquet", "bodies")

_FILE_IDENTITY_SQL = "_metadata.file_path, _metadata.file_size, unix_micros(_metadata.file_modification_time)"


def read_requests(
    reader: DataFrameReader | DataStreamReader,
    location: str,
    request_format: str = "parquet",
) -> DataFrame:
    """Read `request_id`, `received_at`, `body` and `file_id` with a batch or streaming reader.

    Files are identified by path, size and modification time, so a reused name counts as a new
    file. Streams, however, track files by path only and need a unique name for every file.

    `parquet` is a request log with the first three columns. `bodies` is a folder with one raw body
    per file. In that format, the content is part of the file identity, `request_id` is derived from
    that identity, and `received_at` is the modification time. Spark skips empty files.
    """
    if request_format not in REQUEST_FORMATS:
        raise ValueError(
            f"request format must be one of {REQUEST_FORMATS}, not {request_format!r}"
        )
    reader = reader.options(**STREAM_ALL_FILES_OPTIONS)
    if request_format == "parquet":
        df = reader.schema(REQUEST_SCHEMA).parquet(location)
        return df.selectExpr(
            *REQUEST_SCHEMA.names,
            f"md5(concat_ws(' ', {_FILE_IDENTITY_SQL})) AS file_id",
        )
    return reader.text(location, wholetext=True, recursiveFileLookup=True).selectExpr(
        f"xxhash64({_FILE_IDENTITY_SQL}, value) AS request_id",
        "_metadata.file_modification_time AS received_at",
        "value AS body",
        f"md5(concat_ws(' ', {_FILE_IDENTITY_SQL}, xxhash64(value))) AS file_id",
    )
