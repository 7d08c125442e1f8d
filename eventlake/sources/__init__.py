"""Sources and sinks at the edges of the lake."""

from eventlake.sources.sinks import (
    append_stream,
    overwrite_table,
    publish_table,
    publish_view,
    serve_table,
)
from eventlake.sources.tables import (
    read_model,
    read_path,
    read_stream,
    read_table,
    register_tables,
    stream_path,
)
from eventlake.sources.topics import read_topic, read_topic_archive

__all__ = [
    "append_stream",
    "overwrite_table",
    "publish_table",
    "publish_view",
    "read_model",
    "read_path",
    "read_stream",
    "read_table",
    "read_topic",
    "read_topic_archive",
    "register_tables",
    "serve_table",
    "stream_path",
]
