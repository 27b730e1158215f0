"""The raw-document archive of JSON messages.

A message is archived when its payload parses as one JSON object, even if
the reading fields are missing or unreadable: the archive keeps what was
sent, not what decoded. Null, empty, array, scalar and truncated payloads
are not archived. Documents keep every field, unknown and nested ones
included, as standard JSON text; there is no deduplication or expiry.

Read back with :func:`documents`, the archive yields ``map<string, variant>``
values whose fields can be queried without a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.functions.documents import (
    DOCUMENT_TYPE,
    allow_repeated_keys,
    dedupe_keys_last_wins,
    json_object,
    object_text,
)
from thermoline.functions.stages import evaluate_once

ARCHIVE_COLUMNS = ("message_id", "topic", "arrival_ts", "doc")


def archive_documents(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Archive rows ``message_id, topic, arrival_ts, doc`` for JSON objects."""
    allow_repeated_keys(messages.sparkSession)
    parsed = evaluate_once(messages, {"__doc": json_object(F.col(payload))})
    return (
        parsed.where(F.col("__doc").isNotNull())
        .withColumn("doc", object_text(dedupe_keys_last_wins(F.col("__doc"))))
        .select(*ARCHIVE_COLUMNS)
    )


def documents(archive: DataFrame) -> DataFrame:
    """The archive with ``doc`` parsed back into an open ``map<string, variant>``."""
    return archive.withColumn("doc", F.from_json(F.col("doc"), DOCUMENT_TYPE))
