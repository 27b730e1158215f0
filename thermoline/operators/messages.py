"""Message-log maintenance: collapsing broker redeliveries.

The broker may deliver a message more than once (same id and content, later
arrival), and the landing store may repeat a row exactly. Rows equal in
``message_id`` and ``arrival_ts`` are copies of one delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_redeliveries(messages: DataFrame) -> DataFrame:
    """One row per message: its first delivery and the number of deliveries.

    Columns: ``message_id, topic, payload, first_arrival_ts, deliveries``,
    where ``deliveries`` counts distinct arrival times, so exact copies of a
    delivery count once. Spark plans the distinct count in two steps: copies
    collapse map-side on ``(message_id, arrival_ts)`` first, so a message
    landed many times never piles up in one task as raw rows.
    """
    first = F.min(F.struct("arrival_ts", "topic", "payload"))
    return messages.groupBy("message_id").agg(
        first.alias("f"), F.count_distinct("arrival_ts").alias("deliveries")
    ).select(
        "message_id",
        F.col("f.topic").alias("topic"),
        F.col("f.payload").alias("payload"),
        F.col("f.arrival_ts").alias("first_arrival_ts"),
        "deliveries",
    )


# Reference statement over the table ``messages``.
DEDUPE_REDELIVERIES_SQL = """
SELECT message_id, first.topic AS topic, first.payload AS payload,
       first_arrival_ts, deliveries
FROM (
  SELECT message_id,
         arg_min({'topic': topic, 'payload': payload}, arrival_ts) AS first,
         min(arrival_ts) AS first_arrival_ts,
         count(DISTINCT arrival_ts) AS deliveries
  FROM messages GROUP BY message_id
)
"""
