"""DataFrame -> DataFrame operators. None of them performs I/O except where
noted (``retention.purge_expired`` writes the kept rows it counts)."""

from thermoline.operators.archive import archive_documents, documents
from thermoline.operators.decoders import (
    CSV,
    ENVELOPE,
    JSON,
    REASONS,
    SPACE,
    TOPIC_FORMATS,
    decode,
    decoded,
    decoded_strict,
    format_of_topic,
    rejected,
)
from thermoline.operators.enrich import (
    enrich_envelopes,
    enrich_json,
    stats_by_bucket,
    time_bucket,
    with_group_key,
    with_record_key,
)
from thermoline.operators.feeds import merge_feeds, reject_counts, reject_malformed
from thermoline.operators.keyed import (
    insert_if_absent,
    load_sensors,
    rows_to_insert,
    upsert,
    upsert_sensors,
)
from thermoline.operators.messages import dedupe_redeliveries
from thermoline.operators.reports import (
    band_count_by_sensor,
    count_by_sensor,
    count_per_window,
    count_rows,
    filter_band,
    max_by_sensor,
    order_by_sensor,
    preview,
    preview_readings,
    select_readings,
    stats_by_sensor,
)
from thermoline.operators.retention import (
    live_readings,
    plan_ticks,
    purge_expired,
    standing_band_count,
    standing_count,
    standing_max,
)
from thermoline.operators.stamp import stamp_readings

__all__ = [name for name in dir() if not name.startswith("_")]
