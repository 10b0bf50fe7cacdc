"""Batch upload of leads to the marketing platform."""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    collect_list,
    expr,
    from_json,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
)

from leadloom.operators.profiles import JURISDICTION_FLAGS
from leadloom.operators.quotas import REQUEST_KEY
from leadloom.operators.ranking import number_rows, top_per_group
from leadloom.sources.lasting import PartitionedTable
from leadloom.sources.scratch import materialize

SendCallback = Callable[[str, str], None]
"""Callback that sends one batch, given its key and JSON payload, and raises on failure."""

BATCH_SIZE = 300

# Profile fields sent to the platform. The flags let it honour opt-outs and privacy preferences.
UPLOAD_FIELDS = (
    *"first_name last_name job_title company_name email phone street city state zip".split(),
    "direct_phone_do_not_call",
    "mobile_phone_do_not_call",
    *JURISDICTION_FLAGS,
)

_RECORD_ID_COLUMNS = ("contact_id", "company_id", "region_id", *REQUEST_KEY)
_OUTBOX_SCHEMA = "upload_no int, batch_key string, payload string"


def upload_leads(
    leads: DataFrame,
    outbox_path: str,
    send: SendCallback | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Upload the ``leads`` that are not yet in the outbox and return all records uploaded so far.

    The platform stores one record per contact, so leads are deduplicated by ``contact_id``, keeping
    the request with the lowest ``pick``. Each region's records are written as JSON batches to the
    outbox table, from which the platform can import them. Reruns skip contacts already uploaded.

    With ``send``, the executors also send each batch, and the upload is committed only after all
    batches succeed. Delivery is at-least-once: a retry may resend a batch under the same key.
    """
    outbox = PartitionedTable(leads.sparkSession, outbox_path, _OUTBOX_SCHEMA)
    deduplicated = top_per_group(
        leads, ["contact_id"], ["pick", *REQUEST_KEY], 1, "claim"
    )
    new_leads = deduplicated.join(
        _explode_batch_records(outbox.read()), "contact_id", "left_anti"
    )
    batches = materialize(
        _build_upload_batches(
            new_leads.select(*_RECORD_ID_COLUMNS, *UPLOAD_FIELDS), batch_size
        )
    )
    if not batches.isEmpty():
        if send is not None:
            batches.foreachPartition(partial(_send_batches, send))
        upload_no = len(outbox.finished()) + 1
        outbox.add(batches.withColumn("upload_no", lit(upload_no)), upload_no)
    return _explode_batch_records(outbox.read())


def _build_upload_batches(leads: DataFrame, batch_size: int) -> DataFrame:
    payload = to_json(sort_array(collect_list(struct(*leads.columns))))
    return (
        number_rows(leads, ["region_id"], {"place": ["contact_id"]})
        .groupBy("region_id", expr(f"(place - 1) DIV {batch_size}"))
        .agg(payload.alias("payload"))
        .select(sha2("payload", 256).alias("batch_key"), "payload")
    )


def _explode_batch_records(batches: DataFrame) -> DataFrame:
    id_fields_ddl = ", ".join(f"{name} bigint" for name in _RECORD_ID_COLUMNS)
    records = from_json(
        "payload", f"array<struct<{id_fields_ddl}, email string, phone string>>"
    )
    return batches.select("upload_no", "batch_key", inline(records))


def _send_batches(send: SendCallback, batches: Iterator[Row]) -> None:
    for batch in batches:
        send(batch.batch_key, batch.payload)
