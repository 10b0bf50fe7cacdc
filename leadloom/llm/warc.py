"""Write pages to WARC archives and read them back, recovering records from corrupt files.

Reads and writes use Spark's built-in file sources, so they work on any Hadoop file system and a
failed task leaves no partial archive behind.
"""

import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    length,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadloom.llm.batches import SLICE_BYTES
from leadloom.llm.warc_records import REVISIT, format_record
from leadloom.llm.warc_salvage import GZIP_WBITS, recover_records
from leadloom.sources import files
from leadloom.sources.scratch import materialize

ARCHIVE_BYTES = 32 << 20
BLOCK_BYTES = 8 << 20

_SEGMENT_SCHEMA = (
    "path string, start bigint, end bigint, problem string, record_type string, record_id string, "
    "date string, url string, page_id bigint, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, payload binary"
)

# Duplicates of a payload are salted across this many join keys to avoid skew.
_SALT_BUCKETS = 4096

_ROW_OVERHEAD_BYTES = 500
_RENAME_THREADS = 16


class WarcReadResult(NamedTuple):
    """Result of :func:`read_warc`. Each row has an archive ``path``, ``start`` and ``end``."""

    records: DataFrame
    gaps: DataFrame


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write ``pages (page_id, url, html)`` as ``.warc.gz`` files, with one gzip member per page.

    ``output_dir`` must be a new directory. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ID is stored as a response record, and the others as
    revisit records that refer to it. Each task starts a new archive once the current one reaches
    ``archive_bytes``. Records are timestamped with ``captured``, which defaults to the current time.

    Null HTML is written as an empty payload, and payloads are never truncated. Null IDs sort lowest.
    Duplicate rows each get a record, so rows that tie for the largest ID are all responses. A null
    or empty URL becomes ``about:blank``, and spaces and control characters in URLs are
    percent-encoded. Other columns are ignored. Empty input produces a directory with no records.
    """
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archives = _join_revisit_originals(pages, min_revisit_bytes).mapInArrow(
        partial(_pack_archives, date, archive_bytes), "archive binary"
    )
    # The text writer copies string bytes verbatim and appends the line separator. Each row is a
    # complete archive minus its trailing zero byte, which the separator restores.
    text_rows = archives.select(col("archive").cast("string"))
    text_rows.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\0"
    )
    _rename_archives(pages.sparkSession, output_dir)


def read_warc(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> WarcReadResult:
    """Recursively read all ``.warc`` and ``.warc.gz`` files at ``path``, each in a single task.

    ``records`` has one row per record with a valid header, length and block digest, at any offset.
    See :func:`~leadloom.llm.warc_salvage.recover_records` for which records are recovered from a
    corrupt gzip member. Rows have the fields of :class:`~leadloom.llm.warc_records.WarcRecord`,
    with ``payload`` included only if ``payloads`` is true. ``gaps`` is the quarantine log: one row
    per byte range with no valid record, along with the ``problem`` at its start. Duplicate records
    are preserved, and an empty file or directory yields no rows. Spark can read files of up to 2 GB
    this way. They are passed to Python in blocks of ``block_bytes``, which does not affect the
    result.
    """
    archives = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True)
        .load(files.literal(path))
        .withColumn("at", expr(f"explode(sequence(0, length(content), {block_bytes}))"))
        .selectExpr("path", f"substring(content, at + 1, {block_bytes}) AS block")
    )
    schema = StructType.fromDDL(_SEGMENT_SCHEMA)
    read_partition = partial(_read_archives, to_arrow_schema(schema), payloads)
    segments = materialize(archives.mapInArrow(read_partition, schema))
    records = segments.where("problem IS NULL").drop(
        "problem", *([] if payloads else ["payload"])
    )
    gaps = segments.where("problem IS NOT NULL").select(
        "path", "start", "end", "problem"
    )
    return WarcReadResult(records, gaps)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload``. It stays null if no record has a matching digest."""
    is_revisit = col("record_type") == REVISIT
    revisits = records.where(is_revisit).withColumn(
        "salt", F.hash("record_id") % _SALT_BUCKETS
    )
    revisit_keys = revisits.select("payload_digest", "salt").distinct()
    originals = (
        records.where(~is_revisit)
        .join(revisit_keys, "payload_digest", "left_semi")
        .groupBy("payload_digest")
        .agg(first("payload").alias("payload"))
        .join(revisit_keys, "payload_digest")
    )
    resolved = revisits.drop("payload").join(
        originals, ["payload_digest", "salt"], "left"
    )
    return records.where(~is_revisit).union(resolved.select(*records.columns))


def _join_revisit_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each ``page`` and its ``payload``, with the ``original`` it duplicates, if any."""
    page_id = col("page_id").cast("bigint")
    hashed_pages = pages.select(
        struct(page_id.alias("page_id"), col("url").cast("string").alias("url")).alias(
            "page"
        ),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
        pmod(F.hash(page_id), lit(_SALT_BUCKETS)).alias("salt"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    digest_window = Window.partitionBy("digest")
    originals = (
        hashed_pages.where(length("payload") >= min_bytes)
        .groupBy("digest", "salt")
        .agg(
            F.min("page").alias("least"),
            F.max(F.max("page")).over(digest_window).alias("original"),
        )
        .where("least < original")
        .drop("least")
    )
    return hashed_pages.join(
        materialize(originals), ["digest", "salt"], "left"
    ).selectExpr(
        "page",
        "if(page.page_id <=> original.page_id, NULL, original) AS original",
        "payload",
    )


def _pack_archives(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (
        zlib.compress(
            format_record(page, original, payload.as_py(), date), wbits=GZIP_WBITS
        )
        for batch in batches
        for page, original, payload in zip(
            batch["page"].to_pylist(),
            batch["original"].to_pylist(),
            batch["payload"],
            strict=True,
        )
    )
    for archive in _batch_by_size(
        ((member, len(member)) for member in members), archive_bytes
    ):
        # A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB.
        if archive[-1][-1]:
            archive.append(zlib.compress(b"", wbits=GZIP_WBITS))
        archive[-1] = archive[-1][:-1]
        yield pa.record_batch({"archive": [b"".join(archive)]})


def _rename_archives(spark: SparkSession, output_dir: str) -> None:
    """Rename the new part files to use the ``.warc.gz`` extension that archive tools expect."""
    fs, _ = files.get_file_system(spark, output_dir)

    def rename(file: str) -> None:
        target = file.removesuffix(".txt") + ".warc.gz"
        if not fs.rename(
            files.to_hadoop_path(spark, file), files.to_hadoop_path(spark, target)
        ):
            raise OSError(f"could not rename {file}")

    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(pool.map(rename, files.find(spark, output_dir, "part-*.txt")))


def _read_archives(
    schema: pa.Schema, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (
        path_and_block
        for batch in batches
        for path_and_block in zip(
            batch["path"].to_pylist(), batch["block"], strict=True
        )
    )

    def iter_rows_with_size() -> Iterator[tuple[dict, int]]:
        for path, archive_blocks in groupby(blocks, itemgetter(0)):
            for start, end, record, problem in recover_records(
                block.as_py() for _, block in archive_blocks
            ):
                row = record._asdict() if record else {}
                payload = row.get("payload") if payloads else None
                row.update(
                    path=path, start=start, end=end, problem=problem, payload=payload
                )
                yield row, len(payload or b"") + _ROW_OVERHEAD_BYTES

    for rows in _batch_by_size(iter_rows_with_size(), SLICE_BYTES):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _batch_by_size[Item](
    sized_items: Iterable[tuple[Item, int]], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        batch_size += size
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
