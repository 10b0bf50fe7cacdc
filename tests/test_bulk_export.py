"""Test that all enriched records are exported as standard, gzip-compressed CSV."""

import csv
import gzip
import io

from leadloom.queries import inputs
from leadloom.sources.schemas import PROFILE_FIELDS
from tests import plain


def test_enriched_export_is_compressed_and_complete(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(inputs, "scratch_folder", lambda _: str(tmp_path))
    exported_df = inputs.export_enriched_csv(spark, sample_dir)
    compressed_parts = [path.read_bytes() for path in tmp_path.glob("version-*/part-*")]
    csv_parts = [gzip.decompress(part).decode() for part in compressed_parts]
    records = [
        record
        for text in csv_parts
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]
    assert sorted(int(r["contact_id"]) for r in records) == plain.column(
        exported_df, "contact_id"
    )
    assert all(record.keys() == PROFILE_FIELDS.keys() for record in records)
    assert 3 * sum(map(len, compressed_parts)) < sum(map(len, csv_parts))
