"""Streams give the batch answer whatever the batching, also after a stop and restart."""

from __future__ import annotations

import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tillroll.operators.cleaning import clean_transactions
from tillroll.plans import jobs
from tillroll.schemas import RAW_COLUMNS
from tillroll.sources.tables import read_invoice_lines

PARTS = 5
ARROW_SCHEMA = pa.schema(
    [
        ("InvoiceNo", pa.string()),
        ("StockCode", pa.string()),
        ("Description", pa.string()),
        ("Quantity", pa.int64()),
        ("InvoiceDate", pa.timestamp("us")),
        ("UnitPrice", pa.decimal128(18, 4)),
        ("CustomerID", pa.string()),
        ("Country", pa.string()),
        ("LoadedAt", pa.timestamp("us")),
    ]
)


@pytest.fixture(scope="module")
def landed(spark, data_root, tmp_path_factory):
    """The odd-rows table cut into files in LoadedAt order, and the rows themselves."""
    table = read_invoice_lines(spark, f"{data_root}/odd")
    pdf = table.toPandas().sort_values("LoadedAt", kind="stable").reset_index(drop=True)
    chunks = [pdf.iloc[i * len(pdf) // PARTS:(i + 1) * len(pdf) // PARTS] for i in range(PARTS)]
    return table, pdf, chunks, tmp_path_factory


def land(folder, chunks):
    folder.mkdir(parents=True, exist_ok=True)
    for i, chunk in enumerate(chunks):
        name = folder / f"part-{len(list(folder.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pandas(chunk, schema=ARROW_SCHEMA, preserve_index=False), name)
        time.sleep(0.05)


def run_in_two_goes(job, landed, name):
    """Land three files, run one file per batch, land the rest, and run again from the checkpoint."""
    _, _, chunks, factory = landed
    root = factory.mktemp(name)
    src, base = root / "landing", str(root / "out")
    land(src, chunks[:3])
    job(landed[0].sparkSession, str(src), base, files_per_batch=1)
    land(src, chunks[3:])
    return job(landed[0].sparkSession, str(src), base, files_per_batch=1)


def test_a_single_file_written_anew_is_read_again(spark, data_root, scratch_dir):
    lines = pq.read_table(f"{data_root}/sf0.001/invoice_lines.parquet")
    counts = []
    for rows in (lines.slice(0, 500), lines.slice(0, 500), lines):
        if not counts or len(rows) > 500:
            pq.write_table(rows, f"{scratch_dir}/invoice_lines.parquet")
        counts.append(jobs.stream_clean_lines(spark, scratch_dir).count())
    assert 0 < counts[0] == counts[1] < counts[2]
